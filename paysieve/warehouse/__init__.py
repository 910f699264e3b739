"""Star schema warehouse: data model, loading, validation, publishing and reports."""
