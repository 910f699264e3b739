"""Raw batch cleaning, rule-based fraud labelling, and related reports."""
