"""Transaction data quality: profiling, ID checks, audits and test data generation."""
