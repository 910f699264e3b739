"""Fraud signals beyond the per-batch rules: sequences, amounts, parties and networks."""
