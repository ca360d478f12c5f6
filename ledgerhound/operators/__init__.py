"""Fraud detection logic as DataFrame transformations. None of them modifies a table."""
