"""Exceptions that abort a job."""


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


class DataQualityError(RuntimeError):
    """Raised when a job's output fails a data quality check. Nothing is published."""


class WriteConflictError(RuntimeError):
    """Raised when a concurrent job modified the warehouse first. The failed job is safe to retry."""
