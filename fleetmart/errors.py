"""Exceptions that callers should handle separately from execution failures."""


class ValidationError(ValueError):
    """Raised when the data or request is invalid. Retrying with the same input will not help."""


class EmptyInputError(ValidationError):
    """Raised when a job that must not publish an empty result receives no rows."""
