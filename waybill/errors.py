"""Errors that callers are expected to catch."""


class DefinitionError(ValueError):
    """A stream, table or check definition is invalid. Raised before any data is modified."""


class CheckFailed(RuntimeError):
    """An enforced data quality check failed."""
