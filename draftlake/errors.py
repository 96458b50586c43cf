"""Exceptions raised by the library."""


class DataQualityError(ValueError):
    """The input failed validation, and the caller chose to fail rather than quarantine it."""


class TableTooLargeError(ValueError):
    """A table that must fit in memory, such as a model's weights, exceeds its size limit."""
