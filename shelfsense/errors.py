"""Exceptions for failures that jobs detect and report."""


class DataError(Exception):
    """Base class for all exceptions in this module."""


class MissingInputError(DataError):
    """An input is missing or contains no publishable data."""


class InvalidHistoryError(DataError):
    """A run in strict mode found future timestamps or unknown actions."""


class IncompleteFetchError(DataError):
    """An audit in strict mode found a paginated fetch that was interrupted or has missing pages."""


class SearchError(DataError):
    """No combination in a hyperparameter search could be trained."""


class VerificationError(DataError):
    """A table's contents do not match the rows written to it."""
