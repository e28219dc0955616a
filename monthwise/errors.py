"""Exceptions that jobs raise instead of producing misleading results."""


class MonthwiseError(Exception):
    """Base class for all errors that the library raises explicitly."""


class MissingDataError(MonthwiseError):
    """A table is missing data that the job requires."""


class InvalidKeysError(MonthwiseError):
    """A batch has null or duplicate keys, which would make an upsert ambiguous."""


class MalformedFileError(MonthwiseError):
    """A file is corrupt and cannot be split into records."""


class FailedResponsesError(MonthwiseError):
    """A run in strict mode received labour statistics responses that cannot be ingested."""


class StoreError(MonthwiseError):
    """A directory or database is inaccessible or must not be written to."""
