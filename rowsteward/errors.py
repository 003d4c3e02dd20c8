"""Exceptions raised when a table cannot be read or modified."""

from pyspark.sql import DataFrame


class RowstewardError(Exception):
    """Base class for all rowsteward errors."""


class UnknownTableError(RowstewardError):
    """The table was never written, or has been dropped."""


class SchemaMismatchError(RowstewardError):
    """Columns or types do not match the table's declared schema."""


class NotPopulatedError(RowstewardError):
    """A materialized view was read before its first refresh."""


class ConflictError(RowstewardError):
    """The output folder belongs to another input, or another writer got there first."""


class CopyMismatchError(RowstewardError):
    """The rows in a copy do not match its source."""


class IntegrityError(RowstewardError):
    """A change would violate a constraint. ``offenders`` holds the violating rows."""

    def __init__(self, message: str, offenders: DataFrame):
        super().__init__(message)
        self.offenders = offenders
