"""Exceptions that callers are expected to handle."""


class VigilakeError(Exception):
    """Base class for all errors explicitly raised by the library."""


class ColumnNameCollisionError(VigilakeError):
    """Two columns have the same name after normalization."""


class SchemaMismatchError(VigilakeError):
    """Incoming rows do not match the table schema, and schema evolution is not allowed."""


class TableNotFoundError(VigilakeError):
    """No table exists with the given name."""


class ConcurrentWriteError(VigilakeError):
    """Another job changed the table while this one was writing to it."""


class UnsupportedFormatError(VigilakeError):
    """The file extension does not match a supported format."""


class MissingConnectorError(VigilakeError):
    """A format requires a Spark connector that is not on the classpath."""


class StatementError(VigilakeError):
    """A SQL statement could not be parsed or is invalid for the tables it references."""
