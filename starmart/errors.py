"""Exceptions raised when a load fails."""


class StarmartError(Exception):
    """Base class for all errors raised by this library."""


class ModelError(StarmartError):
    """A model is inconsistent with itself, its source table or the star schema it is appended to."""


class SourceError(StarmartError):
    """A source is missing or cannot be read as configured."""


class IntegrityError(StarmartError):
    """Key or row count validation failed, so the result was not published."""


class TargetError(StarmartError):
    """A target cannot be written: it exists already, or another writer got there first."""
