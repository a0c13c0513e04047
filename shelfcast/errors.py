"""Exceptions for user-actionable errors."""


class ShelfcastError(Exception):
    """Base class for all exceptions raised by this package."""


class InputError(ShelfcastError):
    """An input is missing, has the wrong schema or contains no usable data."""


class ModelError(ShelfcastError):
    """A model is missing or cannot be used for serving."""


class SetupError(ShelfcastError):
    """The Spark session is missing required configuration."""
