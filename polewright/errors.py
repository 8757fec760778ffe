"""Exceptions that abort a job before it writes any output."""


class SettingsError(ValueError):
    """The settings are incomplete or reference something that does not exist."""


class MissingDataError(ValueError):
    """The input tables contain no usable data for the given settings."""


class SchemaError(ValueError):
    """A stored table is missing a declared column or has a column type mismatch."""
