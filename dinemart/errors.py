"""Exceptions raised by dinemart jobs."""


class DinemartError(Exception):
    """Base class for job failures. The message indicates what to investigate."""


class SettingError(DinemartError):
    """A required setting is missing or invalid."""


class DumpError(DinemartError):
    """A required input dump is missing."""


class StageError(DinemartError):
    """An input stage is missing, partially written or empty."""


class WarehouseError(DinemartError):
    """A warehouse table could not be read or modified, or failed validation."""
