"""Errors raised when a load is rejected. The target is always left unchanged."""


class LoadError(RuntimeError):
    """A load cannot proceed."""


class MissingTableError(LoadError):
    """The source or target table does not exist."""


class CheckFailedError(LoadError):
    """A new table version failed a data quality check and was not published."""


class ExportExistsError(LoadError):
    """The export destination is already in use and overwriting was not requested."""
