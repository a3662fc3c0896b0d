"""Exceptions and warnings raised by the library."""


class TallyfitError(Exception):
    """Base class for all library errors."""


class MissingColumnError(TallyfitError):
    """An input table is missing a required column."""


class SizeLimitError(TallyfitError):
    """An object, such as a dictionary or design matrix, exceeds its size limit."""


class ConvergenceError(TallyfitError):
    """The likelihood has no finite maximum."""


class IncomparableGroupsError(TallyfitError):
    """Coefficients from separately fitted models are not comparable."""


class StorageError(TallyfitError):
    """A required directory, file or stored table is missing or corrupt."""


class ConvergenceWarning(UserWarning):
    """An iterative fit reached its iteration limit before converging."""
