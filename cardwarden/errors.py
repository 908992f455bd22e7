"""Exceptions for expected load failures, as opposed to infrastructure errors."""


class LoadError(Exception):
    """Base class for errors that prevent a load from continuing."""


class MissingColumnsError(LoadError):
    """The input is missing required columns."""


class EmptyInputError(LoadError):
    """A required input has no rows."""


class ConstraintError(LoadError):
    """A row violates a declared constraint in strict mode."""


class FeedError(LoadError):
    """A feed is missing, unreadable or could not be transformed."""


class IncompleteWriteError(LoadError):
    """A table has an incomplete partition swap, so reading it would miss rows."""


class FolderOwnershipError(LoadError):
    """A table's target folder is not owned by that table."""
