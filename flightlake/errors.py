"""Input validation errors. Each is raised before any data is written."""


class LakeError(ValueError):
    """Base class for data errors that prevent a job from continuing."""


class EmptyStageError(LakeError):
    """A pipeline stage has no rows."""


class MissingTableError(LakeError):
    """A required table does not exist."""


class AmbiguousMergeError(LakeError):
    """Multiple source rows match the same target row in a merge."""


class KeyConstraintError(LakeError):
    """A key that must be unique and present has duplicate or missing values."""
