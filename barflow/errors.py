"""Exceptions raised by barflow jobs."""


class BarflowError(Exception):
    """Base class for expected job failures. The message explains what to fix."""


class MissingInputError(BarflowError):
    """An input path does not exist."""


class MissingModelError(BarflowError):
    """Scoring requires a model, but none is saved and none can be trained."""


class UnreadableTextError(BarflowError):
    """A field failed to parse during strict preparation, or cleaned files contain no parseable lines."""


class EmptySplitError(BarflowError):
    """One side of a split would be empty."""


class TrainingError(BarflowError):
    """No model can be fitted to the given rows."""


class StorageError(BarflowError):
    """The storage backend does not provide a guarantee that the job requires."""
