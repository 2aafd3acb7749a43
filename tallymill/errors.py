"""Exceptions raised by the library itself rather than by Spark."""


class TallymillError(Exception):
    """Base class for all tallymill exceptions."""


class OutputExistsError(TallymillError):
    """The output path exists and overwrite was not requested."""


class OverlappingPathsError(TallymillError):
    """Writing to the output path would overwrite or add to an input."""


class CopyMismatchError(TallymillError):
    """A copied file does not match its source when read back."""


class CountOverflowError(TallymillError):
    """A count is out of range for the output file format."""


class ConcurrentCommitError(TallymillError):
    """Another writer committed to the store after this writer opened it."""


class ForeignStoreError(TallymillError):
    """The store was written by a stream with a different checkpoint, so batch IDs do not match."""


class MissingSharedFolderError(TallymillError):
    """A cluster session has no shared folder configured that all executors can access."""
