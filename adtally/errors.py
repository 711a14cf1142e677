"""Exceptions raised when a job cannot proceed."""


class JobError(Exception):
    """A job cannot run as requested. The message tells the operator what to change."""


class MissingInputError(JobError):
    """An input path matches nothing."""


class OutputExistsError(JobError):
    """The output already exists and ``replace`` is not set."""


class OutputOverlapError(JobError):
    """The output path equals, is nested under or contains an input path."""


class TotalsMismatchError(JobError):
    """Totals do not reconcile across reports that cover the same events."""


class ChangedInputError(JobError):
    """A previously ingested file or delivery was received again with different contents."""


class ErasureIncompleteError(JobError):
    """Erased rows are still in superseded files, which only an operator may remove."""
