"""Exceptions that abort a job. Each error message explains what needs to be fixed."""


class RefusalError(ValueError):
    """The input or configuration is invalid, so retrying without changes will not help."""


class MissingColumnError(RefusalError):
    """An input is missing a required column."""


class InvalidRowError(RefusalError):
    """A feed contains a malformed amount or date and strict mode is enabled."""


class UnreadableAttachmentError(RefusalError):
    """An attachment could not be read and the caller does not allow a partial feed."""


class UnwritableOutputError(RefusalError):
    """An output has invalid columns or a path that the job is not allowed to overwrite."""
