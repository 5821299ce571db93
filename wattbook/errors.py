"""Custom exceptions raised by jobs."""


class RejectedInputError(ValueError):
    """Raised in strict mode for an unreadable file or a malformed row. No output is written."""


class UnreadableFileError(ValueError):
    """Raised when a file cannot be parsed into rows. ``reason`` is a short code for reporting."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason
