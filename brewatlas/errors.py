"""User-facing exceptions raised by jobs."""


class InputError(ValueError):
    """Raised when a job input is missing or invalid."""
