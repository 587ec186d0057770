"""Exceptions for problems that the user can fix."""


class InputError(ValueError):
    """Raised when the input cannot be processed. The message describes the problem."""
