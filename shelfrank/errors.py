"""Exceptions that jobs and lookups raise for invalid input or unreliable results."""


class InputError(ValueError):
    """The job's arguments or input data are invalid; the message gives the reason."""


class MissingColumnsError(InputError):
    """An input is missing required columns."""


class UnreadableInputError(InputError):
    """A job encountered unreadable input in strict mode."""


class UnknownModelError(InputError):
    """The requested model is not one of the two supported ranking models."""


class UnknownAdvertiserError(InputError):
    """The requested advertiser is not in the advertiser list."""


class ConvergenceError(RuntimeError):
    """An algorithm reached its iteration limit before converging within tolerance."""
