"""Exceptions and validation helpers for invalid configuration and data."""

from collections.abc import Iterable


class ConfigurationError(ValueError):
    """Raised when the settings are inconsistent or refer to something that doesn't exist."""


class DataError(ValueError):
    """Raised when a table or saved model doesn't meet the job's requirements."""


def require(condition: object, message: str) -> None:
    """Raise a ConfigurationError with the message unless the condition holds."""
    if not condition:
        raise ConfigurationError(message)


def require_known(names: Iterable[str], known: Iterable[str], kind: str) -> None:
    """Raise a ConfigurationError listing any names that are not in `known`."""
    known = list(known)
    unknown = [name for name in names if name not in known]
    require(
        not unknown,
        f"unknown {kind}: {', '.join(unknown)}; known are {', '.join(known)}",
    )
