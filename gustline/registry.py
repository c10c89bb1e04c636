"""A registry of named operations, so that settings stay plain data and users can register their own."""

from collections.abc import Callable, Mapping
from typing import Generic, TypeVar

from gustline.errors import require, require_known

T = TypeVar("T")


class Registry(Generic[T]):
    """Maps the names used in settings to operations of one kind."""

    def __init__(self, kind: str, entries: Mapping[str, T] | None = None) -> None:
        self._kind = kind
        self._entries = dict(entries or {})

    def register(self, name: str) -> Callable[[T], T]:
        """Return a decorator that registers its target under `name`, rejecting duplicate names."""

        def decorator(entry: T) -> T:
            require(
                name not in self._entries,
                f"there already is a {self._kind} named {name}",
            )
            self._entries[name] = entry
            return entry

        return decorator

    def check(self, *names: str) -> None:
        """Raise an error if any name is not registered."""
        require_known(names, self._entries, self._kind)

    def __getitem__(self, name: str) -> T:
        self.check(name)
        return self._entries[name]
