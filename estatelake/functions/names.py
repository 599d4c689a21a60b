"""Helpers for quoting column names and avoiding name collisions."""

from collections.abc import Iterable, Iterator


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_names(
    names: Iterable[str], existing_names: Iterable[str]
) -> Iterator[str]:
    """Yield each name with `_` appended until it is unique, ignoring case as Spark does."""
    used = {name.lower() for name in existing_names}
    for name in names:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        yield name


def unused_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with `existing_names`."""
    return next(make_unique_names([f"_{base_name}"], existing_names))
