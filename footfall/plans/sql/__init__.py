"""Reference SQL (DuckDB dialect) stating what several jobs return, over views named after the tables."""

from __future__ import annotations

from importlib import resources


_INCLUDE = "-- @include "


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` with its ``-- @include <fragment>`` lines replaced by the fragments."""
    lines = []
    for line in _text(name).splitlines():
        if line.strip().startswith(_INCLUDE):
            lines.append(reference_sql(line.strip()[len(_INCLUDE):].strip()).rstrip())
        else:
            lines.append(line)
    return "\n".join(lines) + "\n"


def available() -> list[str]:
    """Names of every job with reference SQL (fragments start with an underscore)."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
