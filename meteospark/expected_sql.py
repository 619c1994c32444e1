"""SQL for DuckDB that states what some queries return.

Each statement lives in a ``<query>.sql`` file beside the code of its query and reads the
collector's tables as views named after them. The statements are test oracles: they are
written the most direct way, independent of the Spark plans.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["meteospark.operators", "meteospark.sources"]


def available() -> dict[str, str]:
    """Query name -> SQL text for every statement in the library."""
    found = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def load(name: str) -> str:
    return available()[name]
