"""End-to-end feature jobs composed from the operators.

Some jobs have a brute-force SQL statement of what they compute, kept as a
``.sql`` file beside this package's modules (DuckDB dialect, over the input
tables as views); tests compare the Spark jobs against them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL ``<name>.sql`` shipped with this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
