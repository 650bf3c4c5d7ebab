"""Reference SQL kept beside the code it describes.

Some queries have a second statement of their result as plain SQL, in a
``NAME.sql`` file next to the module that implements NAME. The statements
are written for DuckDB over the input tables registered as views; the
test suite compares each query with its statement.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sqls() -> dict[str, str]:
    """All reference statements, keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The reference statement of query ``name``."""
    return reference_sqls()[name]
