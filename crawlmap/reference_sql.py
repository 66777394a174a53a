"""Reference SQL kept beside the code it describes.

Some jobs have a plain SQL statement of what they return, written in the
shape of the original statements (left joins, IS NULL, COUNT(DISTINCT)) so
it is independent of the DataFrame plan.  The statements run on DuckDB over
the content tables registered as views under their table names; tests
compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """{job name: SQL text} for every ``*.sql`` file in the package."""
    return {path.stem: path.read_text() for path in sorted(PACKAGE.rglob("*.sql"))}
