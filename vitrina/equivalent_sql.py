"""Reference DuckDB queries that reproduce job results with default parameters.

The queries are stored in ``sql/`` folders next to the jobs, favour readability over performance,
and provide expected results for the tests. Each expects tables registered as views of the same name.
"""

from pathlib import Path


def equivalent_sql() -> dict[str, str]:
    """Return all reference queries, keyed by job name."""
    package_dir = Path(__file__).parent
    paths = sorted(
        [
            *package_dir.glob("plans/*/sql/*.sql"),
            *package_dir.glob("streaming/sql/*.sql"),
        ]
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
