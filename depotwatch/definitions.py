"""Reference SQL that defines each job's expected output. Runs in DuckDB on the same tables, in the UTC time zone.

Reference queries favor clarity over performance: they enumerate every pair and use windows over the full series. Tests
validate each job against its query, which is stored under the job's name in the ``sql`` directory of its package.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# CTEs available to the reference queries, each listed after its dependencies.
_SHARED_CTES = (
    "topic_messages",
    "topic_readings",
    "topic_pairs",
    "topic_points",
    "topic_frontiers",
    "history_readings",
    "history_pairs",
    "history_points",
)


def sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL as one statement, or None if its result is an estimate that SQL cannot express."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    query, ctes = path.read_text(encoding="utf-8"), []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b{name}\b", "".join([query, *ctes])):
            cte_sql = (
                Path(__file__).parent / "operators" / "sql" / f"{name}.sql"
            ).read_text(encoding="utf-8")
            ctes.insert(0, f"{name} AS (\n{cte_sql})")
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )
