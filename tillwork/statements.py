"""Load the reference SQL that specifies a job's result from the ``sql`` folder of the job's package."""

import sys
from collections.abc import Callable
from importlib import resources


def get_reference_sql(job: Callable) -> str | None:
    """Return the DuckDB SQL equivalent of ``job`` with default settings, or ``None`` if SQL cannot express it.

    The queries are written for readability and result validation, not performance. No job runs them.
    """
    sql_file = (
        resources.files(sys.modules[job.__module__].__package__)
        / "sql"
        / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
