"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the tables as ``<name>.parquet``.  Where a
job's result can be stated in plain SQL, the statement sits beside the code as
``<job name>.sql`` (written for DuckDB over views named like the tables) and
serves as an independent check of the Spark plan.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """The SQL statement of job ``name``, or None when the job has none."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    """Names of the jobs that carry a SQL statement."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
