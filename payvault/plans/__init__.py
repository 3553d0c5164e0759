"""Jobs of the pipeline.

Each module holds DataFrame-to-DataFrame transforms and, for each job, a
function ``(spark, data_dir) -> DataFrame`` that reads the pipeline's
tables from ``data_dir`` and runs the transform over all of them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``payvault/plans/sql/<name>.sql``: a plain-SQL statement of
    what a job returns, used by the tests to check the Spark plan."""
    return resources.files("payvault.plans").joinpath("sql", f"{name}.sql").read_text()
