"""Expose every job and report as a function of `(spark, data_dir)`.

The data directory holds the tables in `pestlake.sources.datasets` and is read-only. Plans for
stateful jobs run against a new lake under `spark.checkpoint.dir` and return the data they wrote,
so a job can be tested on real data before it runs against a production lake.

Plans that can be expressed in plain SQL (DuckDB dialect) have a reference `.sql` file alongside
them. The tests compare the results of the two.
"""

import re
from pathlib import Path


def load_reference_sql(name: str) -> str:
    """Load `<name>.sql`, recursively expanding each `{{other}}` into a parenthesized subquery."""
    (sql_path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_reference_sql(match[1])})",
        sql_path.read_text("utf-8"),
    )
