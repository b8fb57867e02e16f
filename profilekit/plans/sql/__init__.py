"""DuckDB reference queries for some of the jobs, written against views named after the input tables.

The tests compare the output of the Spark jobs with these independent, declarative implementations.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, expanding each ``${other}`` placeholder into a subquery from that file."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
