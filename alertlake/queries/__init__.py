"""Predefined queries over a folder of exported tables. Each takes (spark, tables_dir).

Queries that write or send data use a new folder under spark.checkpoint.dir, so the exported
tables are never modified. Queries expressible in plain SQL have a DuckDB equivalent in
sql/<name>.sql, which serves as an independent check.
"""

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load the reference SQL for a query. It expects views named after the tables.

    Each ${name} placeholder is expanded to the named statement as a subquery.
    """
    template = (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
