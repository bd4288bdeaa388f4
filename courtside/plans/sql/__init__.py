"""Independent DuckDB reference queries for the jobs, run against views named after the tables.

The queries favor readability over performance. Tests compare each job with its reference query.
``{{name}}`` expands to the subquery in ``shared/name.sql``.
"""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its subquery placeholders."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_statement(f'shared/{match[1]}')})",
        sql,
    )
