"""Plain SQL statements of the queries, in DuckDB's dialect.

They say what each query must return with no regard for scale, and the tests compare the two. In a
file, ``${name}`` stands for another query or for a file in ``sql/steps`` as a subquery. The files
are part of the source tree only; the wheel leaves them out.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_QUERIES_DIR = files(__package__) / "sql"
_STEPS_DIR = _QUERIES_DIR / "steps"


def has_sql_statement(name: str) -> bool:
    """Whether SQL can state what the query of that name returns."""
    return (_QUERIES_DIR / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """The SQL of a query or step, with everything that it names filled in."""
    folder = _QUERIES_DIR if has_sql_statement(name) else _STEPS_DIR
    return expand_sql_template((folder / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql_template(sql: str) -> str:
    """Replaces each ``${name}`` by that file's SQL in parentheses."""
    template = Template(sql.strip())
    return template.substitute(
        {name: f"(\n{statement(name)}\n)" for name in template.get_identifiers()}
    )
