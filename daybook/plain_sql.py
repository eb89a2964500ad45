"""Reference implementations of the jobs in plain DuckDB SQL.

The statements are stored in the ``sql`` directories next to the jobs. They implement the rules
directly, without optimizing for scale, and are used only by tests to verify the Spark results.

In a template, ``${name}`` expands to the statement in ``name.sql``, and ``${name: value}`` to the
expression in ``name.sql`` with ``value`` substituted for ``$value``.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)(?:: ([^{}]+))?\}")


def render_statement(name: str) -> str:
    """Expand all placeholders in ``name.sql``, returning SQL to run on views of the input tables."""
    sql = _load_sql_templates()[name]
    num_replacements = 1
    while num_replacements:
        sql, num_replacements = _PLACEHOLDER_PATTERN.subn(_expand_placeholder, sql)
    return sql


def _expand_placeholder(placeholder: re.Match) -> str:
    name, value = placeholder.groups()
    return "(\n" + _load_sql_templates()[name].replace("$value", f"({value})") + "\n)"


@cache
def _load_sql_templates() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}
