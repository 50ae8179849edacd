"""Reference DuckDB SQL implementations of the jobs, for validating their results on small data.

Each package has one ``sql/NAME.sql`` file per result. A first line of the form
``-- uses: a, b AS c`` declares other statements that the file depends on and reads as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all results that have a SQL statement."""
    return set(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the SQL statement for ``name``, with its dependencies inlined."""
    return prepend_ctes(_text(name))


def prepend_ctes(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})"
        for cte_name, body in _collect_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _text(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _collect_dependencies(sql: str) -> dict[str, str]:
    header, ctes = re.match(r"-- uses: (.+)", sql), {}
    for dependency in header.group(1).split(", ") if header else ():
        name, _, alias = dependency.partition(" AS ")
        ctes |= _collect_dependencies(_text(name)) | {alias or name: _text(name)}
    return ctes
