"""Reference DuckDB SQL that defines each job's expected output from the input tables.

The statements favour clear correctness over performance. A ``-- uses:`` header includes files
from ``shared/`` as CTEs; ``name=file`` includes a file under an alias. A ``-- leaves out:``
header lists the output columns that SQL cannot reproduce.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(job_name: str) -> str:
    """Load a job's SQL statement with its shared includes expanded."""
    return expand_includes(_read_sql_file(job_name))


def get_omitted_columns(job_name: str) -> list[str]:
    """Return the job's output columns that its SQL statement omits."""
    return _parse_header_list("leaves out", _read_sql_file(job_name))


def expand_includes(sql: str) -> str:
    """Prepend the shared queries that ``sql`` includes as CTEs."""
    ctes: dict[str, str] = {}
    _collect_includes(sql, ctes)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"


def _collect_includes(sql: str, ctes: dict[str, str]) -> None:
    for include in _parse_header_list("uses", sql):
        name, _, file = include.partition("=")
        if name not in ctes:
            body = _read_sql_file(f"shared/{file or name}")
            _collect_includes(body, ctes)
            ctes[name] = body


def _parse_header_list(header: str, sql: str) -> list[str]:
    match = re.search(rf"^-- {header}: (.+)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
