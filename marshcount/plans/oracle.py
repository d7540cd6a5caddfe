"""DuckDB SQL that states what the analyses return, for cross-checking.

Each query is a ``.sql`` file in ``sql/`` named after the analysis it
checks.  Files starting with an underscore hold shared common table
expressions; a query file names the ones it needs on its first line as
``-- uses: a, b`` (``name=file`` binds a file under another name).  The SQL
runs over views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _cte(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text().strip()


def compose(text: str) -> str:
    """Prefixes a query with the shared expressions its ``-- uses:`` line names."""
    first, _, rest = text.partition("\n")
    if not first.startswith("-- uses:"):
        return text.strip()
    names = [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    if not names:
        return rest.strip()
    parts = []
    for n in names:
        alias, _, source = n.partition("=")
        parts.append(f"{alias.strip()} AS (\n{_cte((source or alias).strip())}\n)")
    ctes = ",\n".join(parts)
    return f"WITH {ctes}\n{rest.strip()}"


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = compose(path.read_text())
    return out
