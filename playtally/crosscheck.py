"""Reference SQL for validating the Spark queries against DuckDB on small datasets.

Each statement is in a .sql file next to the query it checks and is written for readability rather than scale.
Statements read from views named after the feeds and from the common table expressions in `shared_views.sql`.
`${sheet.rule}` is a placeholder for a rule's text.
"""

import re
from collections.abc import Iterable, Mapping
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_RULE_PLACEHOLDER = re.compile(r"\$\{(\w+)\.(\w+)\}")


def find_sql_files() -> dict[str, Path]:
    """Return the paths of the reference SQL files, keyed by query name."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/**/*.sql"))}


def render_sql(query_name: str, rule_rows: Iterable[Mapping[str, object]]) -> str:
    """Render a query as self-contained DuckDB SQL, substituting rules from the given `rule_sheet` rows."""
    rows_desc = sorted(rule_rows, key=lambda row: row["sheet_row"], reverse=True)
    rules = {
        (row["sheet_nm"], row["filter_name"]): row["filter_value"] for row in rows_desc
    }
    shared_sql = (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    query_sql = find_sql_files()[query_name].read_text(encoding="utf-8")
    return _RULE_PLACEHOLDER.sub(
        lambda m: f"(\n{rules[m.groups()]}\n)",
        f"{shared_sql}\nSELECT * FROM (\n{query_sql})",
    )
