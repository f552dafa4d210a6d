"""DuckDB SQL that states what several jobs return, used to test them.

``sql/cleaned_warehouse_ctes.sql`` rebuilds the cleaned tables, dimensions, fact and staging models
from the raw exports (registered as views named ``raw_customers``, ``raw_products``,
``raw_orders`` and ``raw_order_items``); each ``sql/<job>.sql`` appends the job's own query.
Columns holding the build time are left out, since no second engine can reproduce them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_PREFIX = "cleaned_warehouse_ctes.sql"


def expected_sql_names() -> list[str]:
    """Jobs that have expected-result SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.name != _PREFIX)


def expected_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    prefix = (_SQL_DIR / _PREFIX).read_text()
    return prefix + (_SQL_DIR / f"{name}.sql").read_text()
