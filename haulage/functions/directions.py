"""Four-way direction grouping used by the turnover reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulage.functions.expressions import col

# Direction names (exact, case-sensitive) and the turnover group they roll up to.
# Every other name, including 'EU', 'eu' and NULL, falls into DEFAULT_GROUP.
DIRECTION_GROUPS: dict[str, tuple[str, ...]] = {
    "Partners": ("All Partners", "NEW EU", "New EU IM/EX"),
    "SNG": ("EEU BY", "EEU RU"),
    "Others": ("DOP", "insurance"),
}
DEFAULT_GROUP = "T1"


def direction_group(name: Column | str) -> Column:
    """Map a direction name to Partners, SNG, Others or T1."""
    name = col(name)
    expr = None
    for group, names in DIRECTION_GROUPS.items():
        cond = name.isin(*names)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(DEFAULT_GROUP))


def direction_group_sql(name_sql: str) -> str:
    """The same mapping as a SQL CASE expression (for reference queries)."""
    whens = " ".join(
        "WHEN {n} IN ({vals}) THEN '{g}'".format(
            n=name_sql, vals=", ".join("'" + v + "'" for v in names), g=group
        )
        for group, names in DIRECTION_GROUPS.items()
    )
    return f"CASE {whens} ELSE '{DEFAULT_GROUP}' END"
