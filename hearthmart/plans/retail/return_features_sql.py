"""DuckDB SQL for the feature tables used by the return classifiers."""

from collections.abc import Sequence

from hearthmart.plans.retail.lines_sql import RETURN_HISTORY_CTE
from hearthmart.plans.retail.return_features import (
    IDENTIFIERS,
    ONEHOT_CATEGORIES,
    RANKED_CATEGORIES,
)


def _rank_encode(
    passthrough_cols: str, table: str, columns: Sequence[str], sql_type: str
) -> str:
    count_exprs = ", ".join(
        f"count(*) OVER (PARTITION BY {c}) AS {c}_count" for c in columns
    )
    rank_exprs = ", ".join(
        f"if({c} IS NULL, 0, dense_rank() OVER (ORDER BY {c} IS NULL, {c}_count, {c} DESC))"
        f"::{sql_type} AS {c}_rank"
        for c in columns
    )
    return f"SELECT {passthrough_cols}, {rank_exprs} FROM (SELECT *, {count_exprs} FROM {table})"


_PASSTHROUGH_COLUMNS = "row_id, label, sales, profit, quantity, discount, shipping_cost"
_INDICATORS = ", ".join(
    f"if({c} = min({c}) OVER (), NULL, '{c}=' || coalesce({c}, '<null>'))"
    for c in ONEHOT_CATEGORIES
)

RETURN_FEATURES_RANKED_SQL = f"""
    WITH {RETURN_HISTORY_CTE}
    {_rank_encode(f"{_PASSTHROUGH_COLUMNS}, process_days, prior_returns", "history", RANKED_CATEGORIES, "INT")}
"""

RETURN_FEATURES_ONEHOT_SQL = f"""
    WITH {RETURN_HISTORY_CTE}
    SELECT * REPLACE (list_sort([i FOR i IN indicators IF i IS NOT NULL]) AS indicators)
    FROM (
        SELECT {_PASSTHROUGH_COLUMNS}, month(ordered_on)::INT AS order_month, process_days, prior_returns,
               [{_INDICATORS}] AS indicators
        FROM history
    )
"""

IDENTIFIER_RANK_CODES_SQL = _rank_encode("row_id", "order_lines", IDENTIFIERS, "BIGINT")
