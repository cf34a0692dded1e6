"""DuckDB SQL for unioning the house tables and unpivoting them to long format."""

from collections.abc import Sequence

HOUSES_CTE = """
    houses AS (
        SELECT 'train' AS split, * FROM house_train
        UNION ALL BY NAME SELECT 'test' AS split, * FROM house_test
    ),
    sold AS (FROM houses WHERE split = 'train')"""


def _unpivot_sql(
    table: str, columns: Sequence[str], value_col: str, sql_type: str
) -> str:
    return f"""(
        FROM (SELECT split, house_id, sale_price AS price, COLUMNS({list(columns)})::{sql_type}
              FROM {table})
        UNPIVOT INCLUDE NULLS ({value_col} FOR feature IN ({", ".join(columns)})))"""


def unpivot_numeric_sql(table: str, columns: Sequence[str]) -> str:
    """Build a subquery of ``split``, ``house_id``, ``price``, ``feature`` and DOUBLE ``value``."""
    return _unpivot_sql(table, columns, "value", "DOUBLE")


def unpivot_categorical_sql(table: str, columns: Sequence[str]) -> str:
    """Build a subquery of ``split``, ``house_id``, ``price``, ``feature`` and VARCHAR ``level``."""
    return _unpivot_sql(table, columns, "level", "VARCHAR")


def population_skewness(x: str) -> str:
    """Build a population skewness aggregate by undoing DuckDB's sample bias correction."""
    n = f"count({x})::DOUBLE"
    skewness_expr = f"coalesce(skewness({x}) * ({n} - 2) / sqrt({n} * ({n} - 1)), 0)"
    return f"if(min({x}) < max({x}), {skewness_expr}, NULL)"


def box_cox(x: str, power: str | float) -> str:
    """Build a SQL expression for the Box-Cox transform of ``1 + x``."""
    return f"if({x} > -1, (pow(1 + {x}, {power}) - 1) / {power}, NULL)"
