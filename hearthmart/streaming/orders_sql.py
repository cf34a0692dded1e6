"""DuckDB SQL for the order streams' expected output after all input is processed."""

from hearthmart.plans.retail.lines_sql import LINES_CTE

STREAM_MONTHLY_QUANTITY_SQL = f"""
    WITH {LINES_CTE}
    SELECT strftime(ordered_on, '%Y%m')::INT AS year_month, category,
           count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM lines WHERE ordered_on IS NOT NULL AND category IS NOT NULL
    GROUP BY 1, 2
"""

STREAM_RETURNED_LINES_SQL = f"""
    WITH {LINES_CTE}
    SELECT row_id, order_id, customer_id, product_id, ordered_on, profit FROM lines WHERE label = 1
"""

STREAM_REPEAT_RETURNERS_SQL = f"""
    WITH {LINES_CTE}
    SELECT customer_id, count(*) AS returned_lines, count(DISTINCT order_id) AS returned_orders,
           count(*) > 5 AS over_5
    FROM lines WHERE label = 1 AND customer_id IS NOT NULL
    GROUP BY customer_id HAVING count(*) > 1
"""
