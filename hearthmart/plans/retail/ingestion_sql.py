"""DuckDB SQL equivalents of the ingestion jobs."""

from hearthmart.plans.retail.lines_sql import LINES_CTE
from hearthmart.sources.csv_files_sql import records_sql
from hearthmart.sources.schemas import ORDER_LINES_LAYOUT

_RECORDS = records_sql("order_csv", ORDER_LINES_LAYOUT)

LOAD_ORDER_FILES_SQL = f"SELECT * EXCLUDE (line_id, delivery_no) FROM ({_RECORDS})"

UPSERT_ORDER_DELIVERIES_SQL = f"""
    SELECT {", ".join(ORDER_LINES_LAYOUT.columns)}, delivery_no
    FROM (FROM order_lines UNION ALL BY NAME FROM ({_RECORDS}) WHERE status = 'ok')
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY delivery_no DESC NULLS LAST, line_id DESC) = 1
"""

CLEAN_ORDER_LINES_SQL = f"""
    WITH {LINES_CTE}
    SELECT row_id, order_id, sales, profit, ordered_on, shipped_on,
           year(ordered_on)::INT AS order_year,
           month(ordered_on)::INT AS order_month,
           day(ordered_on)::INT AS order_day,
           dayofyear(ordered_on)::INT AS order_day_of_year,
           strftime(ordered_on, '%Y%m')::INT AS order_year_month,
           strftime(shipped_on, '%Y%m')::INT AS ship_year_month,
           process_days,
           (sales_amount IS NOT NULL AND sales IS NULL)
               OR (profit_amount IS NOT NULL AND profit IS NULL)
               OR (order_date IS NOT NULL AND ordered_on IS NULL)
               OR (ship_date IS NOT NULL AND shipped_on IS NULL) AS has_bad_text
    FROM lines
"""

MERGE_ORDERS_RETURNS_SQL = """
    SELECT CASE WHEN r.order_id IS NULL THEN 'line_only'
                WHEN l.order_id IS NULL THEN 'return_only' ELSE 'both' END AS side,
           coalesce(l.order_id, r.order_id) AS order_id, row_id, customer_id, product_id, quantity,
           l.region_name AS order_region, returned, r.region_name AS return_region
    FROM order_lines l FULL JOIN order_returns r ON l.order_id = r.order_id
"""
