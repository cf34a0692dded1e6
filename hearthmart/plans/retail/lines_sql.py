"""DuckDB SQL for the cleaned, labelled order lines, as common table expressions."""


def _parse_money_sql(raw_col: str) -> str:
    stripped = f"trim(regexp_replace({raw_col}, '[$,]', '', 'g'), ' ')"
    is_decimal = rf"regexp_full_match({stripped}, '[+-]?(\d+\.?\d*|\.\d+)')"
    return f"if({is_decimal}, try_cast({stripped} AS DECIMAL(18, 2)), NULL)"


def _parse_date_sql(raw_col: str) -> str:
    trimmed = f"trim({raw_col}, ' ')"
    month, day, year = (f"split_part({trimmed}, '/', {part})" for part in (1, 2, 3))
    return rf"""try_cast(CASE
        WHEN contains({trimmed}, '0000') THEN NULL
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/(\d\d|\d\d\d\d)')
            THEN concat_ws('-', lpad({year}, 4, '20'), {month}, {day})
        WHEN regexp_full_match({trimmed}, '\d\d\d\d-\d\d-\d\d') THEN {trimmed}
        END AS DATE)"""


LINES_CTE = f"""
    lines AS (
        SELECT *,
               {_parse_money_sql("sales_amount")} AS sales,
               {_parse_money_sql("profit_amount")} AS profit,
               {_parse_date_sql("order_date")} AS ordered_on,
               {_parse_date_sql("ship_date")} AS shipped_on,
               (shipped_on - ordered_on)::INT AS process_days,
               (order_id IN (SELECT order_id FROM order_returns WHERE returned = 'Yes'))::INT
                   AS label
        FROM order_lines
    )"""

RETURN_HISTORY_CTE = f"""{LINES_CTE},
    history AS (
        SELECT *,
               if(product_id IS NULL, 0, sum(label) OVER (PARTITION BY product_id))::BIGINT
                   AS product_returns,
               if(product_id IS NULL OR ordered_on IS NULL, 0, coalesce(sum(label) OVER (
                   PARTITION BY product_id ORDER BY ordered_on NULLS LAST
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
               ), 0))::BIGINT AS prior_returns
        FROM lines
    )"""
