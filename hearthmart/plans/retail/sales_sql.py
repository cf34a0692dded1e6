"""DuckDB SQL equivalents of the sales reports."""

from hearthmart.plans.retail.lines_sql import LINES_CTE

SEASONAL_INVENTORY_REPORT_SQL = f"""
    WITH {LINES_CTE},
    dated AS (
        FROM lines UNPIVOT (dated_on FOR basis IN (ordered_on AS "Order", shipped_on AS "Ship"))
    ),
    periods AS (
        FROM (
            SELECT basis, category, quantity, strftime(dated_on, '%Y%m')::INT AS year_month,
                   month(dated_on)::INT AS "month", dayofyear(dated_on)::INT AS day_of_year
            FROM dated
        ) UNPIVOT (period FOR grain IN (year_month, "month", day_of_year))
    )
    SELECT basis, grain, period, category, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM (
        FROM periods WHERE category != '(all)'
        UNION ALL SELECT * REPLACE ('(all)' AS category) FROM periods
    )
    GROUP BY ALL
"""

MONTH_CATEGORY_PIVOT_SQL = f"""
    WITH {LINES_CTE}
    SELECT month(ordered_on)::INT AS order_month,
           sum(units) FILTER (category = 'Devices')::BIGINT AS devices,
           sum(units) FILTER (category = 'Interiors')::BIGINT AS interiors,
           sum(units) FILTER (category = 'Stationery')::BIGINT AS stationery,
           sum(units) FILTER (category NOT IN ('Devices', 'Interiors', 'Stationery'))::BIGINT
               AS other_categories
    FROM (SELECT *, coalesce(quantity, 0) AS units FROM lines)
    WHERE ordered_on IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
"""

MONTHLY_MEAN_SALES_SQL = f"""
    WITH {LINES_CTE}
    SELECT date_trunc('month', ordered_on)::DATE AS month_start,
           count(sales) AS line_count,
           avg(sales) AS mean_sales,
           avg(sales) - 1.96 * stddev_samp(sales) / sqrt(count(sales)) AS ci_low,
           avg(sales) + 1.96 * stddev_samp(sales) / sqrt(count(sales)) AS ci_high
    FROM lines WHERE ordered_on IS NOT NULL
    GROUP BY 1
"""

LOSSES_BY_YEAR_SQL = f"""
    WITH {LINES_CTE}
    SELECT year(ordered_on)::INT AS order_year,
           count(*) AS line_count,
           coalesce(sum(sales), 0)::DECIMAL(28, 2) AS sales,
           sum(profit)::DECIMAL(28, 2) AS profit,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(shipping_cost), 0) AS shipping_cost
    FROM lines WHERE lines.profit < 0 AND ordered_on IS NOT NULL
    GROUP BY 1
"""

PROFIT_ON_SALES_LINE_SQL = f"""
    WITH {LINES_CTE}
    SELECT row_id, sales, profit,
           nullif(regr_slope(profit, sales) OVER (), 'NaN') AS slope,
           nullif(regr_intercept(profit, sales) OVER (), 'NaN') AS intercept,
           intercept + slope * sales AS expected_profit
    FROM lines
"""

DESCRIBE_ORDER_LINES_SQL = f"""
    WITH {LINES_CTE},
    cells AS (
        FROM (
            SELECT COLUMNS(['sales', 'profit', 'quantity', 'discount', 'shipping_cost'])::DOUBLE
            FROM lines
        ) UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(*)))
    )
    SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM cells GROUP BY measure
"""
