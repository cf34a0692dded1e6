"""DuckDB SQL equivalents of the return reports."""

from hearthmart.plans.retail.lines_sql import RETURN_HISTORY_CTE, LINES_CTE
from hearthmart.plans.retail.returns import RETURN_SCORES

RETURNS_REPORT_SQL = f"""
    WITH {LINES_CTE},
    sent_back AS (FROM lines WHERE label = 1),
    items AS (
        SELECT 'year_all' AS section, year(ordered_on)::VARCHAR AS item, profit FROM lines
        UNION ALL SELECT 'year', year(ordered_on)::VARCHAR, profit FROM sent_back
        UNION ALL SELECT 'order_region', region_name, profit FROM sent_back
        UNION ALL SELECT 'category', category, profit FROM sent_back
        UNION ALL SELECT 'sub_category', sub_category, profit FROM sent_back
        UNION ALL SELECT 'return_region', r.region_name, profit
            FROM sent_back JOIN (SELECT DISTINCT * FROM order_returns WHERE returned = 'Yes') r
            USING (order_id)
    ),
    customers AS (
        SELECT count(*) AS n FROM sent_back WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
    SELECT *, row_number() OVER (PARTITION BY section ORDER BY tally DESC, item)::INT AS place
    FROM (
        SELECT section, item, count(*) AS tally, coalesce(sum(profit), 0)::DECIMAL(28, 2) AS profit
        FROM items WHERE item IS NOT NULL GROUP BY section, item
        UNION ALL SELECT 'customers', 'over_1', count(*), NULL FROM customers WHERE n > 1
        UNION ALL SELECT 'customers', 'over_5', count(*), NULL FROM customers WHERE n > 5
    )
"""

RETURN_RATES_SQL = f"""
    WITH {LINES_CTE}
    SELECT *,
           returned_lines / line_count AS line_rate,
           returned_orders / order_count AS order_rate,
           row_number() OVER (PARTITION BY dimension ORDER BY order_rate DESC, level)::INT AS place
    FROM (
        SELECT dimension, level,
               count(*) AS line_count,
               count(*) FILTER (label = 1) AS returned_lines,
               count(DISTINCT order_id) AS order_count,
               count(DISTINCT order_id) FILTER (label = 1) AS returned_orders
        FROM lines UNPIVOT (level FOR dimension IN (region_name, category, sub_category))
        GROUP BY ALL
    )
"""

PRODUCT_RETURN_HISTORY_SQL = f"""
    WITH {RETURN_HISTORY_CTE}
    SELECT row_id, product_id, ordered_on, label, product_returns, prior_returns FROM history
"""

RETURN_CONFUSION_MATRIX_SQL = f"""
    WITH {RETURN_HISTORY_CTE},
    ruled AS (SELECT label, (prior_returns > 0)::INT AS predicted FROM history)
    SELECT label, predicted,
           (SELECT count(*) FROM ruled r WHERE r.label = c.label AND r.predicted = c.predicted)
               AS line_count,
           (SELECT avg((label = predicted)::INT) FROM ruled) AS accuracy,
           (SELECT avg(label) FROM ruled WHERE predicted = 1) AS "precision",
           (SELECT avg(predicted) FROM ruled WHERE label = 1) AS recall,
           (SELECT (avg(predicted) FILTER (label = 1) + avg(1 - predicted) FILTER (label = 0)) / 2
               FROM ruled) AS balanced_accuracy
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(label, predicted)
"""

# Compute AUC from the Mann-Whitney U statistic, using the mid-rank sum of the returned lines.
RETURN_SCORE_AUC_SQL = f"""
    WITH {RETURN_HISTORY_CTE},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY score_name ORDER BY x NULLS LAST)
                  + (count(*) OVER (PARTITION BY score_name, x) - 1) / 2 AS mid_rank
        FROM (SELECT label, COLUMNS({list(RETURN_SCORES)})::DOUBLE FROM history)
        UNPIVOT INCLUDE NULLS (x FOR score_name IN ({", ".join(RETURN_SCORES)}))
    )
    SELECT score_name,
           count(x) FILTER (label = 1) AS positives,
           count(x) FILTER (label = 0) AS negatives,
           (sum(mid_rank) FILTER (label = 1 AND x IS NOT NULL) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY score_name
"""
