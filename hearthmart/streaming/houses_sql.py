"""DuckDB SQL for the drift monitor's expected output after all test houses are processed."""

from hearthmart.plans.houses.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from hearthmart.plans.houses.tables_sql import (
    HOUSES_CTE,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
)

STREAM_FEATURE_DRIFT_SQL = f"""
    WITH {HOUSES_CTE},
    cells AS (
        SELECT split, feature, value IS NULL AS gap,
               value BETWEEN min(value) FILTER (split = 'train') OVER (PARTITION BY feature)
                   AND max(value) FILTER (split = 'train') OVER (PARTITION BY feature) AS covered
        FROM {unpivot_numeric_sql("houses", NUMERIC_FEATURES)}
        UNION ALL
        SELECT split, feature, level IS NULL,
               bool_or(split = 'train') OVER (PARTITION BY feature, level)
        FROM {unpivot_categorical_sql("houses", CATEGORICAL_FEATURES)}
    )
    SELECT feature,
           count(*) FILTER (split = 'test') AS arrived,
           count(*) FILTER (split = 'test' AND gap) AS null_count,
           count(*) FILTER (split = 'test' AND NOT gap AND covered IS NOT TRUE) AS outside_count,
           null_count > 0 AND NOT bool_or(split = 'train' AND gap) AS new_gap
    FROM cells GROUP BY feature
"""
