"""DuckDB reference queries for the standalone encoding jobs."""

from hearthmart.plans.houses.tables import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    PRICE,
)
from hearthmart.plans.houses.tables_sql import HOUSES_CTE, unpivot_categorical_sql

LEVEL_DICTIONARY_SQL = f"""
    WITH {HOUSES_CTE}
    SELECT feature, level, count(*) AS houses,
           row_number() OVER (PARTITION BY feature ORDER BY count(*), level DESC)::INT AS rank_code,
           row_number() OVER (PARTITION BY feature ORDER BY level)::INT - 1 AS alphabet_code
    FROM {unpivot_categorical_sql("houses", CATEGORICAL_FEATURES)} WHERE level IS NOT NULL
    GROUP BY feature, level
"""

FOLD_SAFE_RANK_CODES_SQL = f"""
    WITH {HOUSES_CTE},
    folds AS (SELECT split, house_id, ntile(5) OVER (ORDER BY house_id)::INT - 1 AS fold FROM sold),
    cells AS (FROM {unpivot_categorical_sql("houses", CATEGORICAL_FEATURES)} LEFT JOIN folds USING (split, house_id)),
    codes AS (
        SELECT held_out, feature, level,
               row_number() OVER (PARTITION BY held_out, feature ORDER BY count(*), level DESC) AS n
        FROM (SELECT *, unnest([0, 1, 2, 3, 4, -1]) AS held_out FROM cells)
        WHERE fold != held_out AND level IS NOT NULL
        GROUP BY held_out, feature, level
    )
    SELECT split, house_id, c.feature, fold, coalesce(n, 0)::INT AS code
    FROM cells c LEFT JOIN codes d
        ON d.held_out = coalesce(fold, -1) AND d.feature = c.feature AND d.level = c.level
"""

FIRST_SEEN_CODES_SQL = f"""
    WITH {HOUSES_CTE},
    cells AS (
        SELECT *,
               min(house_id) OVER (PARTITION BY feature, if(level = '-0.0', '0.0', level)) AS debut
        FROM {unpivot_categorical_sql("sold", [*FEATURES, PRICE])}
    )
    SELECT house_id, feature,
           if(level IS NULL, 0, dense_rank() OVER (
               PARTITION BY feature ORDER BY level IS NULL, debut))::INT - 1 AS code
    FROM cells
"""

_Z_SCORES = ", ".join(f"""coalesce(
        ({c} - (SELECT avg({c}) FROM house_train))
            / (SELECT stddev_pop({c}) FROM house_train HAVING min({c}) < max({c})),
        {c} * 0) AS {c}""" for c in NUMERIC_FEATURES)
STANDARDIZE_FEATURES_SQL = (
    f"WITH {HOUSES_CTE} SELECT split, house_id, {_Z_SCORES} FROM houses"
)
