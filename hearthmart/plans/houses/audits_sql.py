"""DuckDB reference queries for the house audit jobs."""

from hearthmart.plans.houses.tables import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    PAIRED_COLUMNS,
    exclude_columns,
)
from hearthmart.plans.houses.tables_sql import (
    HOUSES_CTE,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
)
from hearthmart.sources.csv_files_sql import records_sql
from hearthmart.sources.schemas import HOUSE_TRAIN_LAYOUT, HOUSE_TEST_LAYOUT

LOAD_HOUSE_FILES_SQL = f"""
    SELECT 'train' AS split, * EXCLUDE (line_id)
    FROM ({records_sql("(FROM house_csv WHERE file_name LIKE 'train%')", HOUSE_TRAIN_LAYOUT)})
    UNION ALL BY NAME
    SELECT 'test' AS split, * EXCLUDE (line_id)
    FROM ({records_sql("(FROM house_csv WHERE file_name NOT LIKE 'train%')", HOUSE_TEST_LAYOUT)})
"""

HOUSE_PROFILE_REPORT_SQL = f"""
    WITH {HOUSES_CTE},
    cells AS (
        SELECT *, count(*) OVER (PARTITION BY split, feature, value, level) AS copies,
               feature IN {NUMERIC_FEATURES} AS is_number
        FROM (
            FROM {unpivot_numeric_sql("houses", [*NUMERIC_FEATURES, "ms_sub_class"])}
            UNION ALL BY NAME FROM {unpivot_categorical_sql("houses", exclude_columns(CATEGORICAL_FEATURES, "ms_sub_class"))}
        )
    )
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY null_count DESC, feature)::INT
                  AS null_place
    FROM (
        SELECT split, feature, if(is_number, 'numeric', 'category') AS kind,
               count(*) AS row_count,
               count(*) - count(value) - count(level) AS null_count,
               count(DISTINCT value) + count(DISTINCT level) AS distinct_count,
               any_value(level ORDER BY copies DESC, level) AS mode_text,
               any_value(value ORDER BY copies DESC, value) AS mode_number,
               min(value) FILTER (is_number) AS min_value,
               max(value) FILTER (is_number) AS max_value
        FROM cells GROUP BY split, feature, is_number
    )
"""

MOST_MISSING_FEATURES_SQL = f"""
    WITH {HOUSES_CTE}
    SELECT feature, count(*) AS null_count,
           row_number() OVER (ORDER BY count(*) DESC, feature)::INT AS place
    FROM {unpivot_categorical_sql("houses", FEATURES)} WHERE level IS NULL
    GROUP BY feature QUALIFY place <= 20
"""

NULL_DRIFT_ROWS_SQL = f"""
    WITH {HOUSES_CTE},
    gaps AS (FROM {unpivot_categorical_sql("houses", FEATURES)} WHERE level IS NULL),
    new_gaps AS (
        SELECT house_id, list(feature ORDER BY feature) AS names FROM gaps
        WHERE split = 'test' AND feature NOT IN (SELECT feature FROM gaps WHERE split = 'train')
        GROUP BY house_id
    )
    SELECT house_id, names IS NOT NULL AS affected, coalesce(names, []) AS gap_columns
    FROM house_test LEFT JOIN new_gaps USING (house_id)
"""

SIBLING_LEVEL_MISMATCH_SQL = f"WITH {HOUSES_CTE}" + " UNION ALL".join(
    f"""
    SELECT '{pair}' AS pair, {column} AS level, '{column}' AS only_in, count(*) AS houses
    FROM houses h
    WHERE {column} IS NOT NULL AND NOT EXISTS (FROM houses s WHERE s.{paired_column} = h.{column})
    GROUP BY {column}"""
    for pair, columns in PAIRED_COLUMNS.items()
    for column, paired_column in (columns, columns[::-1])
)

ODD_HOUSE_AUDIT_SQL = f"""
    WITH {HOUSES_CTE}
    SELECT split, house_id, exterior1, exterior2,
           (exterior1 = exterior2) IS NOT TRUE AS exterior_differs,
           (bsmt_fin_sf1 > 0 AND bsmt_fin_type1 IS NULL
               OR bsmt_fin_sf2 > 0 AND bsmt_fin_type2 IS NULL) IS TRUE AS untyped_area,
           1 - bsmt_unf_sf::DOUBLE / nullif(total_bsmt_sf, 0) AS finished_share
    FROM houses WHERE exterior_differs OR untyped_area OR finished_share IS NULL
"""

BASEMENT_FINISH_SUMMARY_SQL = f"""
    WITH {HOUSES_CTE}
    SELECT split, count(*) AS houses,
           count(*) FILTER (total_bsmt_sf = 0) AS without_basement,
           count(*) - count(share) AS share_undefined,
           count(*) FILTER (bsmt_fin_sf1::BIGINT + bsmt_fin_sf2 + bsmt_unf_sf != total_bsmt_sf)
               AS parts_differ_from_total,
           min(share) AS min_share, avg(share) AS mean_share
    FROM (SELECT *, 1 - bsmt_unf_sf::DOUBLE / nullif(total_bsmt_sf, 0) AS share FROM houses)
    GROUP BY split
"""

STACK_AND_NUMBER_HOUSES_SQL = f"""
    WITH {HOUSES_CTE}
    SELECT split, house_id, row_number() OVER (ORDER BY split DESC, house_id) - 1 AS "position",
           neighborhood, overall_qual, sale_price
    FROM houses
"""
