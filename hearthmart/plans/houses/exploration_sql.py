"""DuckDB SQL equivalents of the exploration jobs."""

from hearthmart.plans.houses.exploration import (
    BASEMENT_FINISHES,
    DISCRETE_NUMBERS,
    OPTIONAL_CATEGORIES,
    OPTIONAL_SIZES,
)
from hearthmart.plans.houses.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES, PRICE
from hearthmart.plans.houses.tables_sql import (
    HOUSES_CTE,
    box_cox,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
    population_skewness,
)

_QUARTILES = """
    quantile_cont(price, 0.25) AS q1, median(price) AS median, quantile_cont(price, 0.75) AS q3"""


def _price_boxplot_sql(source_sql: str) -> str:
    return f"""
        WITH {HOUSES_CTE},
        cells AS (FROM ({source_sql}) WHERE level IS NOT NULL),
        boxes AS (SELECT feature, level, count(*) AS houses, {_QUARTILES} FROM cells GROUP BY ALL)
        SELECT *, row_number() OVER (PARTITION BY feature ORDER BY median, level)::INT AS place
        FROM (
            SELECT feature, level, houses, q1, median, q3,
                   min(price) FILTER (inside) AS whisker_low,
                   max(price) FILTER (inside) AS whisker_high,
                   count(*) FILTER (NOT inside) AS outliers
            FROM (
                SELECT *, price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
                FROM cells JOIN boxes USING (feature, level)
            ) GROUP BY ALL
        )"""


SKEW_CORRECTION_PROFILE_SQL = f"""
    WITH {HOUSES_CTE},
    cells AS (
        SELECT feature, value, value - avg(value) OVER (PARTITION BY feature) AS centred,
               unnest(['main', 'mild']) AS setting, unnest([0.75, 1.0]) AS threshold,
               unnest([0.15, 0.2])::DOUBLE AS exponent
        FROM {unpivot_numeric_sql("houses", NUMERIC_FEATURES)}
    )
    SELECT setting, feature, count(value) AS value_count,
           {population_skewness("centred")} AS skew_before,
           (abs(skew_before) > threshold) IS TRUE AS corrected,
           if(corrected, {population_skewness(box_cox("value", "exponent"))}, skew_before)
               AS skew_after
    FROM cells GROUP BY setting, feature, threshold
"""

CORRELATION_MATRIX_SQL = f"""
    WITH {HOUSES_CTE},
    cells AS {unpivot_numeric_sql("sold", [*NUMERIC_FEATURES, PRICE])}
    SELECT column_a, column_b, count(x) AS pair_count,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM (
        SELECT a.feature AS column_a, b.feature AS column_b,
               if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
        FROM cells a JOIN cells b USING (house_id)
    ) GROUP BY column_a, column_b
"""

FEATURE_HISTOGRAMS_SQL = f"""
    WITH {HOUSES_CTE},
    cells AS {unpivot_numeric_sql("sold", [*NUMERIC_FEATURES, PRICE])},
    points AS (
        SELECT feature, 'raw' AS scale, value AS x FROM cells WHERE value IS NOT NULL
        UNION ALL SELECT feature, 'log', ln(if(value > 0, value, 1)) FROM cells WHERE value >= 0
    ),
    axes AS (
        SELECT feature, scale, if(feature = 'sale_price', 50, 10) AS bins,
               min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
               max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM points GROUP BY feature, scale
    ),
    filled AS (
        SELECT feature, scale, least(floor(bins * (x - lo) / (hi - lo) + 1e-9), bins - 1) AS bin,
               count(*) AS n
        FROM points JOIN axes USING (feature, scale) GROUP BY ALL
    )
    SELECT feature, scale, bin::INT AS bin, lo + bin * (hi - lo) / bins AS lower_edge,
           lo + (bin + 1) * (hi - lo) / bins AS upper_edge, coalesce(n, 0) AS houses
    FROM (SELECT *, unnest(range(bins)) AS bin FROM axes)
    LEFT JOIN filled USING (feature, scale, bin)
"""

PRICE_BOXES_BY_LEVEL_SQL = _price_boxplot_sql(f"""
    SELECT feature, level, price FROM {unpivot_categorical_sql("sold", CATEGORICAL_FEATURES)}
    UNION ALL SELECT 'mo_sold|neighborhood', mo_sold || '|' || neighborhood, sale_price FROM sold
""")

PRICE_BOXES_BY_NUMBER_SQL = _price_boxplot_sql(
    f"FROM {unpivot_categorical_sql('sold', DISCRETE_NUMBERS)}"
)

PRICE_BOXES_BY_OPTIONAL_PART_SQL = _price_boxplot_sql(f"""
    SELECT feature, coalesce(level, '(absent)') AS level, price
    FROM {unpivot_categorical_sql("sold", OPTIONAL_CATEGORIES)}
""")

PRICE_TREND_LINES_SQL = f"""
    WITH {HOUSES_CTE},
    cells AS {unpivot_numeric_sql("sold", NUMERIC_FEATURES)},
    points AS (
        SELECT feature, 'all' AS scope, value AS x, price FROM cells
        UNION ALL
        SELECT feature, 'in_range',
               CASE WHEN feature = 'bsmt_fin_sf1' AND value >= 3000 THEN NULL
                    WHEN feature = 'total_bsmt_sf' AND value >= 5000 THEN NULL
                    WHEN value > 0 THEN value END, price
        FROM cells WHERE feature IN {OPTIONAL_SIZES}
    )
    SELECT feature, scope, count(x) AS houses,
           if(min(x) < max(x), regr_slope(price, x), NULL) AS slope,
           if(min(x) < max(x), regr_intercept(price, x), NULL) AS intercept,
           if(min(x) < max(x) AND regr_syy(price, x) > 0, corr(price, x) ** 2, NULL) AS r2
    FROM points GROUP BY feature, scope
"""

PRICE_DENSITY_CURVE_SQL = """
    WITH logs AS (SELECT ln(1 + sale_price) AS y FROM house_train),
    shape AS (
        SELECT min(y) AS lo, max(y) AS hi, avg(y) AS fit_mean, stddev_pop(y) AS fit_sd,
               stddev_samp(y) * pow(count(*), -0.2) AS h
        FROM logs HAVING lo < hi
    ),
    grid AS (
        SELECT *, lo - 3 * h + point * (hi - lo + 6 * h) / 99 AS x
        FROM (SELECT *, unnest(range(100))::INT AS point FROM shape)
    )
    SELECT point, x,
           (SELECT avg(exp(-pow((x - y) / h, 2) / 2)) FROM logs) / h / sqrt(2 * pi()) AS density,
           fit_mean, fit_sd,
           exp(-pow((x - fit_mean) / fit_sd, 2) / 2) / fit_sd / sqrt(2 * pi()) AS normal_density
    FROM grid
"""

MONTHLY_PRICE_PROFILE_SQL = f"""
    WITH dated AS (
        SELECT yr_sold, mo_sold, neighborhood, sale_price AS price FROM house_train
        WHERE yr_sold BETWEEN 1 AND 9999 AND mo_sold BETWEEN 1 AND 12
    )
    SELECT yr_sold * 100 + mo_sold AS year_month, neighborhood,
           make_date(yr_sold, mo_sold, 1) AS month_start, count(*) AS houses, {_QUARTILES}
    FROM (
        FROM dated WHERE neighborhood != '(all)'
        UNION ALL SELECT * REPLACE ('(all)' AS neighborhood) FROM dated
    ) GROUP BY yr_sold, mo_sold, neighborhood
"""

NEIGHBORHOOD_SUMMARY_SQL = f"""
    WITH {HOUSES_CTE}
    SELECT *, if(train_houses > 0,
                 row_number() OVER (ORDER BY train_houses DESC, neighborhood) - 1, NULL)::INT
                  AS frequency_index
    FROM (
        SELECT neighborhood,
               count(*) FILTER (split = 'train') AS train_houses,
               count(*) FILTER (split = 'test') AS test_houses,
               count(lot_frontage) AS frontage_count,
               median(lot_frontage) AS median_frontage,
               median(overall_qual) FILTER (split = 'train') AS median_quality
        FROM houses WHERE neighborhood IS NOT NULL GROUP BY neighborhood
    )
"""

_AREA_PER_FINISH = ", ".join(
    f"sum(area) FILTER (finish = '{finish}')::BIGINT AS {finish.lower()}"
    for finish in BASEMENT_FINISHES
)
BASEMENT_AREA_BY_FINISH_SQL = f"""
    WITH {HOUSES_CTE}
    SELECT neighborhood, {_AREA_PER_FINISH},
           sum(area) FILTER ((finish IN {BASEMENT_FINISHES}) IS NOT TRUE)::BIGINT AS other
    FROM (
        SELECT neighborhood, unnest([bsmt_fin_type1, bsmt_fin_type2]) AS finish,
               unnest([coalesce(bsmt_fin_sf1, 0), coalesce(bsmt_fin_sf2, 0)]) AS area
        FROM houses WHERE neighborhood IS NOT NULL
    ) GROUP BY neighborhood
"""
