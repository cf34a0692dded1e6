"""DuckDB SQL equivalents of the preprocessing recipes.

The recipes add a column per level. These queries use long-format rows of ``split``,
``house_id``, ``feature`` and ``value`` instead, so they share none of the recipes' logic.
"""

from hearthmart.plans.houses.recipes import (
    LABEL_ENCODED_COLUMNS,
    MERGED_NUMBERS,
    OPTIONAL_PARTS,
    PLAIN_CATEGORIES,
    SALE_DATE,
    DEFAULT_LEVELS,
)
from hearthmart.plans.houses.tables import (
    BASEMENT_AREAS,
    BASEMENT_BATHS,
    BASEMENT_TYPES,
    CATEGORICAL_FEATURES,
    EXTERIOR_COLUMNS,
    GRADE_COLUMNS,
    NUMERIC_FEATURES,
    PORCH_AREAS,
    exclude_columns,
)
from hearthmart.plans.houses.tables_sql import (
    HOUSES_CTE,
    box_cox,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
    population_skewness,
)

_LONG_FORMAT_COLUMNS = "split, house_id, feature, value"
_TEXT_SORT_KEY = "level"
_NUMERIC_SUBCLASS_SORT_KEY = "if(feature = 'ms_sub_class', lpad(level, 12, '0'), level)"
_PORCH_TOTAL = "open_porch_sf::DOUBLE + enclosed_porch + three_ssn_porch + screen_porch"
_FILLED_FRONTAGE = """
    coalesce(lot_frontage, median(lot_frontage) FILTER (neighborhood IS NOT NULL)
        OVER (PARTITION BY neighborhood)) AS lot_frontage"""


def _union(*relations: str) -> str:
    return (
        "("
        + " UNION ALL ".join(
            f"SELECT {_LONG_FORMAT_COLUMNS} FROM {relation}" for relation in relations
        )
        + ")"
    )


def _select_nonzero(*relations: str) -> str:
    return f"SELECT {_LONG_FORMAT_COLUMNS} FROM {_union(*relations)} WHERE value IS DISTINCT FROM 0"


def _respelt(column: str) -> str:
    return f"""replace(replace(replace({column},
        'Brk Cmn', 'BrkComm'), 'CmentBd', 'CemntBd'), 'Wd Shng', 'WdShing')"""


def _aggregate_named_features(
    table: str, agg_expr: str, *feature_exprs: tuple[str, str]
) -> str:
    """Build rows from (name, value) expressions and apply ``agg_expr`` per house and feature."""
    union_sql = " UNION ALL ".join(
        f"SELECT split, house_id, {name} AS feature, ({value})::DOUBLE AS part FROM {table}"
        for name, value in feature_exprs
    )
    return f"""(
        SELECT split, house_id, feature, {agg_expr} AS value FROM ({union_sql})
        WHERE feature IS NOT NULL GROUP BY split, house_id, feature)"""


def _encode_grades(table: str) -> str:
    score = "coalesce(list_position(['Po', 'Fa', 'TA', 'Gd', 'Ex'], level), 0)"
    return f"(SELECT *, {score}::DOUBLE AS value FROM {unpivot_categorical_sql(table, GRADE_COLUMNS)})"


def _rank_encode(relation: str, sort_key: str) -> str:
    return f"""(
        SELECT *, dense_rank() OVER (PARTITION BY feature ORDER BY n, {sort_key} DESC)::DOUBLE AS value
        FROM (SELECT *, count(*) OVER (PARTITION BY feature, level) AS n FROM {relation})
        WHERE level IS NOT NULL)"""


def _onehot_encode(relation: str, drop_first_by: str | None = None) -> str:
    keep_condition = "true"
    if drop_first_by:
        min_sort_key = f"min({drop_first_by}) OVER (PARTITION BY feature)"
        keep_condition = f"level IS NULL OR {drop_first_by} > {min_sort_key}"
    return f"""(
        SELECT split, house_id, feature || '=' || coalesce(level, '<null>') AS feature,
               1::DOUBLE AS value
        FROM (SELECT *, {keep_condition} AS wanted FROM {relation}) WHERE wanted)"""


def _impute_median(relation: str) -> str:
    imputed_value = "coalesce(value, median(value) OVER (PARTITION BY feature))"
    return (
        f"(SELECT split, house_id, feature, {imputed_value} AS value FROM {relation})"
    )


def _correct_skew(relation: str, threshold: float, power: float) -> str:
    """Apply Box-Cox to skewed features. A house with no row for a feature counts as 0."""
    return f"""(
        WITH numbers AS MATERIALIZED {relation},
        padded AS (
            SELECT feature, value FROM numbers
            UNION ALL
            SELECT feature, unnest(range((SELECT count(*) FROM houses) - n)) * 0
            FROM (SELECT feature, count(*) AS n FROM numbers GROUP BY feature)
        ),
        skews AS (
            SELECT feature, {population_skewness("value")} AS skew FROM padded GROUP BY feature
        )
        SELECT split, house_id, feature,
               if(abs(skew) > {threshold}, {box_cox("value", power)}, value) AS value
        FROM numbers JOIN skews USING (feature))"""


_MERGED_CTES = f"""{HOUSES_CTE},
    known AS (
        SELECT * REPLACE (
            coalesce({_respelt("exterior1")}, 'Unknown') AS exterior1,
            coalesce({_respelt("exterior2")}, 'Unknown') AS exterior2,
            coalesce(first_flr_sf, 0) AS first_flr_sf,
            coalesce(second_flr_sf, 0) AS second_flr_sf,
            coalesce(total_bsmt_sf, 0) AS total_bsmt_sf)
        FROM houses
    )"""
_MERGED_FEATURES = _union(
    _aggregate_named_features(
        "known",
        "max(part)",
        ("'exterior=' || exterior1", "1"),
        ("'exterior=' || exterior2", "1"),
        ("'condition=' || coalesce(condition1, 'Unknown')", "1"),
        ("'condition=' || coalesce(condition2, 'Unknown')", "1"),
        ("'total_porch_sf'", _PORCH_TOTAL),
    ),
    _aggregate_named_features(
        "known",
        "coalesce(sum(part), 0)",
        (
            "'bsmt=' || nullif(coalesce(bsmt_fin_type1, 'Unknown'), 'Unf')",
            "bsmt_fin_sf1",
        ),
        (
            "'bsmt=' || nullif(coalesce(bsmt_fin_type2, 'Unknown'), 'Unf')",
            "bsmt_fin_sf2",
        ),
        (
            "if('Unf' IN (bsmt_fin_type1, bsmt_fin_type2), 'bsmt=Unf', NULL)",
            "bsmt_unf_sf",
        ),
        ("'mas_vnr=' || coalesce(mas_vnr_type, 'Unknown')", "mas_vnr_area"),
        ("'total_flr_sf'", "first_flr_sf::DOUBLE + second_flr_sf + total_bsmt_sf"),
        ("'bsmt_bath'", "bsmt_full_bath"),
        ("'bsmt_bath'", "bsmt_half_bath / 2"),
    ),
)

HOUSE_MERGED_FEATURES_SQL = f"WITH {_MERGED_CTES} {_select_nonzero(_MERGED_FEATURES)}"

_MODE_FILLS = ", ".join(
    f"""coalesce({c}, (SELECT {c} FROM houses WHERE {c} IS NOT NULL
                       GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"""
    for c in ("electrical", "kitchen_qual", "sale_type")
)
_MAIN_CTES = f"""{_MERGED_CTES},
    filled AS (
        SELECT * REPLACE (
            {_FILLED_FRONTAGE},
            coalesce(garage_yr_blt, 0) AS garage_yr_blt,
            coalesce(garage_area, 0) AS garage_area,
            coalesce(garage_cars, 0) AS garage_cars,
            coalesce(functional, 'Typ') AS functional,
            {_MODE_FILLS})
        FROM known
    )"""
_MAIN_NUMBERS = _correct_skew(
    _union(
        _MERGED_FEATURES,
        _encode_grades("filled"),
        unpivot_numeric_sql(
            "filled", exclude_columns(NUMERIC_FEATURES, *MERGED_NUMBERS, *SALE_DATE)
        ),
    ),
    threshold=0.75,
    power=0.15,
)
_MAIN_LEVELS = unpivot_categorical_sql("filled", PLAIN_CATEGORIES + SALE_DATE)

HOUSE_FEATURES_RANKED_SQL = f"""
    WITH {_MAIN_CTES} {_select_nonzero(_MAIN_NUMBERS, _rank_encode(_MAIN_LEVELS, _TEXT_SORT_KEY))}
"""

HOUSE_FEATURES_ONEHOT_SQL = f"""
    WITH {_MAIN_CTES} {_select_nonzero(_MAIN_NUMBERS, _onehot_encode(_MAIN_LEVELS, _TEXT_SORT_KEY))}
"""

HOUSE_MATRIX_VARIANTS_SQL = f"""
    WITH {_MERGED_CTES},
    plain AS {unpivot_numeric_sql("known", exclude_columns(NUMERIC_FEATURES, *MERGED_NUMBERS))},
    shared AS {_impute_median(_union(_MERGED_FEATURES, _encode_grades("known"), "plain"))},
    levels AS {unpivot_categorical_sql("known", PLAIN_CATEGORIES)}
    SELECT 'ranked' AS variant, * FROM ({_select_nonzero("shared", _rank_encode("levels", _NUMERIC_SUBCLASS_SORT_KEY))})
    UNION ALL
    SELECT 'onehot', * FROM ({_select_nonzero("shared", _onehot_encode("levels", _NUMERIC_SUBCLASS_SORT_KEY))})
    UNION ALL
    SELECT 'onehot_full', * FROM ({_select_nonzero("shared", _onehot_encode("levels"))})
"""

_TOTALS = _aggregate_named_features(
    "houses",
    "max(part)",
    ("'bsmt_bath'", "bsmt_full_bath + bsmt_half_bath / 2"),
    ("'total_porch_sf'", _PORCH_TOTAL),
)
_EXTERIOR_INDICATORS = _aggregate_named_features(
    "houses",
    "max(part)",
    ("'exterior=' || exterior1", "1"),
    (f"'exterior=' || {_respelt('exterior2')}", "1"),
)
_AREAS_OR_UNKNOWN = _aggregate_named_features(
    "houses",
    "if(count(part) = count(*), sum(part), -1)",
    ("'bsmt=' || coalesce(bsmt_fin_type1, '<null>')", "bsmt_fin_sf1"),
    (
        "'bsmt=' || coalesce(bsmt_fin_type2, '<null>')",
        "CASE bsmt_fin_sf2 WHEN 0 THEN bsmt_unf_sf ELSE bsmt_fin_sf2 END",
    ),
    ("'mas_vnr=' || coalesce(mas_vnr_type, '<null>')", "mas_vnr_area"),
)

HOUSE_FEATURES_MEDIAN_RANKED_SQL = f"WITH {HOUSES_CTE} " + _select_nonzero(
    _EXTERIOR_INDICATORS,
    _AREAS_OR_UNKNOWN,
    _impute_median(
        _union(
            _TOTALS,
            unpivot_numeric_sql(
                "houses", exclude_columns(NUMERIC_FEATURES, *MERGED_NUMBERS)
            ),
        )
    ),
    _rank_encode(
        unpivot_categorical_sql(
            "houses",
            exclude_columns(CATEGORICAL_FEATURES, *EXTERIOR_COLUMNS, *BASEMENT_TYPES),
        ),
        _TEXT_SORT_KEY,
    ),
)

_SPREAD_INDICATORS = f"""(
    SELECT DISTINCT * REPLACE (regexp_replace(feature, '^exterior[12]=', 'exterior=') AS feature)
    FROM {_onehot_encode("levels", _NUMERIC_SUBCLASS_SORT_KEY)})"""
_SPREAD_AREAS = _aggregate_named_features(
    "houses",
    "sum(part)",
    ("'bsmt=' || coalesce(bsmt_fin_type1, '<null>')", "bsmt_fin_sf1"),
    ("'bsmt=' || coalesce(bsmt_fin_type2, '<null>')", "bsmt_fin_sf2"),
    ("'mas_vnr=' || mas_vnr_type", "mas_vnr_area"),
)
_SPREAD_NUMBERS = exclude_columns(
    NUMERIC_FEATURES, *BASEMENT_AREAS, *BASEMENT_BATHS, *PORCH_AREAS
)

HOUSE_FEATURES_SPREAD_SQL = f"""
    WITH {HOUSES_CTE},
    plain AS {unpivot_numeric_sql("houses", _SPREAD_NUMBERS)},
    levels AS {unpivot_categorical_sql("houses", exclude_columns(CATEGORICAL_FEATURES, *GRADE_COLUMNS, *BASEMENT_TYPES))}
    FROM {_union(_SPREAD_INDICATORS, _SPREAD_AREAS, _TOTALS, _encode_grades("houses"), "plain")}
    WHERE value != 0
"""

_CONSTANT_FILLS = ", ".join(
    f"coalesce({name}, {value!r}) AS {name}"
    for name, value in [
        *(
            (name, "None" if name in CATEGORICAL_FEATURES else 0)
            for name in OPTIONAL_PARTS
        ),
        *DEFAULT_LEVELS.items(),
    ]
)
_ALPHABET_CODES = f"""(
    SELECT *, if(level IS NULL, NULL,
                 dense_rank() OVER (PARTITION BY feature ORDER BY level NULLS LAST) - 1.0) AS value
    FROM {unpivot_categorical_sql("filled", LABEL_ENCODED_COLUMNS)})"""

HOUSE_FEATURES_LABEL_CODED_SQL = f"""
    WITH {HOUSES_CTE},
    filled AS (
        SELECT *, first_flr_sf::DOUBLE + second_flr_sf + total_bsmt_sf AS total_sf
        FROM (SELECT * REPLACE ({_FILLED_FRONTAGE}, {_CONSTANT_FILLS}) FROM houses)
    ),
    plain AS {unpivot_numeric_sql("filled", [*exclude_columns(NUMERIC_FEATURES, *LABEL_ENCODED_COLUMNS), "total_sf"])},
    levels AS (
        FROM {unpivot_categorical_sql("filled", exclude_columns(CATEGORICAL_FEATURES, "utilities", *LABEL_ENCODED_COLUMNS))}
        WHERE level IS NOT NULL
    )
    {_select_nonzero(_correct_skew(_union("plain", _ALPHABET_CODES), 1.0, 0.2), _onehot_encode("levels"))}
"""
