"""Lookup table that maps categorical levels to fitted values."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hearthmart.features.columns import with_expressions
from hearthmart.functions.sql_text import literal
from hearthmart.operators.joins import broadcast_if_small, lookup_join
from hearthmart.operators.levels import level_sql
from hearthmart.operators.reshape import union_tables
from hearthmart.sources.tables import create_df_from_tuples
from hearthmart.workspace import store

# Spark scans map literals linearly, so a join is faster above this many levels.
MAX_INLINED_LEVELS = 128

_ENTRY_BYTES = "64 + octet_length(concat_ws('', level, string(value)))"


@dataclass
class LevelTable:
    """Lookup table from ``(feature, level)`` to ``value`` that supports any cardinality.

    Low-cardinality columns are stored in ``inlined`` and applied without a join. The others have a
    lookup DataFrame in ``joined``, which is broadcast or shuffled depending on its measured size.
    """

    columns: Sequence[str]
    value_type: str
    inlined: Mapping[str, Mapping[str, float | str]]
    joined: Mapping[str, DataFrame]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "LevelTable":
        """Build the table, materializing ``rows`` once and collecting only entries to inline."""
        rows = store(rows.select("feature", "level", "value"), "levels")
        stats_df = rows.groupBy("feature").agg(count("*"), F.sum(expr(_ENTRY_BYTES)))
        joined = {
            name: broadcast_if_small(rows.filter(F.col("feature") == name), size_bytes)
            for name, num_levels, size_bytes in stats_df.collect()
            if num_levels > MAX_INLINED_LEVELS
        }
        inlined_rows = rows.filter(~F.col("feature").isin(list(joined))).collect()
        inlined = {name: {} for name in columns if name not in joined}
        for feature, level, value in inlined_rows:
            inlined[feature][level] = value
        return cls(list(columns), dict(rows.dtypes)["value"], inlined, joined)

    def rows(self) -> DataFrame:
        """Return all entries as a DataFrame of ``feature``, ``level`` and ``value``."""
        entries = [
            (col, *pair)
            for col, lookup in self.inlined.items()
            for pair in lookup.items()
        ]
        schema = f"feature string, level string, value {self.value_type}"
        inlined_df = create_df_from_tuples(SparkSession.active(), entries, schema)
        return union_tables([inlined_df, *self.joined.values()])

    def apply(
        self, df: DataFrame, expr_fn: Callable[[str, str], Mapping[str, str]]
    ) -> DataFrame:
        """Apply the expressions that ``expr_fn`` builds from each column's name and lookup value.

        The value is passed as a SQL expression, which is null for null or unseen levels.
        """
        expressions = {}
        for name, lookup in self.inlined.items():
            lookup_expr = f"try_element_at({literal(lookup)}, {level_sql(df, name)})"
            expressions.update(expr_fn(name, lookup_expr if lookup else "NULL"))
        for name, levels_df in self.joined.items():
            lookup_df = levels_df.selectExpr("level AS _level", "value AS _value")
            keyed_df = with_expressions(df, {"_level": level_sql(df, name)})
            df = with_expressions(
                lookup_join(keyed_df, lookup_df, ["_level"]), expr_fn(name, "_value")
            )
            df = df.drop("_level", "_value")
        return with_expressions(df, expressions)
