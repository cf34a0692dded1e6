"""DataFrame helpers that are safe to use on document tables with arbitrary extra columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    row_number,
    sha2,
    substring,
    transform,
    unhex,
    xxhash64,
)

from hearthmart.functions.sql_text import column
from hearthmart.operators.joins import lookup_join, measured


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def add_fields(df: DataFrame, struct: Column, field_names: Sequence[str]) -> DataFrame:
    """Add fields of an expensive struct expression as columns.

    The struct passes through ``explode`` so that predicate pushdown cannot evaluate it twice.
    """
    temp_col = unique_column_name(df, "fields")
    fields = {name: col(temp_col)[name] for name in field_names}
    return (
        df.withColumn(temp_col, explode(array(struct)))
        .withColumns(fields)
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup_df``, adding the matching row as struct ``name``, or null if unmatched.

    ``join_key`` is compared to the lookup's ``key`` column with null-safe equality. ``lookup_df``
    is broadcast if its measured size allows; otherwise Spark splits skewed partitions.
    """
    structs = measured(lookup_df.select(F.struct(*lookup_df.columns).alias(name)))
    key_col = unique_column_name(df, "key")
    keyed = df.withColumn(key_col, join_key)
    return keyed.join(structs, col(key_col).eqNullSafe(col(name)["key"]), "left").drop(
        key_col
    )


def text_digest(text: Column) -> Column:
    """Return a 16-byte digest of ``text`` for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_hash(df: DataFrame, seed: int) -> Column:
    """Return a seeded 64-bit hash of all columns that also distinguishes which ones are null."""
    values = [column(name).cast("string") for name in df.columns]
    return xxhash64(lit(seed), *values, *[value.isNull() for value in values])


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep the documents listed in the single-column ``ids``, or drop them with ``left_anti``."""
    id_col = unique_column_name(docs, "id")
    return docs.join(measured(ids.toDF(id_col)), col("doc_id") == col(id_col), how)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deterministically keep one row per ``doc_id``; all rows with a null id are kept.

    Only ids are shuffled to find duplicates, and only duplicate rows to choose among them.
    """
    counts = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = counts.filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(row_hash(docs, seed=0))
    ranked = filter_by_ids(docs, duplicate_ids).withColumn(
        rank_col, row_number().over(window)
    )
    deduplicated = ranked.filter(col(rank_col) == 1).drop(rank_col)
    return filter_by_ids(docs, duplicate_ids, "left_anti").union(deduplicated)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row without moving a whole group into a single task."""
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys, "inner")


def bottom_k_sample(df: DataFrame, hash_col: str, k: int) -> DataFrame:
    """Sample up to ``k`` rows by taking those with the lowest 64-bit hash in ``hash_col``.

    Rows far above the expected threshold are filtered out first, so the total output of all tasks
    stays near ``k`` rows regardless of the number of tasks.
    """
    fraction = (1.5 * k + 100) / max(df.count(), 1)
    candidates = df.filter(col(hash_col) / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(hash_col, *df.drop(hash_col).columns).limit(k)
