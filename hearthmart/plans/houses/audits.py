"""Data profiling and quality checks for the house tables: contents, nulls and anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
)

from hearthmart.operators.drift import (
    drift_columns,
    flag_rows_with_nulls,
    find_unmatched_levels,
)
from hearthmart.operators.ordering import (
    add_row_number,
    sample_rows,
    slice_positions,
    top_rows,
)
from hearthmart.operators.profile import null_counts, profile_columns
from hearthmart.operators.reshape import union_with_source_tag
from hearthmart.parallel import run_concurrently
from hearthmart.plans.houses.tables import (
    BASEMENT_AREAS,
    BASEMENT_TYPES,
    EXTERIOR_COLUMNS,
    FEATURES,
    KEY,
    NUMERIC_FEATURES,
    PRICE,
    PAIRED_COLUMNS,
    SPLIT,
    read_houses,
    read_splits,
)
from hearthmart.sources.archive import load_files
from hearthmart.sources.outputs import JobOutput, table_path
from hearthmart.sources.schemas import HOUSE_TRAIN_LAYOUT, HOUSE_TEST_LAYOUT
from hearthmart.sources.tables import read_table


def load_house_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the archived house files, plain or gzipped, into typed records.

    Only files named ``train...`` include a price. Each non-empty line after the header
    produces one row. See :func:`load_files` for the outputs written.
    """
    raw_files = read_table(spark, data_dir, "house_csv")
    is_train = col("file_name").startswith("train")
    train_files = raw_files.filter(is_train)
    test_files = raw_files.filter(~is_train)
    with JobOutput(spark, "load_house_files", output_dir) as output:
        train, test = run_concurrently(
            lambda: load_files(
                train_files, HOUSE_TRAIN_LAYOUT, output, "house_train", strict
            ),
            lambda: load_files(
                test_files, HOUSE_TEST_LAYOUT, output, "house_test", strict
            ),
        )
    return union_with_source_tag({"train": train, "test": test}, SPLIT)


def house_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature per split: type, null count, distinct count, mode and range."""
    splits = read_splits(spark, data_dir)
    profiles = {name: profile_columns(df, FEATURES) for name, df in splits.items()}
    is_numeric = col("feature").isin(*NUMERIC_FEATURES)
    null_rank_window = Window.partitionBy(SPLIT).orderBy(desc("null_count"), "feature")
    return union_with_source_tag(profiles, SPLIT).select(
        SPLIT,
        "feature",
        when(is_numeric, "numeric").otherwise("category").alias("kind"),
        "row_count",
        "null_count",
        "distinct_count",
        "mode_text",
        "mode_number",
        when(is_numeric, col("min_value")).alias("min_value"),
        when(is_numeric, col("max_value")).alias("max_value"),
        row_number().over(null_rank_window).alias("null_place"),
    )


def most_missing_features(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the features with the most nulls across both splits, to prioritize imputation."""
    features_with_nulls = null_counts(read_houses(spark, data_dir), FEATURES).filter(
        col("null_count") > 0
    )
    return top_rows(features_with_nulls, [desc("null_count"), "feature"], top)


def flag_null_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Flag test rows with nulls in columns that have no nulls in the training set.

    Adds ``gap_columns``, which lists those columns, and the boolean ``affected``.
    """
    return flag_rows_with_nulls(test, drift_columns(train, test, FEATURES))


def report_new_gaps(output: JobOutput, data_dir: str) -> None:
    """Write the ``new_gaps`` table: test rows with nulls in columns never null in training."""

    def write() -> None:
        affected = flag_null_drift(**read_splits(output.spark, data_dir)).filter(
            "affected"
        )
        affected.select(KEY, "gap_columns").write.parquet(
            table_path(output.folder, "new_gaps")
        )

    output.start(write)


def null_drift_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each test house, list its null columns that have no nulls in the training set.

    Writes the ``affected`` and ``clean`` rows as tables, and reports the drifted columns.
    """
    flagged = flag_null_drift(**read_splits(spark, data_dir))
    null_features = flagged.select(explode("gap_columns").alias("feature"))
    with JobOutput(spark, "null_drift_rows", output_dir) as output:
        output.report(
            "drift_columns",
            null_features.groupBy("feature").agg(count("*").alias("houses")),
        )
        output.table("affected", flagged.filter("affected").drop("affected"))
        output.table(
            "clean", flagged.filter("NOT affected").drop("affected", "gap_columns")
        )
    return flagged.select(KEY, "affected", "gap_columns")


def sibling_level_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find levels that occur in only one of two paired columns, which can reveal misspellings."""
    unmatched_levels = find_unmatched_levels(
        read_houses(spark, data_dir), PAIRED_COLUMNS
    )
    return unmatched_levels.withColumnRenamed("rows", "houses")


def _finished_basement_ratio() -> Column:
    return 1 - try_divide("bsmt_unf_sf", "total_bsmt_sf")


def odd_house_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find houses with mismatched exteriors, an untyped basement area or a null finished ratio."""
    exterior1, exterior2 = map(col, EXTERIOR_COLUMNS)
    type_area_pairs = zip(BASEMENT_TYPES, BASEMENT_AREAS)
    missing_type_checks = [
        (col(area_col) > 0) & col(type_col).isNull()
        for type_col, area_col in type_area_pairs
    ]
    flagged = read_houses(spark, data_dir).select(
        SPLIT,
        KEY,
        *EXTERIOR_COLUMNS,
        coalesce(exterior1 != exterior2, lit(True)).alias("exterior_differs"),
        greatest(lit(False), *missing_type_checks).alias("untyped_area"),
        _finished_basement_ratio().alias("finished_share"),
    )
    return flagged.filter("exterior_differs OR untyped_area OR finished_share IS NULL")


def basement_finish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the finished basement ratio per split, with counts that explain null ratios."""
    total_area = col("total_bsmt_sf")
    finished_ratio = _finished_basement_ratio()
    summed_area = sum(
        col(name).cast("long") for name in (*BASEMENT_AREAS, "bsmt_unf_sf")
    )
    return (
        read_houses(spark, data_dir)
        .groupBy(SPLIT)
        .agg(
            count("*").alias("houses"),
            count_if(total_area == 0).alias("without_basement"),
            count_if(finished_ratio.isNull()).alias("share_undefined"),
            count_if(summed_area != total_area).alias("parts_differ_from_total"),
            F.min(finished_ratio).alias("min_share"),
            avg(finished_ratio).alias("mean_share"),
        )
    )


def preview_and_sample_houses(
    spark: SparkSession,
    data_dir: str,
    head_size: int = 5,
    sample_size: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return the first rows by key and a fixed-size random sample from each split."""
    preview_cols = [KEY, "neighborhood", "overall_qual", "gr_liv_area"]

    def build_preview(houses: DataFrame) -> DataFrame:
        head = top_rows(houses, [KEY], head_size)
        sample = top_rows(
            sample_rows(houses, KEY, sample_size, seed), [KEY], sample_size
        )
        combined = union_with_source_tag({"head": head, "sample": sample}, "kind")
        return combined.select("kind", "place", *preview_cols)

    splits = read_splits(spark, data_dir)
    return union_with_source_tag(
        {name: build_preview(df.select(preview_cols)) for name, df in splits.items()},
        SPLIT,
    )


def add_house_position(houses: DataFrame, offset: int = 0) -> DataFrame:
    """Add a ``position`` row number to the unioned splits: training rows first, then by key."""
    return add_row_number(houses, [col(SPLIT) != "train", KEY], start=offset)


def stack_and_number_houses(
    spark: SparkSession,
    data_dir: str,
    offset: int = 0,
    position_range: tuple[int, int | None] | None = None,
) -> DataFrame:
    """Union both splits and number the rows consecutively from ``offset``.

    Each split occupies a contiguous range. ``position_range`` filters to a half-open range.
    """
    output_cols = ["neighborhood", "overall_qual", PRICE]
    houses = read_houses(spark, data_dir).select(SPLIT, KEY, *output_cols)
    numbered = add_house_position(houses, offset).select(
        SPLIT, KEY, "position", *output_cols
    )
    return slice_positions(numbered, *position_range) if position_range else numbered
