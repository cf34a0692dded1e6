"""Read and write plain or gzipped CSV files with headers, and validate untrusted input."""

import warnings
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    greatest,
    inline,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from hearthmart.functions.parsing import parse_as, unreadable
from hearthmart.functions.sql_text import identifier, literal
from hearthmart.sources.schemas import Layout

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
NULL_VALUE = "NA"

_WRONG_FIELD_COUNT = "_wrong_field_count"


def write_csv(
    df: DataFrame, folder: str, header: bool = True, compression: str = "none"
) -> None:
    """Write one CSV file per partition; file names sort in the DataFrame's row order."""
    df.write.options(**CSV_OPTIONS).csv(folder, header=header, compression=compression)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read trusted files, inferring types unless ``schema`` is given; empty and ``NA`` are null.

    Fails fast on a malformed record or a header that does not match the schema's field names.
    """
    reader = spark.read.options(
        header=True,
        nullValue=NULL_VALUE,
        mode="FAILFAST",
        enforceSchema=False,
        **CSV_OPTIONS,
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the CSV files, read from a single header line."""
    return spark.read.options(header=True, **CSV_OPTIONS).csv(path).columns


def _flag_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``opening`` with an ``is_header`` flag that marks the first line of each file.

    ``opening`` holds a file ID for lines in the file's first split and is null otherwise.
    """
    previous_id = pa.nulls(1, pa.int64())
    for batch in batches:
        file_ids = batch["opening"]
        is_same_file = pc.equal(
            file_ids, pa.concat_arrays([previous_id, file_ids[:-1]])
        ).fill_null(False)
        is_header = pc.and_not(file_ids.is_valid(), is_same_file)
        previous_id = file_ids[-1:]
        yield batch.drop_columns(["opening"]).append_column("is_header", is_header)


def flag_headers(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Convert a text file scan to ``file_name``, ``line_text`` and ``is_header`` columns."""
    is_first_split = col("_metadata.file_block_start") == 0
    lines = text_df.select(
        file_name.alias("file_name"),
        col("value").alias("line_text"),
        when(is_first_split, xxhash64("_metadata.file_path")).alias("opening"),
    )
    schema = "file_name string, line_text string, is_header boolean"
    return lines.mapInArrow(_flag_first_lines, schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` as ``file_name``, ``line_text`` and ``is_header``.

    Spark's CSV reader skips blank lines and keeps the raw text of only some malformed records.
    Reading as text lets :func:`parse_records` account for every line. Large files are still split
    across tasks.
    """
    return flag_headers(spark.read.text(path), col("_metadata.file_name"))


def _split_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's columns as strings, plus a corrupt-record column for wrong field counts."""
    schema = ", ".join(
        f"{identifier(c)} string" for c in [*layout.columns, _WRONG_FIELD_COUNT]
    )
    options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": _WRONG_FIELD_COUNT}
    # Wrap from_csv in a generator so it runs once per line, not once per downstream reference.
    return lines.select("*", inline(array(from_csv("line_text", schema, options))))


def check_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return each file's header, with ``header_ok`` true if it lists the layout fields in order."""
    columns_sql = ", ".join(map(identifier, layout.columns))
    match_sql = f"{_WRONG_FIELD_COUNT} IS NULL AND array({columns_sql}) <=> {literal(layout.headers)}"
    headers = lines.filter("is_header").select("file_name", "line_text").distinct()
    return _split_fields(headers, layout).select(
        "file_name", "line_text", expr(match_sql).alias("header_ok")
    )


def validate_headers(lines: DataFrame, layout: Layout, strict: bool) -> None:
    """Warn on a header mismatch, or raise if ``strict``, because fields are read by position."""
    invalid_headers = check_headers(lines, layout).filter("NOT header_ok")
    count, example_file = invalid_headers.agg(F.count("*"), F.min("file_name")).first()
    if count:
        message = f"Unexpected header in {count} file(s), such as {example_file}."
        if strict:
            raise ValueError(message)
        warnings.warn(message, stacklevel=2)


def parse_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each non-empty data line into a typed row, with the other input columns placed first.

    ``status`` is ``rejected`` for a wrong field count, an unparseable number or a missing required
    value. Rejected rows keep the original text in ``raw_line`` and have null typed columns.
    """
    passthrough_columns = [
        name for name in lines.columns if name not in ("line_text", "is_header")
    ]
    fields_df = _split_fields(
        lines.filter(~col("is_header") & (col("line_text") != "")), layout
    )
    values = {}
    reject_conditions = [col(_WRONG_FIELD_COUNT).isNotNull()]
    for _, name, data_type in layout.fields:
        field = identifier(name)
        text = expr(f"if({field} IN ('', {literal(NULL_VALUE)}), NULL, {field})")
        values[name] = (
            text if isinstance(data_type, StringType) else parse_as(text, data_type)
        )
        if name in layout.required:
            reject_conditions.append(values[name].isNull())
        elif not isinstance(data_type, StringType):
            reject_conditions.append(unreadable(text, values[name]))
    parsed_df = fields_df.withColumns(
        {"_rejected": greatest(lit(False), *reject_conditions), **values}
    )
    return parsed_df.selectExpr(
        *map(identifier, passthrough_columns),
        "if(_rejected, 'rejected', 'ok') AS status",
        "if(_rejected, line_text, NULL) AS raw_line",
        *[
            f"if(_rejected, NULL, {name}) AS {name}"
            for name in map(identifier, layout.columns)
        ],
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_records`."""
    return records.filter(col("status") == "ok").drop("status", "raw_line")


def rejected(records: DataFrame) -> DataFrame:
    """Return the rejected lines from :func:`parse_records`, with their source file names."""
    return records.filter(col("status") == "rejected").select("file_name", "raw_line")
