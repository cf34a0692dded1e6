"""CSV I/O tests using synthetic records, some of which are intentionally malformed."""

import gzip

import pytest
from pyspark.sql import functions as F

from hearthmart.sources import archive, csv_files
from hearthmart.sources.importing import import_csv
from hearthmart.sources.schemas import BIGINT, DOUBLE, TEXT, Layout
from hearthmart.sources.tables import read_table
from tests.helpers import rows, settings

ITEMS_LAYOUT = Layout(
    fields=(
        ("Item.ID", "id", BIGINT),
        ("Name", "name", TEXT),
        ("Cost", "cost", DOUBLE),
    ),
    required=("id",),
)
HEADER = "Item.ID,Name,Cost"


def test_records_are_split_into_valid_and_rejected(spark, tmp_path):
    valid = ['1,"a, ""b""",2.5', "2, é ,NA", '"3","NA",""', "4,back\\slash,1"]
    malformed = ["5,short", "6,long,1,2", ",no id,1", "7,words,about 3", HEADER, "   "]
    (tmp_path / "items.csv").write_text("\n".join([HEADER, *valid, "", *malformed]))

    records_df = csv_files.parse_records(
        csv_files.read_lines(spark, str(tmp_path)), ITEMS_LAYOUT
    )

    assert rows(csv_files.filter_valid_records(records_df).drop("file_name")) == [
        (1, 'a, "b"', 2.5),
        (2, " é ", None),
        (3, None, None),
        (4, "back\\slash", 1.0),
    ]
    assert rows(csv_files.rejected(records_df)) == [
        ("items.csv", line) for line in sorted(malformed)
    ]


def test_only_first_line_is_header_when_file_spans_partitions(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "\n".join([HEADER, *(f"{i},x,1" for i in range(300))])
        )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, small_partition_conf):
        lines = csv_files.read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 602
    headers = sorted(line[:2] for line in lines if line.is_header)
    assert headers == [("a.csv", HEADER), ("b.csv", HEADER)]


def test_headers_are_checked_per_file(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(HEADER)
    (tmp_path / "quoted.csv.gz").write_bytes(
        gzip.compress(b'"Item.ID","Name","Cost"\n1,a,2')
    )
    (tmp_path / "swapped.csv").write_text("Item.ID,Cost,Name\n1,2,a")
    (tmp_path / "too_long.csv").write_text(f"{HEADER},More")
    checks_df = csv_files.check_headers(
        csv_files.read_lines(spark, str(tmp_path)), ITEMS_LAYOUT
    )
    assert [row[-1] for row in rows(checks_df)] == [True, True, False, False]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_round_trip_preserves_rows_and_types(spark, tmp_path, compression):
    df = spark.createDataFrame(
        [(2**40, ' a "b", c ', 0.1), (2, None, None)], ITEMS_LAYOUT.schema
    )
    csv_files.write_csv(df, str(tmp_path / "out"), compression=compression)
    assert rows(
        csv_files.read_csv(spark, str(tmp_path / "out"), ITEMS_LAYOUT.schema)
    ) == rows(df)
    assert csv_files.read_csv(spark, str(tmp_path / "out")).dtypes == df.dtypes


def test_read_csv_raises_when_header_does_not_match_schema(spark, tmp_path):
    (tmp_path / "items.csv").write_text("id,cost,name\n1,2,3")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, str(tmp_path), ITEMS_LAYOUT.schema).collect()


def test_large_archived_file_is_restored_in_chunks_with_headers(spark, tmp_path):
    lines = [HEADER, *(f"{i},x,1" for i in range(10))]
    records = [
        (name, n, text)
        for name in ("007", "a/b.gz")
        for n, text in enumerate(lines, start=1)
    ]
    archive_df = spark.createDataFrame(
        records, "file_name string, line_no int, line_text string"
    )

    archive.restore_files(
        archive_df.orderBy(F.hash("line_text")), str(tmp_path), lines_per_piece=4
    )

    gzip_paths = sorted(tmp_path.rglob("*.txt.gz"))
    chunks = [
        gzip.decompress(path.read_bytes()).decode().split() for path in gzip_paths
    ]
    assert chunks == [
        [HEADER, *lines[1:4]],
        [HEADER, *lines[4:8]],
        [HEADER, *lines[8:]],
    ]
    restored_df = archive.read_restored_lines(spark, str(tmp_path)).filter(
        "NOT is_header"
    )
    assert rows(restored_df.drop("is_header")) == rows(
        archive_df.filter("line_no > 1").drop("line_no")
    )


def test_empty_archive_restores_no_lines(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [], "file_name string, line_no int, line_text string"
    )
    archive.restore_files(archive_df, str(tmp_path))
    assert archive.read_restored_lines(spark, str(tmp_path)).collect() == []


def test_import_csv_creates_table_only_if_headers_are_valid(spark, tmp_path):
    (tmp_path / "returns.csv").write_text(
        "\ufeffOrder ID,Returned,Region\r\nA1,Yes,\r\nA2\r\n"
    )
    csv_path = str(tmp_path / "returns.csv")
    data_dir = str(tmp_path / "data")
    with pytest.raises(ValueError, match="returns.csv should start with Row.ID"):
        import_csv(spark, "order_lines", csv_path, data_dir)
    assert not (tmp_path / "data").exists()

    assert rows(import_csv(spark, "order_returns", csv_path, data_dir)) == [
        ("ok", 1),
        ("rejected", 1),
    ]
    assert rows(read_table(spark, data_dir, "order_returns")) == [("A1", "Yes", None)]
    assert rows(read_table(spark, data_dir, "order_returns_quarantine")) == [
        ("returns.csv", "A2")
    ]
