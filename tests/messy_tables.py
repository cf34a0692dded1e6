"""Build a small copy of the input tables with the data quality issues that jobs must handle.

All anomalies are synthetic: nulls in every optional column, edge-case categorical values,
non-contiguous keys, duplicate rows and deliberately malformed CSV lines.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "house_train",
    "house_test",
    "house_csv",
    "neighborhood_tiers",
    "order_lines",
    "order_returns",
    "order_csv",
)
EDGE_CASE_LEVELS = (
    "",
    " Lead",
    "lead",
    "LEAD",
    "it's `a.b`",
    'x,"y"\\',
    "${env:HOME}%41",
    "Żółć 🏠",
)
EDGE_CASE_DATES = (
    "2/29/12",
    "2/29/13",
    "1/2/013",
    "2014-3-7",
    "13/1/14",
    "1/1/0000",
    "1/1/14\n",
)
EDGE_CASE_AMOUNTS = (
    "$0.005",
    "-$0.005",
    "-0.004",
    "+$7",
    "1e3",
    "$.5",
    "--1",
    "$",
    "9" * 30,
)

_NULL_FRACTION = 0.02
_FILES_PER_TABLE = 3


def _inject_nulls(
    rows: list[dict], excluded_columns: tuple[str, ...], rng: random.Random
) -> None:
    for row in rows:
        row.update(
            {
                column: None
                for column in row
                if column not in excluded_columns and rng.random() < _NULL_FRACTION
            }
        )


def _inject_values(
    rows: list[dict], column: str, values: tuple, rng: random.Random
) -> None:
    for row, value in zip(rng.sample(rows, 2 * len(values)), values * 2):
        row[column] = value


def _corrupt_houses(
    rows: list[dict], non_null_columns: tuple[str, ...], rng: random.Random
) -> None:
    _inject_nulls(rows, ("house_id", "sale_price", *non_null_columns), rng)
    for column in (
        "roof_style",
        "exterior2",
        "neighborhood",
        "bsmt_fin_type2",
        "mas_vnr_type",
    ):
        _inject_values(rows, column, EDGE_CASE_LEVELS, rng)
    _inject_values(rows, "exterior1", ("Brk Cmn", "old Wd Shng"), rng)
    _inject_values(rows, "misc_val", (-1, -250), rng)
    _inject_values(rows, "mas_vnr_area", (-0.0, 0.5), rng)
    _inject_values(rows, "mo_sold", (0, 13), rng)
    rows.extend([dict(row) for row in rng.sample(rows, 7)])
    # Both house tables use the same keys, which are non-contiguous and exceed the 32-bit range.
    for position, row in enumerate(rows):
        row["house_id"] = position * 3 + (position > 200) * 2**33
        row.update(pool_qc=None, kitchen_abv_gr=1)


def _corrupt_order_lines(rows: list[dict], rng: random.Random) -> None:
    for row in rng.sample(rows, len(rows) // 3):
        row["product_id"] = "HOT"
    _inject_nulls(rows, ("row_id", "order_id"), rng)
    for column in ("segment", "category", "region_name", "customer_name"):
        _inject_values(rows, column, EDGE_CASE_LEVELS, rng)
    for column in ("order_date", "ship_date"):
        _inject_values(rows, column, EDGE_CASE_DATES, rng)
    for column in ("sales_amount", "profit_amount"):
        _inject_values(rows, column, EDGE_CASE_AMOUNTS, rng)
    rows.extend(
        [{**row, "row_id": row["row_id"] + 2**33} for row in rng.sample(rows, 11)]
    )


def _corrupt_returns(
    rows: list[dict], order_lines: list[dict], rng: random.Random
) -> None:
    for line in rng.sample(order_lines, 90):
        returned = rng.choice(["Yes", "Yes", "Yes", "yes", "No", None])
        region = rng.choice([line["region_name"], "Elsewhere", None])
        rows.append(
            {"order_id": line["order_id"], "returned": returned, "region_name": region}
        )
    rows.extend(
        [
            *rows[:9],
            {"order_id": "unknown", "returned": "Yes", "region_name": "Nowhere"},
        ]
    )


def _corrupt_archive(rows: list[dict]) -> None:
    """Append malformed lines to the last file, and add a file with special characters in its name."""
    last_row = max(rows, key=lambda row: row["line_id"])
    header, record = [
        row["line_text"]
        for row in sorted(rows, key=lambda row: row["line_no"])
        if row["file_name"] == last_row["file_name"]
    ][:2]
    non_key_fields = record.partition(",")[2]
    malformed_lines = [
        "",
        "   ",
        header,
        record + ",",
        record[:20].replace('"', ""),
        record,
        record,
    ]
    malformed_lines += [
        f"{key},{non_key_fields}" for key in ("", "NA", "1.5", "9" * 20, '"77"')
    ]
    new_file_row = {
        **last_row,
        "file_name": f"{last_row['file_name'][:5]} 50%=é.csv.gz",
    }
    new_lines = [
        (last_row, last_row["line_no"] + n, text)
        for n, text in enumerate(malformed_lines, start=1)
    ]
    new_lines += [(new_file_row, 1, header), (new_file_row, 2, f"78,{non_key_fields}")]
    for line_id, (base_row, line_no, text) in enumerate(
        new_lines, start=last_row["line_id"] + 1
    ):
        rows.append(
            {**base_row, "line_id": line_id, "line_no": line_no, "line_text": text}
        )


def write_tables(
    output_dir: Path, tables: dict[str, pa.Table], num_files: int = 1
) -> str:
    """Write each table as a directory of ``num_files`` Parquet files and return the output path."""
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(num_files):
            rows = table.take(pa.array(range(part, len(table), num_files), pa.int64()))
            pq.write_table(
                rows, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def write_messy_tables(source_dir: str, output_dir: Path) -> str:
    """Write corrupted copies of the tables in ``source_dir``, shuffled and split over several files."""
    rng = random.Random(7)
    source_tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in TABLES
    }
    rows = {name: table.to_pylist() for name, table in source_tables.items()}
    _corrupt_houses(rows["house_train"], ("street", "lot_area", "heating"), rng)
    _corrupt_houses(rows["house_test"], ("heating",), rng)
    _corrupt_order_lines(rows["order_lines"], rng)
    _corrupt_returns(rows["order_returns"], rows["order_lines"], rng)
    _corrupt_archive(rows["order_csv"])
    _corrupt_archive(rows["house_csv"])
    tables = {
        name: pa.Table.from_pylist(
            rng.sample(rows[name], len(rows[name])), table.schema
        )
        for name, table in source_tables.items()
    }
    return write_tables(output_dir, tables, _FILES_PER_TABLE)
