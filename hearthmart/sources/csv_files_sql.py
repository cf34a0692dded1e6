"""DuckDB SQL for parsing and validating archived CSV lines."""

from hearthmart.sources.schemas import DOUBLE, TEXT, Layout

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,]*),'
_INTEGER_PATTERN = r" *[+-]?\d+ *"
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def records_sql(archive: str, layout: Layout) -> str:
    """Build a query for each record's archive columns, ``status``, ``raw_line`` and typed fields."""
    checks = [f"len(cells) = {len(layout.fields)}"]
    values = {}
    for position, (_, name, data_type) in enumerate(layout.fields, start=1):
        field = values[name] = f"cells[{position}]"
        if data_type != TEXT:
            values[name] = f"try_cast({field} AS {data_type.simpleString()})"
            pattern = _NUMBER_PATTERN if data_type == DOUBLE else _INTEGER_PATTERN
            is_parseable = (
                f"regexp_full_match({field}, '{pattern}') AND isfinite({values[name]})"
            )
            checks.append(f"({field} IS NULL OR {is_parseable})")
        if name in layout.required:
            checks.append(f"{field} IS NOT NULL")
    columns_sql = ", ".join(
        f"if(sound, {value}, NULL) AS {name}" for name, value in values.items()
    )
    return f"""
        SELECT * EXCLUDE (line_no, line_text, cells, sound),
               if(sound, 'ok', 'rejected') AS status, if(sound, NULL, line_text) AS raw_line,
               {columns_sql}
        FROM (
            SELECT *, coalesce({" AND ".join(checks)}, false) AS sound
            FROM (
                SELECT *, [
                    nullif(nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''), 'NA')
                    FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)
                ] AS cells
                FROM {archive} WHERE line_no != 1 AND line_text != ''
            )
        )"""
