"""Column naming for categorical levels.

A feature derived from a level is named ``prefix=level``. Levels may contain dots or quotes, or
differ only in case, which makes them ambiguous in Spark and most file formats. The level is
therefore percent-encoded in the *column* name, and :func:`feature_name` decodes it. Decoding needs
only the name, so it also works after a round trip through CSV or Parquet.
"""

from collections.abc import Iterable
from urllib.parse import quote, unquote

MISSING_LEVEL = "<null>"


def level_columns(prefix: str, levels: Iterable[str | None]) -> dict[str | None, str]:
    """Map each level to a case-insensitively unique column name; ``None`` represents null."""
    names = {}
    seen = set()
    for level in levels:
        suffix = (
            MISSING_LEVEL
            if level is None
            else quote(level, safe="").replace(".", "%2E")
        )
        if suffix.lower() in seen:
            suffix = "".join(f"%{byte:02X}" for byte in level.encode())
        seen.add(suffix.lower())
        names[level] = f"{prefix}={suffix}"
    return names


def feature_name(column_name: str) -> str:
    """Return the human-readable feature name by decoding the column's percent-encoded level."""
    prefix, separator, level = column_name.partition("=")
    return prefix + separator + unquote(level)
