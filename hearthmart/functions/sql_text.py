"""Helpers for quoting identifiers and literals in SQL expressions.

Stages that process hundreds of columns use SQL strings, because building that many ``Column``
objects one call at a time takes longer than evaluating them.
"""

import math
import re
from collections.abc import Mapping
from numbers import Integral, Real
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col

# Quotes, backslashes, control characters, and the dollar sign that starts a variable substitution.
_SPECIAL_CHARACTERS = re.compile(r"['\\$\x00-\x1f]")


def identifier(name: str) -> str:
    """Quote a column name so it resolves even with dots, spaces or a leading digit."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, treating special characters literally."""
    return col(identifier(name))


def literal(value: Any) -> str:
    """Render a Python or NumPy value as SQL; sequences become arrays and mappings become maps."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'" + _SPECIAL_CHARACTERS.sub(lambda m: f"\\u{ord(m[0]):04x}", value) + "'"
        )
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Mapping):
        return (
            "map("
            + ", ".join(f"{literal(k)}, {literal(v)}" for k, v in value.items())
            + ")"
        )
    return "array(" + ", ".join(literal(item) for item in value) + ")"
