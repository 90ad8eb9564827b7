"""Column expressions for delimited text lines.

All of these are native Spark expressions, so they run inside whole-stage code
generation and never move rows through Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits; nothing else (no spaces, no fraction).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with optional fraction and exponent, surrounded by optional spaces.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Phone prefix to province bucket; anything else goes to PROVINCE_DEFAULT.
PROVINCE_PREFIXES = {"136": 0, "137": 1, "138": 2, "139": 3}
PROVINCE_DEFAULT = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(col: Column | str, sep: str = "\t") -> Column:
    """Split at every ``sep`` and drop trailing empty fields.

    Leading and inner empty fields are kept. An empty string gives one empty field;
    a string made only of separators gives no fields.
    """
    c = _col(col)
    trimmed = F.regexp_replace(c, re.escape(sep) + "+$", "") if len(sep) != 1 else F.rtrim(c, F.lit(sep))
    pieces = F.split(trimmed, re.escape(sep), -1)
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(pieces)
    )


def field_at(fields: Column | str, index: int) -> Column:
    """One-based field (negative counts from the end); NULL when out of range."""
    return F.try_element_at(_col(fields), F.lit(index))


def is_integer_text(col: Column | str) -> Column:
    """True when the text is an optional sign followed by ASCII digits."""
    return F.coalesce(_col(col).rlike(INTEGER_PATTERN), F.lit(False))


def parse_integer(col: Column | str, dtype: str = "bigint") -> Column:
    """Strict integer parse: NULL unless sign-and-digits text fitting ``dtype``."""
    c = _col(col)
    return F.when(is_integer_text(c), c.try_cast(dtype))


def parse_decimal_float(col: Column | str) -> Column:
    """Nearest 32-bit float of a decimal number text; NULL for anything else."""
    c = _col(col)
    return F.when(F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False)), F.trim(c).try_cast("float"))


def key_prefix(col: Column | str, n: int = 3) -> Column:
    """First ``n`` characters."""
    return F.substring(_col(col), 1, n)


def has_prefix(col: Column | str, prefix: str) -> Column:
    """Case-sensitive prefix test."""
    return _col(col).startswith(prefix)


def lookup_or_default(col: Column | str, mapping: dict, default) -> Column:
    """Look a value up in a constant dictionary, falling back to ``default``."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(col)), F.lit(default))


def province_of(phone: Column | str, mapping: dict | None = None, width: int = 3,
                default: int = PROVINCE_DEFAULT) -> Column:
    """Province bucket of a phone from its first ``width`` characters.

    Phones shorter than ``width`` never match a prefix and get ``default``.
    """
    mapping = PROVINCE_PREFIXES if mapping is None else mapping
    p = _col(phone)
    bucket = lookup_or_default(key_prefix(p, width), mapping, default)
    return F.when(F.length(p) >= width, bucket).otherwise(F.lit(default)).cast("int")


def format_tsv(*cols: Column | str) -> Column:
    """Values joined by tabs; NULL prints as the text ``null``."""
    return F.concat_ws("\t", *[F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols])


def float_text(col: Column | str) -> Column:
    """Shortest round-trip text of a float, always with a decimal point (``4.0``)."""
    return _col(col).cast("string")


def format_record(labelled: list[tuple[str, Column | str]]) -> Column:
    """``label=value`` pairs joined by a comma and a space."""
    parts = []
    for label, c in labelled:
        parts.append(F.concat(F.lit(label + "="), F.coalesce(_col(c).cast("string"), F.lit("null"))))
    return F.concat_ws(", ", *parts)


def append_field(line: Column | str, value: Column | str) -> Column:
    """The line, a tab, then the value; a missing value prints as ``null``."""
    return F.concat(_col(line), F.lit("\t"), F.coalesce(_col(value), F.lit("null")))


def evaluate_once(df, *exprs: Column, carry: list[str] | None = None):
    """Columns ``carry`` (default: all) plus ``exprs``, each computed once per row.

    The optimizer copies a derived column's expression into any filter placed on
    it, so a validity filter on parsed fields would split and parse the line again.
    Columns produced by a generator are plain inputs to later steps and are never
    copied, so the split or parse below happens once per row. Carried columns pass
    beside the generator, so filters on them still reach the scan and unused ones
    are still pruned.
    """
    names = df.columns if carry is None else carry
    cols = [F.col(f"`{c}`") for c in names]
    return df.select(*cols, F.inline(F.array(F.struct(*exprs))))
