"""Column expressions for the text cleanup rules of the shipment exports.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money cells holding this text are blanks in the export (a dash with or without a sign).
MONEY_BLANK = "$ -"
# Every occurrence of this suffix is removed from a shipment id before it is read as an integer.
LOAD_ID_SUFFIX = "-SH"


def clean_currency(c: Column, strict: bool = False) -> Column:
    """Money text to double.

    Text containing ``$ -`` is NULL. Otherwise every character except digits and ``.`` is
    removed, so signs and parentheses vanish and credits read as positive amounts, and
    the rest is read as a double. With ``strict`` an unreadable remainder raises; without
    it the value is NULL.
    """
    digits = F.regexp_replace(c, r"[^0-9.]", "")
    value = digits.cast("double") if strict else digits.try_cast("double")
    return F.when(c.contains(MONEY_BLANK), F.lit(None).cast("double")).otherwise(value)


def parse_load_id(c: Column, strict: bool = False) -> Column:
    """Shipment text to a bigint load id: every ``-SH`` removed (case-sensitive), then read."""
    stripped = F.replace(c, F.lit(LOAD_ID_SUFFIX), F.lit(""))
    return stripped.cast("bigint") if strict else stripped.try_cast("bigint")


def load_id_unparsed(c: Column) -> Column:
    """True for a non-NULL shipment text that does not read as an integer."""
    return c.isNotNull() & parse_load_id(c).isNull()


def strip_line_breaks(c: Column) -> Column:
    """Remove every run of CR and LF characters, putting nothing in their place."""
    return F.regexp_replace(c, r"[\r\n]+", "")


def has_line_break(c: Column) -> Column:
    return c.rlike(r"[\r\n]")


def title_case(c: Column) -> Column:
    """Lower-case letters, upper-casing the first character and every character that
    follows whitespace or punctuation other than an apostrophe (``WINSTON-SALEM`` becomes
    ``Winston-Salem``, ``O'NEILL`` becomes ``O'neill``)."""
    chars = F.split(F.lower(c), "")

    def cap(ch: Column, i: Column) -> Column:
        prev = F.element_at(chars, i)  # 1-based, so this is the character before position i
        starts_word = (i == 0) | (prev.rlike(r"^[\s\p{Punct}]$") & (prev != F.lit("'")))
        return F.when(starts_word, F.upper(ch)).otherwise(ch)

    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(F.transform(chars, cap), ""))
