"""Strict typing of raw CSV text, with rescue of values that do not fit.

CSV fields arrive as text.  A numeric column parses only when the trimmed
text is an optional sign and digits (leading zeros allowed); a floating
column also takes an optional fraction and exponent.  Anything else, such as
``1,234.50`` or ``N/A``, becomes NULL and its original text is kept in the
rescued-data JSON.  Everything is a built-in expression, so typing stays in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric text after trimming: integers, and for floating columns an
# optional fraction and exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$"

# White space trimmed before parsing: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space, line breaks included."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_number(raw: Column, sql_type: str) -> Column:
    """Parse raw text as ``sql_type`` (int, bigint or double); NULL when it does not fit."""
    text = trim_space(raw)
    pattern = DECIMAL_PATTERN if sql_type == "double" else INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(sql_type))


def narrowest_type(raw: Column) -> Column:
    """Aggregate: the first of int, bigint, double and string that every non-NULL text parses as.

    NULL when there is no value at all.
    """
    some = F.count(raw)

    def every(sql_type):
        return F.count(parse_number(raw, sql_type)) == some

    return F.when(some > 0, F.when(every("int"), "int").when(every("bigint"), "bigint")
                  .when(every("double"), "double").otherwise("string"))


def parse_failed(raw: Column, typed: Column) -> Column:
    """True when a non-NULL raw value did not survive typing."""
    return raw.isNotNull() & typed.isNull()


def rescued_json(raw_and_typed: list[tuple[str, Column, Column]]) -> Column:
    """JSON object of the columns whose text failed to parse, in the given order.

    ``to_json`` drops NULL struct fields, so only failures appear; the result
    is NULL when nothing failed.  The JSON has no spaces.
    """
    fields = [F.when(parse_failed(raw, typed), raw).alias(name)
              for name, raw, typed in raw_and_typed]
    doc = F.to_json(F.struct(*fields))
    return F.when(doc != F.lit("{}"), doc)
