"""Splitting raw CSV sales lines into fields, without a UDF.

A line is split at commas. A field that starts with a double quote runs to its
closing quote, may contain commas, and a doubled quote inside it stands for one
quote. A field that does not start with a quote is taken literally up to the
next comma. The split is one ``regexp_extract_all`` over the line with a comma
put in front, so every field, the first one included, follows a comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats (*+) never step back, so a very long field needs no deep stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"$'

# A whole number: optional sign and digits, with spaces around allowed.
WHOLE_NUMBER = r"^ *[+-]?\d+ *$"
# A decimal number: optional sign, digits with an optional point (or a point
# and digits), an optional exponent, with spaces around allowed. NaN and
# infinity spellings do not match.
DECIMAL_NUMBER = r"^ *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *$"


def raw_fields(line: Column) -> Column:
    """Array of the line's fields, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """The field's text: outer quotes removed and doubled quotes undone when quoted."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Array of unquoted fields, empty ones as NULL."""
    return F.transform(raw_fields(line), lambda f: F.nullif(unquote(f), F.lit("")))


def whole_number(field: Column, type_name: str) -> Column:
    """The field as an integer type when it is a whole number in range, else NULL."""
    return F.when(field.rlike(WHOLE_NUMBER), F.trim(field).try_cast(type_name))


def decimal_number(field: Column) -> Column:
    """The field as a double when it is a decimal number, else NULL."""
    return F.when(field.rlike(DECIMAL_NUMBER), F.trim(field).try_cast("double"))
