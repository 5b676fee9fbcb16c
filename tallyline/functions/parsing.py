"""Column expressions that type the raw CSV text of the feeds.

All parsing is done with built-in expressions (regular expressions and
``try_cast``) so it stays inside whole-stage code generation. A non-empty
value that does not parse makes its line bad; an empty value is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.schemas import MONEY

# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Three or more digits after the point.
LONG_FRACTION = r"^[+-]?[0-9]+\.[0-9]{3,}$"
# 'YYYY-MM-DD' or 'YYYY/MM/DD'.
DATE_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})$"
# Date as above, a space, 'HH:MM:SS', up to six fraction digits and an
# optional zone offset such as '+07' or '+07:00', which is ignored.
TIMESTAMP_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}) "
    r"([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)([+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def blank_to_null(text: Column) -> Column:
    """Treat an empty field as absent."""
    return F.when(text != F.lit(""), text)


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def amount_value(text: Column) -> Column:
    """Amount text as decimal(12,2), rounded half away from zero; NULL when empty, bad or too large."""
    text = blank_to_null(text)
    return F.when(is_plain_decimal(text), text.try_cast(MONEY))


def amount_is_bad(text: Column) -> Column:
    """True for a non-empty amount that is not a plain decimal or rounds to 10^10 or more."""
    text = blank_to_null(text)
    return text.isNotNull() & (~is_plain_decimal(text) | text.try_cast(MONEY).isNull())


def amount_reason(text: Column) -> Column:
    """'bad_amount' or 'amount_overflow' for a bad amount, else NULL."""
    text = blank_to_null(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(~is_plain_decimal(text), F.lit("bad_amount"))
        .when(text.try_cast(MONEY).isNull(), F.lit("amount_overflow"))
    )


def timestamp_value(text: Column) -> Column:
    """Zone-less timestamp from the feed's time text; a trailing offset is dropped, not applied."""
    text = blank_to_null(text)
    normalised = F.translate(F.regexp_replace(text, TIMESTAMP_TEXT, "$1 $2"), "/", "-")
    return F.when(text.rlike(TIMESTAMP_TEXT), normalised.try_cast("timestamp_ntz"))


def timestamp_is_bad(text: Column) -> Column:
    text = blank_to_null(text)
    return text.isNotNull() & timestamp_value(text).isNull()


def date_value(text: Column) -> Column:
    """Date from 'YYYY-MM-DD' or 'YYYY/MM/DD'; NULL when empty or not a real calendar date."""
    text = blank_to_null(text)
    normalised = F.translate(text, "/", "-")
    return F.when(text.rlike(DATE_TEXT), normalised.try_cast("date"))


def date_is_bad(text: Column) -> Column:
    text = blank_to_null(text)
    return text.isNotNull() & date_value(text).isNull()


def id_is_missing(text: Column) -> Column:
    return text.isNull() | (text == F.lit(""))


def bank_code(file_name: Column) -> Column:
    """Bank code of a statement file: its name up to the first '_', upper-cased.

    'arka_1.csv' and 'ARKA_2.csv' both give 'ARKA'; a name without '_'
    keeps its whole text, so 'estra9.csv' gives 'ESTRA9.CSV'.
    """
    return F.upper(F.substring_index(file_name, "_", 1))


def direction(signed_amount: Column) -> Column:
    """DEBIT for a negative signed amount, CREDIT otherwise (zero and NULL included)."""
    return F.when(signed_amount < 0, F.lit("DEBIT")).otherwise(F.lit("CREDIT"))


def timestamp_ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a naive ``datetime``.

    Built from its text, so neither the Python process's zone nor the
    session zone can move it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
