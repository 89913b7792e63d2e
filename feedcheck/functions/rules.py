"""Row rules as Column expressions.

Values stay strings: a type is a predicate on the text, and no rule converts the data.
Each builder takes the value Column and returns a Column with the finding code, or
NULL when the value passes. NULL and ``''`` both mean missing; every rule except
``required_code`` lets missing values pass. All builders are ANSI-safe: parsing is
guarded by shape tests inside ``when`` so no input can raise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUIRED = "REQUIRED"
NOT_INTEGER = "NOT_INTEGER"
NOT_DECIMAL = "NOT_DECIMAL"
BAD_DATE = "BAD_DATE"
DATE_TOO_OLD = "DATE_TOO_OLD"
DATE_IN_FUTURE = "DATE_IN_FUTURE"
TOO_LONG = "TOO_LONG"
NOT_ALLOWED = "NOT_ALLOWED"
BAD_TAX_ID = "BAD_TAX_ID"

DATE_CODES = (BAD_DATE, DATE_TOO_OLD, DATE_IN_FUTURE)

DAY_FIRST = "dd/MM/yyyy"
DATE_TIME = "yyyy-MM-dd HH:mm:ss"
DATE_FORMATS = (DAY_FIRST, DATE_TIME)

DEFAULT_MIN_DATE = dt.date(2022, 1, 1)
DEFAULT_AS_OF = dt.date(2025, 1, 1)
_EPOCH = dt.date(1970, 1, 1).toordinal()

# Each rule is kept to few expressions, and what can be one pattern is: all rules of a feed run
# in one generated method, which Java compiles only while it is small.

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _up_to(limit: int) -> str:
    """A pattern for the digits of every number from 0 to ``limit``, or none."""
    top = str(limit)
    below = [f"{top[:i]}[0-{int(d) - 1}][0-9]{{{len(top) - i - 1}}}" for i, d in enumerate(top) if d != "0"]
    return "|".join([top, *below, f"[0-9]{{0,{len(top) - 1}}}"])


# Brazilian notation: '.' groups thousands and ',' is the decimal mark.
_INTEGER = (
    rf"^[\x00-\x20]*+(?:[+-]?(?=[0-9.])0*+(?:{_up_to(INT_MAX)})|-0*+{-INT_MIN})(?:[.][0-9]*+)?[\x00-\x20]*+\z"
)
# Numbers that fit decimal(18,2) whatever their fraction, and zero whatever its exponent.
_SMALL_DECIMAL = (
    r"^[\x00-\x20]*+[+-]?(?:[0-9]{1,15}(?:[.][0-9]*+)?|(?:0++(?:[.]0*+)?|[.]0++)[eE][+-]?[0-9]{1,3}|0++(?:[.]0*+)?|[.]0++)[\x00-\x20]*+\z"
)
_DECIMAL_SHAPE = (
    r"^[\x00-\x20]*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]{1,3})?)[\x00-\x20]*\z"
)
_DAY_FIRST_SHAPE = r"^([0-9]{2})/([0-9]{2})/([0-9]{1,4})\z"
_DATE_TIME_SHAPE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_missing(value: Column) -> Column:
    """True for NULL or the empty string; white space is a value."""
    return value.isNull() | (value == F.lit(""))


def _present(value: Column) -> Column:
    """Not true for NULL or the empty string."""
    return value != F.lit("")


def brazilian_number(value: Column) -> Column:
    """Delete every '.', then turn every ',' into '.'."""
    return F.translate(value, ",.", ".")


def required_code(value: Column) -> Column:
    return F.when(is_missing(value), F.lit(REQUIRED))


def integer_code(value: Column) -> Column:
    """NOT_INTEGER unless the text reads as a 32-bit integer (fraction dropped toward zero)."""
    return F.when(_present(value) & ~brazilian_number(value).rlike(_INTEGER), F.lit(NOT_INTEGER))


def decimal_code(value: Column) -> Column:
    """NOT_DECIMAL unless the text reads as decimal(18,2), rounding half up."""
    text = brazilian_number(value)
    read = F.regexp_extract(text, _DECIMAL_SHAPE, 1).try_cast("decimal(18,2)")
    ok = text.rlike(_SMALL_DECIMAL) | read.isNotNull()
    return F.when(_present(value) & ~ok, F.lit(NOT_DECIMAL))


def decimal_value(value: Column) -> Column:
    """The decimal(18,2), rounded half up, of a text that ``decimal_code`` accepts; else NULL."""
    core = F.regexp_extract(brazilian_number(value), _DECIMAL_SHAPE, 1)
    read = F.coalesce(core.try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    return F.when(_present(value) & decimal_code(value).isNull(), read)


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date for integer parts, or NULL when they do not name a real day."""
    first = F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))
    last = F.dayofmonth(F.last_day(first))
    return F.when(day.between(1, last), F.date_add(first, day - 1))


def parse_date(value: Column, fmt: str) -> Column:
    """The date (time of day dropped) read from text in one of ``DATE_FORMATS``, else NULL.

    ``dd/MM/yyyy`` takes one to four year digits literally, so ``06/03/25`` is year 25.
    ``yyyy-MM-dd HH:mm:ss`` needs exactly that shape, hours 00-23 and no fraction.
    The shape is tested once; the parts at fixed positions are then read as an ISO date.
    """
    if fmt == DAY_FIRST:
        shape = _DAY_FIRST_SHAPE
        year = F.lpad(F.substring(value, 7, 4), 4, "0")
        iso = F.concat_ws("-", year, F.substring(value, 4, 2), F.substring(value, 1, 2))
    elif fmt == DATE_TIME:
        shape, iso = _DATE_TIME_SHAPE, F.substring(value, 1, 10)
    else:
        raise ValueError(f"unsupported date format {fmt!r}")
    return F.when(value.rlike(shape), iso.try_cast("date"))


def date_code(
    value: Column,
    fmt: str,
    min_date: dt.date = DEFAULT_MIN_DATE,
    as_of: dt.date = DEFAULT_AS_OF,
) -> Column:
    """BAD_DATE, DATE_TOO_OLD (on or before ``min_date``) or DATE_IN_FUTURE (on or after
    ``as_of`` plus one calendar month); the first that applies.

    The parsed date is looked at once: it lies before, in or after the window of good dates.
    Bounds between two days keep the window's order even if no date is good.
    """
    first_good, horizon = (day.toordinal() - _EPOCH for day in (min_date + dt.timedelta(days=1), add_months(as_of, 1)))
    place = F.width_bucket(
        F.unix_date(parse_date(value, fmt)).cast("double"), F.lit(first_good - 0.5), F.lit(max(first_good, horizon) - 0.25), F.lit(1)
    )
    codes = F.array(F.lit(DATE_TOO_OLD), F.lit(None), F.lit(DATE_IN_FUTURE), F.lit(BAD_DATE))
    return F.when(_present(value), F.get(codes, F.coalesce(place, F.lit(3)).cast("int")))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar months later, the day clamped to the month's end (as Spark's add_months)."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def max_length_code(value: Column, limit: int) -> Column:
    """TOO_LONG when the text has more than ``limit`` characters (code points)."""
    return F.when(_present(value) & (F.char_length(value) > F.lit(limit)), F.lit(TOO_LONG))


def split_list(text: str) -> list[str]:
    """Allowed-value lists are written joined by ', '."""
    return text.split(", ")


def allowed_values_code(value: Column, allowed: list[str] | tuple[str, ...]) -> Column:
    """NOT_ALLOWED unless the text equals a list entry exactly (case and spaces count)."""
    return F.when(_present(value) & ~value.isin(list(allowed)), F.lit(NOT_ALLOWED))


def tax_id_code(value: Column, party_type: Column) -> Column:
    """BAD_TAX_ID unless, with '.', '/' and '-' removed, the id has 14 characters for a
    company ('PJ') or 11 for a person ('PF'). A missing or unknown type always fails."""
    length = F.when(party_type == F.lit("PJ"), 14).when(party_type == F.lit("PF"), 11)
    fits = F.char_length(F.translate(value, "./-", "")) == length
    return F.when(_present(value) & ~F.coalesce(fits, F.lit(False)), F.lit(BAD_TAX_ID))


def date_rule_name(code: Column) -> Column:
    """Report rule of a finding code: the three date codes count together as DATE."""
    return F.when(code.isin(*DATE_CODES), F.lit("DATE")).otherwise(code)
