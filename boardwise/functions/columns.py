"""Column builders shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions never call back into Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.strip()`` removes: the feed pads values with
# tabs and no-break spaces, and a plain ``trim`` only removes spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# UIC country prefixes (characters 3-4 of a nine-digit UIC station code) and
# the ISO country each one stands for; any other prefix is 'XX'.
UIC_COUNTRY_PREFIXES = {
    "88": "BE", "84": "NL", "80": "DE", "87": "FR", "82": "LU", "85": "CH",
    "83": "IT", "81": "AT", "70": "GB", "54": "CZ", "78": "HR", "79": "SI",
    "76": "NO", "74": "SE", "86": "DK", "71": "ES", "94": "PT", "75": "TR",
    "72": "RS",
}
UNKNOWN_COUNTRY = "XX"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range a
# feed time must fall in to be a usable timestamp.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799

DEFAULT_TIMEZONE = "Europe/Brussels"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often ``use`` names it.

    Inside ``transform`` and ``filter`` Spark computes each mention of an expression anew, and
    nested mentions multiply.
    """
    return F.transform(F.array(value), use)[0]


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def clean_text(c: Column | str, width: int | None = None) -> Column:
    """Strip, turn blank into NULL and cut to ``width`` characters."""
    return once(strip(c), lambda s: F.when(s != "", F.substring(s, 1, width) if width else s))


def parse_flag(c: Column | str, default: bool | None) -> Column:
    """``1/true/yes`` and ``0/false/no`` in any case; anything else is ``default``."""
    other = F.lit(default).cast("boolean")

    def word(s: Column) -> Column:
        return F.when(s.isin("true", "yes"), F.lit(True)).when(s.isin("false", "no"), F.lit(False)).otherwise(other)

    # lower-casing takes longer than all the rest, and most flags are digits
    return once(strip(c), lambda s: F.when(s == "1", F.lit(True)).when(s == "0", F.lit(False)).otherwise(once(F.lower(s), word)))


def parse_long(c: Column | str) -> Column:
    """A stripped optionally signed integer as BIGINT, else NULL."""
    return once(strip(c), lambda s: F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint")))


def parse_int_clamped(c: Column | str) -> Column:
    """A stripped optionally signed integer of any length as INT, else NULL; too large a number becomes the nearest INT."""
    least, most = F.lit(-(2**31)), F.lit(2**31 - 1)

    def clamped(s: Column) -> Column:
        beyond = F.when(s.startswith("-"), least).otherwise(most)
        value = F.greatest(F.least(F.coalesce(s.try_cast("bigint"), beyond), most), least)
        return F.when(s.rlike(r"^[+-]?[0-9]+$"), value.cast("int"))

    return once(strip(c), clamped)


def epoch_to_utc(c: Column | str) -> Column:
    """Epoch seconds (as text) to a zone-less UTC timestamp; NULL when out of range."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return once(parse_long(c), lambda e: F.when(e.between(MIN_EPOCH, MAX_EPOCH), F.timestamp_add("SECOND", e, start)))


def utc_to_local(c: Column | str, tz: str = DEFAULT_TIMEZONE) -> Column:
    """Zone-less UTC to zone-less local wall-clock time; independent of the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col_(c))


def parse_coordinate(c: Column | str) -> Column:
    """A coordinate as DECIMAL(9,6); unparseable or zero becomes NULL."""
    return once(strip(c), lambda s: F.when(s.try_cast("double") != 0, s.try_cast("decimal(9,6)")))


def uic_from_station_id(c: Column | str) -> Column:
    """'BE.NMBS.008813003' -> '008813003': the text after the last dot, padded to 9."""
    tail = strip(F.substring_index(F.coalesce(col_(c), F.lit("")), ".", -1))
    return once(tail, lambda t: F.when(t == "", F.lit("")).otherwise(F.lpad(t, 9, "0")))


def country_from_uic(c: Column | str) -> Column:
    """Characters 3-4 of a UIC code mapped to a country, else 'XX'."""
    pairs = []
    for k, v in UIC_COUNTRY_PREFIXES.items():
        pairs += [F.lit(k), F.lit(v)]
    countries = F.create_map(*pairs)
    return once(strip(F.coalesce(col_(c), F.lit(""))), lambda s: F.when(
        F.length(s) >= 4, F.coalesce(F.try_element_at(countries, F.substring(s, 3, 2)), F.lit(UNKNOWN_COUNTRY))).otherwise(
        F.lit(UNKNOWN_COUNTRY)))


def round_ratio(num: Column | str, den: Column | str, digits: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``digits`` decimals.

    Computed in exact integer arithmetic from integer ``num`` and ``den``, so the
    rounding never depends on how a double happens to represent the quotient.
    NULL when ``den`` is NULL or zero.
    """
    scale = 10 ** digits
    n = col_(num).cast("bigint") * F.lit(factor * scale)
    d = col_(den).cast("bigint")
    a = F.abs(n) * 2 + d
    b = d * 2
    q = ((a - a % b) / b).cast("bigint")  # exact: a - a % b is a multiple of b
    return F.when(d.isNotNull() & (d != 0), (F.signum(n) * q).cast("double") / F.lit(float(scale)))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a double half away from zero (on its shortest decimal form)."""
    return F.round(col_(c), digits).cast("double")


def pct(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL on an empty denominator."""
    return round_ratio(num, den, digits, factor=100)
