"""Native column expressions. Everything here compiles to JVM code; nothing calls back into Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 instant: date, 'T', time, optional fraction up to microseconds, then 'Z' or a +HH:MM offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
# Integer text: optional sign and digits only.
INT_TEXT = r"^[+-]?\d+$"
# Decimal text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# Calendar date text.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_instant(col: Column | str) -> Column:
    """ISO 8601 text with an offset to a UTC instant; anything else (including '') to null."""
    c = _c(col)
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c))


def _stripped(text: Column) -> Column:
    """Text without white space of any kind at either end."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def clean_int(col: Column | str) -> Column:
    """Text to int: sign and digits only, surrounding white space ignored, overflow to null."""
    t = _stripped(_c(col))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def clean_long(col: Column | str) -> Column:
    """Text to bigint with the rules of :func:`clean_int`."""
    t = _stripped(_c(col))
    return F.when(t.rlike(INT_TEXT), t.try_cast("bigint"))


def clean_double(col: Column | str) -> Column:
    """Decimal text to double; 'None', 'NaN', letters and empty text become null."""
    t = _stripped(_c(col))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def clean_date(col: Column | str) -> Column:
    """yyyy-MM-dd text to a date; anything else to null."""
    t = _stripped(_c(col))
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def no_nan(col: Column | str) -> Column:
    """A double with NaN turned into null."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def blank_to_null(col: Column | str) -> Column:
    """Empty text counts as missing."""
    c = _c(col)
    return F.when(c != "", c)


def concat_name(given: Column | str, family: Column | str) -> Column:
    """Given name, a space, family name; a null part is skipped but the space is kept."""
    return F.concat_ws("", _c(given), F.lit(" "), _c(family))


def id_name(driver_id: Column | str, code: Column | str) -> Column:
    """Display name from an id such as ``kai_ardent_2`` -> ``Kai ARDENT 2``.

    The first '_'-separated part is capitalised, the remaining parts are joined by spaces and
    upper-cased. An id without '_' gives the driver code, else the id itself.
    """
    d = _c(driver_id)
    parts = F.split(d, "_")
    first = F.get(parts, 0)
    head = F.concat(F.upper(F.substring(first, 1, 1)), F.lower(F.substring(first, F.lit(2), F.length(first))))
    rest = F.upper(F.array_join(F.slice(parts, 2, F.size(parts)), " "))
    return F.when(d.contains("_"), F.concat_ws(" ", head, rest)).otherwise(F.coalesce(_c(code), d))


def _millis(seconds: Column) -> Column:
    """Seconds to whole milliseconds, rounded half-up on the decimal value (8.0125 gives 8013)."""
    return F.round(seconds.cast("decimal(30,9)") * 1000).cast("bigint")


def format_lap_time(seconds: Column | str) -> Column:
    """Seconds to ``m:ss.mmm`` (60 s and more) or ``s.mmm``; null to '-'.

    The value is rounded to milliseconds first, so 119.9996 prints as 2:00.000.
    """
    ms = _millis(_c(seconds))
    minutes = F.floor(ms / 60000)
    sec = F.floor((ms % 60000) / 1000)
    frac = ms % 1000
    long_form = F.format_string("%d:%02d.%03d", minutes, sec, frac)
    short_form = F.format_string("%d.%03d", F.floor(ms / 1000), frac)
    return F.when(ms.isNull(), F.lit("-")).when(ms >= 60000, long_form).otherwise(short_form)


def format_gap(seconds: Column | str) -> Column:
    """Gap in seconds to ``+s.mmm``; 0 to 'LEADER'; null to '-'."""
    ms = _millis(_c(seconds))
    return (
        F.when(ms.isNull(), F.lit("-"))
        .when(ms == 0, F.lit("LEADER"))
        .otherwise(F.format_string("+%d.%03d", F.floor(ms / 1000), ms % 1000))
    )


# Exact decimal form used for averaging and rounding measured seconds (microsecond precision).
EXACT_SECONDS = "decimal(20,6)"


def exact_avg_rounded(col: Column | str, places: int) -> Column:
    """Aggregate: mean rounded half-up to ``places``, computed in decimal so a mean such as 24.975
    rounds to 24.98 rather than following its nearest binary double down."""
    return F.round(F.avg(_c(col).cast(EXACT_SECONDS)), places).cast("double")


def round_half_up(col: Column | str, places: int) -> Column:
    """A double rounded half-up to ``places`` on its decimal value."""
    return F.round(_c(col).cast(EXACT_SECONDS), places).cast("double")
