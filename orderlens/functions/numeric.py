"""Rounding, safe division and time arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on the binary value.

    ``rint(x * 10^d) / 10^d`` rounds the scaled binary double, which is what
    NumPy's ``round`` does; ``round``/``bround`` in Spark round the decimal
    text instead and can differ in the last digit.
    """
    scale = float(10**digits)
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI mode would raise)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, read from its calendar fields.

    ``timestamp_diff`` and casts to zoned timestamps consult the session time
    zone, so a duration across a daylight-saving change would gain or lose an
    hour; days since the epoch plus the time of day never do.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c)
    micros_of_day = (
        F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )
    return days * F.lit(86_400_000_000) + micros_of_day


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days from ``earlier`` to ``later`` (microsecond precision, independent of time zones)."""
    later_c = F.col(later) if isinstance(later, str) else later
    earlier_c = F.col(earlier) if isinstance(earlier, str) else earlier
    return (epoch_micros(later_c) - epoch_micros(earlier_c)).cast("double") / F.lit(MICROS_PER_DAY)


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month as a DATE."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")


def as_bool_int(col: Column) -> Column:
    """Boolean to 0/1 integer, NULL stays NULL."""
    return col.cast("int")
