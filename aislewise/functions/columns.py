"""Shared column expressions: rounding, safe ratios, flags and stamps.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n``; adding ``0.0`` turns a
    negative zero into zero. The same formula is used by the SQL checks, so
    both sides agree bit for bit.
    """
    x = col_(c).cast("double")
    scale = float(10**places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when the divisor is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``100 × num / den`` rounded half away from zero; null on a 0 divisor."""
    return round_half_away(safe_ratio(col_(num) * F.lit(100.0), den), places)


def count_true(c: Column | str) -> Column:
    """Rows whose boolean is true; null counts as not true."""
    return F.count_if(F.coalesce(col_(c), F.lit(False)))


def flag_to_int(c: Column | str) -> Column:
    """true → 1, false → 0, null → null."""
    return col_(c).cast("int")


def epoch_day_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    micros = F.unix_micros(col_(ts))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def run_id_of(run_ts: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` → ``yyyyMMdd_HHmmss``."""
    date_part, time_part = run_ts.strip().split(" ")
    return date_part.replace("-", "") + "_" + time_part.replace(":", "")
