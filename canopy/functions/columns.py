"""Small column expressions: impurity, split ranking keys, value chunks, time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holds counts, their squares and their products for nodes of up to 10**12 rows.
WIDE = "decimal(38,0)"

# Fractions over denominators below 10**24 differ within their first 48 decimal places.
QUOTIENT_GROUPS = 4
GROUP_SCALE = 10**14

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def gini_from_sums(n: Column, s2: Column) -> Column:
    """Gini impurity ``1 - sum(c_k^2) / n^2`` from the row count and the sum of squared class counts; 0 for no rows."""
    nd = n.cast("double")
    return F.when(n > 0, F.lit(1.0) - s2.cast("double") / (nd * nd)).otherwise(F.lit(0.0))


def quotient_digits(a: Column, d: Column) -> list[Column]:
    """The exact quotient of two whole numbers as numbers to compare in turn: its whole part, then groups of 14 decimals."""
    digits, rest = [F.call_function("div", a, d)], a % d
    for _ in range(QUOTIENT_GROUPS):
        scaled = rest.cast(WIDE) * F.lit(GROUP_SCALE).cast(WIDE)
        digits.append(F.call_function("div", scaled, d))
        rest = scaled % d
    return digits


def split_key(n: Column, s2: Column, n_left: Column, s_left: Column, n_right: Column, s_right: Column) -> tuple[Column, Column]:
    """Ranking key (the smallest is best) and Gini gain of a binary split.

    ``s_left``/``s_right`` are the sums of squared class counts on each side.
    Within a node, splits order as sL/nL + sR/nR = (sL nR + sR nL) / (nL nR), which is
    compared exactly, so equal splits tie at any node size. The reported gain is
    ((sL nR + sR nL) n - s2 nL nR) / (nL nR n^2), and never below 0.
    """
    n, s2, n_left, s_left, n_right, s_right = (c.cast(WIDE) for c in (n, s2, n_left, s_left, n_right, s_right))
    over, under = (s_left * n_right + s_right * n_left).cast(WIDE), (n_left * n_right).cast(WIDE)
    key = F.struct(*[(-digit).alias(f"d{i}") for i, digit in enumerate(quotient_digits(over, under))])
    exact = F.try_subtract(F.try_multiply(over, n), F.try_multiply(s2, under)).cast("double")
    nd, dd = n.cast("double"), under.cast("double")
    gain = F.coalesce(exact, over.cast("double") * nd - s2.cast("double") * dd) / (dd * nd * nd)
    return key, F.greatest(gain, F.lit(0.0))


def value_chunk(v: Column) -> Column:
    """Order-preserving chunk id of a double holding a float value.

    Chunks are 1/256 of a binary octave wide, so one chunk holds at most 2**15
    distinct float values whatever the data size; running sums are computed
    within a chunk and offset by earlier chunks.
    """
    scaled = F.floor(F.log2(F.abs(v)) * 256).cast("bigint")
    return (
        F.when(v > 0, F.lit(200000) + scaled)
        .when(v < 0, -(F.lit(200000) + scaled))
        .otherwise(F.lit(0).cast("bigint"))
    )


def bad_value(arr: Column) -> Column:
    """True when an array holds a null, NaN or infinite element."""
    return F.exists(
        arr,
        lambda x: x.isNull() | F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf"))),
    )


def day_utc(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def hour_start_utc(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


# A number is a decimal or exponent literal, or nan/inf/infinity with an optional sign, any case.
NUMBER_PATTERN = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$"


def is_number_text(s: Column) -> Column:
    """True when a trimmed field is a number by the CSV rules."""
    return s.rlike(NUMBER_PATTERN)
