"""Scalar column expressions of the scoring rules. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_score(freq, total, scale, post_weight) -> Column:
    """The integer engagement score ``trunc(((freq / total) * scale) * post)``.

    Evaluated in doubles in exactly that order, then truncated toward zero.
    A zero or NULL total gives NULL instead of an error.
    """
    share = F.try_divide(_col(freq).cast("double"), _col(total).cast("double"))
    scaled = (share * _col(scale).cast("double")) * _col(post_weight).cast("double")
    return scaled.try_cast("long")


def round_value(value, digits: int = 10) -> Column:
    """Round half away from zero to ``digits`` decimal places."""
    return F.round(_col(value), digits)


def assign_tier(score, t_low, t_high) -> Column:
    """Tier 1 (low) when score <= t_low, else 3 (high) when score >= t_high,
    else 2. A score equal to both cut points is tier 1."""
    s = _col(score)
    return (
        F.when(s <= _col(t_low), F.lit(1))
        .when(s >= _col(t_high), F.lit(3))
        .otherwise(F.lit(2))
        .cast("int")
    )


def plain_decimal(value) -> Column:
    """A double as plain decimal text: no exponent or grouping, at most ten
    decimal places, trailing zeros dropped but one digit kept after the point
    (``12340000.0``, ``36902.5``, ``-3.25``). NULL stays NULL."""
    text = F.format_string("%.10f", _col(value).cast("double"))
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    text = F.regexp_replace(text, r"\.$", ".0")
    # A value that rounds to zero prints as 0.0 whatever its sign.
    return F.when(_col(value).isNull(), F.lit(None)).when(text == "-0.0", F.lit("0.0")).otherwise(text)


def range_text(low, t_low, t_high, high, n1, n2, n3) -> Column:
    """The range summary text ``a-b,n1;b-c,n2;c-d,n3``. Every number is
    truncated toward zero and printed as a base-10 integer."""
    nums = [_col(c).cast("long") for c in (low, t_low, n1, t_low, t_high, n2, t_high, high, n3)]
    return F.format_string("%d-%d,%d;%d-%d,%d;%d-%d,%d", *nums)
