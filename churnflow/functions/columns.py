"""Column expressions used by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnflow import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL, so aggregates skip it like a missing value."""
    return F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))


def parse_yyyymmdd(c: str | Column) -> Column:
    """Parse a ``yyyymmdd`` number held in a double (e.g. ``20230316.0``) into a DATE.

    NULL and NaN stay NULL.  A value that is not a whole eight-digit number, or whose
    digits are not a real calendar date (``20150231``), fails the query instead of
    rolling over to another day.  The number goes through BIGINT because a double
    casts to text in scientific notation.
    """
    v = missing_as_null(c)
    whole = (v == F.floor(v)) & (v >= F.lit(10000000.0)) & (v <= F.lit(99999999.0))
    text = F.when(whole, v.cast("long").cast("string"))
    parsed = F.try_to_date(text, "yyyyMMdd")
    return (F.when(v.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit("not a yyyymmdd calendar date: "),
                                         v.cast("decimal(20,2)").cast("string"))).cast("date"))
            .otherwise(parsed))


def date_to_yyyymmdd(d: str | Column) -> Column:
    """The inverse of :func:`parse_yyyymmdd`: a DATE as a ``yyyymmdd`` double."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("double")


def promo_flag(amount_paid: str | Column = "actual_amount_paid") -> Column:
    """1 when nothing was paid (exactly 0, also -0.0), else 0; NULL and NaN give 0."""
    return F.when(missing_as_null(amount_paid) == 0.0, F.lit(1)).otherwise(F.lit(0)).cast("long")


PLAY_COUNTERS = ["num_25", "num_50", "num_75", "num_985", "num_100"]


def daily_song_total(counters: list[str] = PLAY_COUNTERS) -> Column:
    """Songs played on one log row: the five play-length counters added.

    NULL when any counter is missing; a missing counter is not read as 0.
    """
    total = missing_as_null(counters[0])
    for c in counters[1:]:
        total = total + missing_as_null(c)
    return total


def ratio(a: str | Column, b: str | Column, epsilon: float = config.EPSILON) -> Column:
    """``a / (b + epsilon)`` in double precision; 1/1 is 0.999999 and 5/0 is 5e6."""
    return col(a).cast("double") / (col(b).cast("double") + F.lit(float(epsilon)))


def clip(x: Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Clamp ``x`` to ``[lower, upper]``; NULL stays NULL (unlike ``least``/``greatest``)."""
    out = None
    if lower is not None:
        out = F.when(x < F.lit(float(lower)), F.lit(float(lower)))
    if upper is not None:
        out = (out.when(x > F.lit(float(upper)), F.lit(float(upper))) if out is not None
               else F.when(x > F.lit(float(upper)), F.lit(float(upper))))
    return x if out is None else out.otherwise(x)


def valid_age(bd: str | Column = "bd", lo: float = config.AGE_MIN, hi: float = config.AGE_MAX) -> Column:
    """True for a plausible stated age, ``lo <= bd <= hi``; NULL and NaN are not valid."""
    v = missing_as_null(bd)
    return F.coalesce((v >= F.lit(lo)) & (v <= F.lit(hi)), F.lit(False))


def impute_age(bd: str | Column, median: Column | float,
               lo: float = config.AGE_MIN, hi: float = config.AGE_MAX) -> Column:
    """The age itself when plausible, otherwise the learned median."""
    m = median if isinstance(median, Column) else F.lit(float(median))
    return F.when(valid_age(bd, lo, hi), missing_as_null(bd)).otherwise(m.cast("double"))


def age_group(bd: str | Column, bands=config.AGE_BANDS, unknown: str = config.AGE_UNKNOWN) -> Column:
    """Age band label of an (imputed) age, with left-closed bounds: 18 is '19-25'."""
    v = col(bd)
    out = None
    for lower, upper, label in bands:
        cond = (v >= F.lit(lower)) & (v < F.lit(upper))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(unknown))


def clean_gender(g: str | Column = "gender", missing: str = config.GENDER_MISSING) -> Column:
    """Lower-case by Unicode rules; NULL becomes ``missing``; spaces are kept."""
    return F.lower(F.coalesce(col(g).cast("string"), F.lit(missing)))


def category_level(c: str | Column, missing: str = config.CATEGORY_MISSING) -> Column:
    """A category value as text, with NULL spelled ``missing``."""
    return F.coalesce(col(c).cast("string"), F.lit(missing))


def label_to_integer(c: str | Column = "is_churn") -> Column:
    """Label truncated toward zero to BIGINT; NULL and NaN become -1."""
    return F.coalesce(missing_as_null(c).cast("long"), F.lit(-1).cast("long"))
