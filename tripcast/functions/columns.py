"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed monthly file: the last path segment is yellow_tripdata_<year>-*.parquet.
# The glob's '*' may hold anything but a slash, so a re-landed
# 'yellow_tripdata_2025-02 (1).parquet' counts while '….parquet.tmp' does not.
def landed_file_pattern(year: str = "2025") -> str:
    return rf"(^|/)yellow_tripdata_{year}-[^/]*\.parquet$"


# The month a file is named for: group 1 of this pattern, searched in the path.
FILE_MONTH_PATTERN = r"yellow_tripdata_(\d{4}-\d{2})\.parquet"

# Part-of-day labels: 05-11 morning, 12-17 afternoon, everything else night.
TIME_CATEGORY_LABELS = ("Pagi", "Siang", "Malam")

# Distance labels: under 3 miles short, under 10 medium, everything else far.
TRIP_CATEGORY_LABELS = ("Pendek", "Sedang", "Jauh")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_landed_file(path: Column | str, year: str = "2025") -> Column:
    """True for rows of a landed monthly file of ``year``.

    The plain substring test comes first because Parquet can skip row groups by it.
    """
    return col(path).contains(f"yellow_tripdata_{year}-") & col(path).rlike(landed_file_pattern(year))


def file_month(path: Column | str) -> Column:
    """The ``YYYY-MM`` a file is named for, or null when its name has none."""
    return F.nullif(F.regexp_extract(col(path), FILE_MONTH_PATTERN, 1), F.lit(""))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a naive timestamp, fractions dropped.

    Built from the date and the clock fields alone (days since the epoch, hour,
    minute, second), all of which read a naive timestamp as written, so the
    session time zone never takes part, even across a clock change.
    """
    t = col(ts)
    days = F.datediff(F.to_date(t), F.lit(_EPOCH_DATE).cast("date")).cast("long")
    return (days * F.lit(86400) + F.hour(t).cast("long") * F.lit(3600)
            + F.minute(t).cast("long") * F.lit(60) + F.second(t).cast("long"))


_EPOCH_DATE = "1970-01-01"


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp, free of the session zone too."""
    fraction = F.extract(F.lit("SECOND"), col(ts)) % 1
    return epoch_seconds(ts) * F.lit(1_000_000) + (fraction * 1_000_000).cast("long")


def trip_duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minutes between pickup and drop-off, each truncated to the whole second.

    Both timestamps are naive wall-clock values, so a trip across the spring
    clock change is measured as written.
    """
    return (epoch_seconds(dropoff) - epoch_seconds(pickup)).cast("double") / F.lit(60.0)


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(col(ts)).cast("long")


def date_key(ts: Column | str) -> Column:
    """``YYYY-MM-DD`` text of a naive timestamp."""
    return F.to_date(col(ts)).cast("string")


def month_key(ts: Column | str) -> Column:
    """``YYYY-MM`` text of a naive timestamp."""
    return F.substring(F.to_date(col(ts)).cast("string"), 1, 7)


def hour_start(ts: Column | str) -> Column:
    """The naive timestamp truncated to its clock hour."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def time_category(hour: Column | str) -> Column:
    pagi, siang, malam = TIME_CATEGORY_LABELS
    h = col(hour)
    return (F.when(h.between(5, 11), F.lit(pagi))
            .when(h.between(12, 17), F.lit(siang))
            .otherwise(F.lit(malam)))


def trip_category(distance: Column | str) -> Column:
    """NaN compares above every number in Spark, so a NaN distance is 'Jauh'."""
    pendek, sedang, jauh = TRIP_CATEGORY_LABELS
    d = col(distance)
    return (F.when(d < 3, F.lit(pendek))
            .when(d < 10, F.lit(sedang))
            .otherwise(F.lit(jauh)))


def day_of_week(date: Column | str) -> Column:
    """Weekday with Monday 0 and Sunday 6 (``dayofweek`` would give Monday 2)."""
    return F.weekday(col(date)).cast("long")


def parse_date_key(text: Column | str) -> Column:
    """Date from ``YYYY-MM-DD`` text after trimming blanks; null if it does not parse."""
    return F.try_to_date(F.trim(col(text)), "yyyy-MM-dd")


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing, as summary statistics do."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def seeded_fraction(seed: int, *keys: Column | str) -> Column:
    """A reproducible pseudo-random number in [0, 1) from a seed and key columns.

    Uses the first 8 hex digits of an MD5 digest of ``seed:key1:key2…``, which
    depends only on the values, never on partitioning or run.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


# The month a landed file is named for, also for re-landed copies such as
# 'yellow_tripdata_2025-02 (1).parquet'.
NAMED_MONTH_PATTERN = r"yellow_tripdata_(\d{4}-\d{2})"


def before_named_month_end(pickup: Column | str, path: Column | str, allowance_hours: int = 24) -> Column:
    """False for pickups later than the end of the month the file is named for,
    plus an allowance: meter clock errors, not trips. True when the name has no month."""
    named = F.regexp_extract(col(path), NAMED_MONTH_PATTERN, 1)
    month_end = F.add_months(F.try_to_date(F.concat(named, F.lit("-01")), "yyyy-MM-dd"), 1)
    limit = F.timestamp_add("HOUR", F.lit(allowance_hours), month_end.cast("timestamp_ntz"))
    return F.coalesce(col(pickup) < limit, F.lit(True))
