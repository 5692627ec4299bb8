"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Nothing here depends on the session time zone. Spark's `date_format`, `date_trunc` and
`timestamp_diff` convert through that zone and would shift a timestamp that falls in a DST gap.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedledger.policy import FEED_ZONE

EPOCH = datetime(1970, 1, 1)


def to_naive_utc(value: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive values are returned unchanged."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def moment(value: datetime | None) -> Column:
    """Return `value` as a `timestamp_ntz` literal."""
    return F.lit(value and to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def instant_to_utc(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a `timestamp_ntz` in UTC."""
    return moment(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(instant)


def minute_interval(minutes: Column | int) -> Column:
    """Return an interval of the given number of minutes."""
    return F.expr("INTERVAL 1 MINUTE") * minutes


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds as a microsecond-precision decimal, so sums are exact in any order."""
    return (end - start).cast("decimal(18,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Return elapsed minutes, including the fractional part, as a double."""
    return (seconds_between(start, end) * 1_000_000).cast("double") / 60_000_000


def mean_seconds(seconds: Column) -> Column:
    """Return the mean of `seconds_between` values as a double, or null if there are none."""
    return F.try_divide(F.sum(seconds).cast("double"), F.count(seconds))


def truncate_to_hour(ts: Column) -> Column:
    """Truncate `ts` to the start of its hour."""
    return ts.cast("date").cast("timestamp_ntz") + minute_interval(F.hour(ts) * 60)


def format_month(ts: Column) -> Column:
    """Format `ts` as year and month, e.g. `2024-01`."""
    return ts.cast("date").cast("string").substr(1, len("yyyy-MM"))


def format_timestamp(ts: Column) -> Column:
    """Format `ts` with fractional seconds truncated, e.g. `2024-01-15 22:00:05`."""
    return F.substring_index(ts.cast("string"), ".", 1)


def seconds_behind_utc(local_ts: Column, zone: str = FEED_ZONE) -> Column:
    """Return the number of seconds `zone` is behind UTC at a local time.

    Times in a DST gap or overlap resolve to standard time. Spark treats a time in a gap as standard
    time but one in an overlap as daylight time. The overlap has ended one hour later, so the larger
    of the two offsets is the standard one.
    """
    local_seconds = (local_ts - moment(EPOCH)).cast("bigint")

    def get_offset(seconds: Column) -> Column:
        # Unlike `convert_timezone`, this resolves the time zone once instead of per row.
        return (
            F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(seconds), zone))
            - seconds
        )

    return F.greatest(get_offset(local_seconds), get_offset(local_seconds + 3600))


def to_utc(local_ts: Column, zone: str = FEED_ZONE) -> Column:
    """Convert a local time in `zone` to UTC, handling DST as in `seconds_behind_utc`."""
    return local_ts + F.expr("INTERVAL 1 SECOND") * seconds_behind_utc(local_ts, zone)


def to_feed_time(utc_ts: Column, zone: str = FEED_ZONE) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)


def hours_in_day(day: Column, zone: str = FEED_ZONE) -> Column:
    """Return the number of hours in a local day: 24, or 23 or 25 on a DST transition."""
    day_start, day_end = (
        to_utc(F.date_add(day, n).cast("timestamp_ntz"), zone) for n in (0, 1)
    )
    return F.round((day_end - day_start).cast("bigint") / 3600).cast("int")


def parse_window_bound(text: Column) -> Column:
    """Parse a window bound such as `20240115T22:00-0800` to UTC. Invalid input yields null."""
    pattern = r"\A(\d{4})(\d\d)(\d\d)T(\d\d:\d\d)([+-]\d\d)(\d\d)\z"
    iso_text = F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, "$1-$2-$3T$4:00$5:$6")
    )
    return instant_to_utc(iso_text.try_cast("timestamp_ltz"))


def format_window_bound(local_ts: Column, zone: str = FEED_ZONE) -> Column:
    """Format a local time as the source expects it, e.g. `20240115T22:00-0800`."""
    seconds_behind = seconds_behind_utc(local_ts, zone)
    offset_minutes = F.floor(F.abs(seconds_behind) / 60)
    fields = [
        extract(local_ts) for extract in (F.year, F.month, F.day, F.hour, F.minute)
    ]
    sign = F.when(seconds_behind > 0, "-").otherwise("+")
    return F.format_string(
        "%04d%02d%02dT%02d:%02d%s%02d%02d",
        *fields,
        sign,
        F.floor(offset_minutes / 60),
        offset_minutes % 60,
    )
