"""UTC date and time helpers. They operate on epoch values, so results do not depend on the session time zone.

Load timestamps are UTC strings in ``datetime.isoformat`` format, so they sort lexicographically.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numeric import as_column

HOUR_S = 3_600
DAY_S = 24 * HOUR_S
SECOND_MS = 1_000
HOUR_MS = HOUR_S * SECOND_MS
DAY_MS = DAY_S * SECOND_MS

_MAX_DATE_RANGES = 8
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 string that ends in ``Z`` or a UTC offset. Return null for any other input."""
    return F.when(
        as_column(text).rlike(_ISO_TIMESTAMP_PATTERN),
        as_column(text).try_cast("timestamp"),
    )


def parse_load_timestamp(text: Column | str = "_loaded_at") -> Column:
    """Parse a load timestamp, returning null if it is malformed or has no time zone.

    This runs for every landed row, so UTC values skip the regex check in :func:`parse_iso_timestamp`
    and have ``+00:00`` replaced with ``Z``, which Spark parses faster than an offset.
    """
    utc_timestamp = F.replace(text, F.lit("+00:00"), F.lit("Z")).try_cast("timestamp")
    return F.when(as_column(text).endswith("+00:00"), utc_timestamp).otherwise(
        parse_iso_timestamp(text)
    )


def max_load_timestamp() -> Column:
    """Return an aggregate expression for the latest ``_loaded_at`` value, parsed as a timestamp."""
    return parse_load_timestamp(F.max("_loaded_at"))


def epoch_ms_to_bucket(epoch_ms: Column | str, width_ms: int) -> Column:
    """Return the bucket index: the number of whole ``width_ms`` intervals since the epoch."""
    return F.floor(as_column(epoch_ms) / width_ms)


def time_bucket(timestamp: Column | str, width_ms: int) -> Column:
    return epoch_ms_to_bucket(F.unix_millis(timestamp), width_ms)


def epoch_ms_to_seconds(epoch_ms: Column | str) -> Column:
    return epoch_ms_to_bucket(epoch_ms, SECOND_MS)


def epoch_ms_to_date(epoch_ms: Column | str) -> Column:
    return F.date_from_unix_date(epoch_ms_to_bucket(epoch_ms, DAY_MS).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    return epoch_ms_to_date(F.unix_millis(timestamp))


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_S)


def shift_ms(timestamp: Column | str, milliseconds: int) -> Column:
    """Shift a timestamp by an exact duration. Adding an interval would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + milliseconds * 1_000)


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    return F.unix_millis(end) - F.unix_millis(start)


def date_filter_sql(column: str, dates: Iterable[date]) -> str:
    """Build a SQL predicate matching ``dates``, since passing years of dates as individual literals is slow. Use range predicates if the dates form only a few contiguous ranges."""
    sorted_dates = sorted(set(dates))
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted_dates), lambda entry: entry[1].toordinal() - entry[0]
        )
    ]
    if len(runs) > _MAX_DATE_RANGES:
        return (
            f"{column} IN ({', '.join(f'DATE {str(day)!r}' for day in sorted_dates)})"
        )
    return (
        " OR ".join(
            f"{column} >= DATE '{run[0][1]}' AND {column} <= DATE '{run[-1][1]}'"
            for run in runs
        )
        or "false"
    )


def date_filter(column: str, dates: Iterable[date]) -> Column:
    return F.expr(date_filter_sql(column, dates))


def start_of_day_ms(day: date) -> int:
    return (day - _EPOCH.date()).days * DAY_MS


def timestamp_to_epoch_seconds(timestamp: str) -> int:
    """Convert a run's UTC load timestamp to whole epoch seconds."""
    parsed = datetime.fromisoformat(timestamp)
    if parsed.utcoffset() != timedelta(0):
        raise ValueError(f"a load stamp needs the offset +00:00: {timestamp!r}")
    return (parsed - _EPOCH) // timedelta(seconds=1)
