"""Date and timestamp parsing and bucketing.

Action times are timezone-naive timestamps (``timestamp_ntz``) recorded in UTC. Ad click times are
timezone-aware (``timestamp``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

SECOND_MS = 1000
MINUTE_MS = MINUTE * SECOND_MS
HOUR_MS = HOUR * SECOND_MS
DAY_MS = DAY * SECOND_MS

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_time(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null if invalid."""
    text = _to_column(text)
    matches_format = text.rlike(rf"^{_DATE_PATTERN} {_CLOCK_PATTERN}\z")
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def parse_date(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd`` as a date, returning null if invalid."""
    text = _to_column(text)
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the leading ``yyyy-MM-dd`` of ``text`` as a date, returning null if invalid."""
    return parse_date(F.substring(text, 1, len("yyyy-MM-dd")))


def to_epoch_seconds(timestamp_ntz: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds."""
    return (_to_column(timestamp_ntz) - _epoch_ntz()).cast("long")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return _epoch_ntz() + _to_column(seconds) * F.expr("INTERVAL '1' SECOND")


def slot(value: Column | str, width: int) -> Column:
    """Return the zero-based bucket index of ``value`` for buckets of size ``width``."""
    return F.floor(_to_column(value) / width)


def epoch_seconds_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(slot(seconds, DAY).cast("int"))


def to_local_date(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the date of ``timestamp`` in the time zone ``zone``."""
    local_time = (
        _to_column(timestamp)
        if zone == "UTC"
        else F.from_utc_timestamp(timestamp, zone)
    )
    return epoch_seconds_to_date(F.unix_seconds(local_time))


def end_of_day(day: Column | str, extra_hours: int = 0) -> Column:
    """Return the timestamp ``extra_hours`` after the end of a UTC day."""
    return F.timestamp_seconds(
        (F.unix_date(day).cast("long") + 1) * DAY + extra_hours * HOUR
    )


def hour_label(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH`` in UTC."""
    hour = F.pmod(slot(F.unix_seconds(timestamp), HOUR), F.lit(24)).cast("string")
    return F.concat(
        to_local_date(timestamp).cast("string"), F.lit(" "), F.lpad(hour, 2, "0")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")
