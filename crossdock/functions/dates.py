"""Date and time expressions for the business time zone. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TIMEZONE = "Europe/Oslo"

# Accepted ISO 8601 formats: an extended or basic calendar date, optionally followed by a time and an offset.
# Capture groups: date, hour and minute, second, and fractional seconds up to microsecond precision.
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
ISO_PATTERN = (
    r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"
    rf"(?:[T ]({_HOUR_MINUTE_PATTERN})(?:(:[0-5][0-9])(?:(\.[0-9]{{1,6}})[0-9]*)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)


def to_local_timestamp(
    timestamp: Column | str, zone: str = BUSINESS_TIMEZONE
) -> Column:
    """Convert `timestamp` to local time in `zone`, as a TIMESTAMP_NTZ."""
    micros = F.unix_micros(F.from_utc_timestamp(timestamp, zone))
    return F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )


def to_local_date(timestamp: Column | str, zone: str = BUSINESS_TIMEZONE) -> Column:
    """Convert `timestamp` to the local date in `zone`."""
    seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def timestamp_at_local_hour(
    day: Column, hour: int, zone: str = BUSINESS_TIMEZONE
) -> Column:
    """Return the timestamp for the local `hour` on `day` in `zone`."""
    return F.make_timestamp(
        F.year(day),
        F.month(day),
        F.day(day),
        F.lit(hour),
        F.lit(0),
        F.lit(0),
        F.lit(zone),
    )


def format_local_timestamp(
    timestamp: Column | str, zone: str = BUSINESS_TIMEZONE
) -> Column:
    """Format `timestamp` as local time without fractional seconds, e.g. `2024-01-16 00:30:00`."""
    # date_format would convert through the session time zone and shift times that fall in its DST transition.
    return F.substring(to_local_timestamp(timestamp, zone).cast("string"), 1, 19)


def window_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window of length `seconds` that contains `timestamp`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def month_start(day: Column | str) -> Column:
    """Truncate `day` to the first day of its month."""
    return F.trunc(day, "month")


def is_between(
    day: Column, start: date | Column | None, end: date | Column | None
) -> Column:
    """Check whether `day` is between `start` and `end`, inclusive. A bound of None leaves that side unbounded."""

    def to_column(bound: date | Column) -> Column:
        # Cast from a string, because a date literal fails for years before 1000.
        return (
            F.lit(bound.isoformat()).cast("date") if isinstance(bound, date) else bound
        )

    on_or_after_start = F.lit(True) if start is None else day >= to_column(start)
    return (
        on_or_after_start
        if end is None
        else on_or_after_start & (day <= to_column(end))
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse the date from an ISO date or datetime, ignoring any offset. Return null unless the whole string is valid.

    A plain cast is not enough: it accepts `2024`, `2024-1-5` and trailing text, and rejects `20240105`.
    """
    digits = F.replace(F.regexp_extract(text, ISO_PATTERN, 1), F.lit("-"))
    return F.regexp_replace(digits, r"(....)(..)(..)", "$1-$2-$3").try_cast("date")


def parse_iso_local_timestamp(text: Column | str) -> Column:
    """Parse an ISO date or datetime as a TIMESTAMP_NTZ. Return null unless the whole string is valid.

    Any offset is ignored, and a missing time defaults to midnight.
    """
    time_of_day = F.regexp_replace(text, ISO_PATTERN, " $2$3$4")
    return F.concat(parse_iso_date(text).cast("string"), time_of_day).try_cast(
        "timestamp_ntz"
    )
