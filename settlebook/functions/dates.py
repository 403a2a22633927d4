"""Date and time column expressions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, timestamp_add, unix_date, when

from settlebook.functions.text import slice_text, matches_regex

_MONTH_AND_DAY = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"

# A valid calendar date in yyyymmdd format.
VALID_DATE_PATTERN = f"(?:(?!0000)[0-9]{{4}}(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})0229)"

# A time of day in HHMMSS format. The acquirer writes 000000 when the time is unknown.
_VALID_TIME_PATTERN = "(?!000000)(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"

_EPOCH = date(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a timestamp_ntz literal. A date is interpreted as the start of that day."""
    return lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyymmdd string, returning null unless it is eight digits forming a valid date."""
    iso_date = concat_ws(
        "-", slice_text(text, 0, 4), slice_text(text, 4, 6), slice_text(text, 6, 8)
    )
    return when(matches_regex(text, VALID_DATE_PATTERN), iso_date.try_cast("date"))


def to_epoch_seconds(day: Column | str, time: Column | str) -> Column:
    """Convert `day` and an HHMMSS `time` to epoch seconds; null for an unknown or invalid time."""
    hours, minutes, seconds = (
        slice_text(time, i, i + 2).try_cast("int") for i in (0, 2, 4)
    )
    midnight = unix_date(day).cast("bigint") * _SECONDS_PER_DAY
    return when(
        matches_regex(time, _VALID_TIME_PATTERN),
        midnight + hours * 3600 + minutes * 60 + seconds,
    )


def to_epoch_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp_ntz to epoch microseconds."""
    seconds = (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp_ntz."""
    return timestamp_add("SECOND", seconds, timestamp_ntz_literal(_EPOCH))
