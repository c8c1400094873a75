"""UTC date and time expressions, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
HOUR_MICROS = HOUR_SECONDS * 1_000_000

# Matches exactly yyyy-MM-dd HH:mm:ss and rejects year 0000.
_REPORT_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_report_time(col_name: str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as UTC. Return null for other formats and invalid timestamps."""
    timestamp = F.expr(f"try_cast(concat({col_name}, 'Z') AS timestamp_ltz)")
    return F.when(F.rlike(col_name, F.lit(_REPORT_TIME_PATTERN)), timestamp)


def is_report_time_on(col_name: str, dates: Sequence[str]) -> Column:
    """Check from the raw string whether `parse_report_time` would return a time on one of `dates`.

    Unlike a filter on the parsed date, this predicate is pushed down so Parquet can skip pages.
    """
    text = F.col(col_name)
    in_range = text.between(min(dates), f"{max(dates)} 23:59:59")
    return (
        in_range
        & F.substring_index(text, " ", 1).isin(*dates)
        & text.rlike(_REPORT_TIME_PATTERN)
    )


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({col_name}) / {DAY_SECONDS})))"
    )


def utc_hour_start(col_name: str) -> Column:
    """Truncate a timestamp column to the UTC hour."""
    seconds = f"unix_seconds({col_name})"
    return F.expr(f"timestamp_seconds({seconds} - pmod({seconds}, {HOUR_SECONDS}))")


def utc_hour_of_day(col_name: str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp column."""
    return F.expr(
        f"int(pmod(unix_seconds({col_name}), {DAY_SECONDS}) div {HOUR_SECONDS})"
    )


def utc_hour_sequence(col_name: str) -> Column:
    """Return an array of the 24 UTC hour start timestamps for a date column."""
    midnight = f"bigint(unix_date({col_name})) * {DAY_SECONDS}"
    hour_start = f"timestamp_seconds({midnight} + hour * {HOUR_SECONDS})"
    return F.expr(f"transform(sequence(0, 23), hour -> {hour_start})")


def week_start(col_name: str) -> Column:
    """Truncate a date column to the start of its week (Monday)."""
    return F.trunc(col_name, "week")


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds between two timestamp columns; negative if `end_col` is earlier."""
    return F.expr(f"unix_micros({end_col}) - unix_micros({start_col})")
