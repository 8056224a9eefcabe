"""Date parsing and formatting, independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches yyyy-MM-dd in ASCII digits, excluding year 0000.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column, strict: bool = False) -> Column:
    """Parse a valid calendar date in exact yyyy-MM-dd format, without trimming or correction.

    Malformed input returns null, or fails the job if ``strict``. Null input always returns null.
    """
    parsed_date = F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    if not strict:
        return parsed_date
    parse_error = F.raise_error(F.format_string("malformed date: '%s'", text))
    return F.when(text.isNotNull() & parsed_date.isNull(), parse_error).otherwise(
        parsed_date
    )


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp without time zone, e.g. '05 Mar 2022 14:07:09'.

    Avoids ``date_format``, which converts via the session time zone and shifts times in a DST gap.
    """
    parts = (F.day, F.monthname, F.year, F.hour, F.minute, F.second)
    return F.format_string(
        "%02d %s %04d %02d:%02d:%02d", *(part(timestamp) for part in parts)
    )
