"""Parsers for date strings in the event catalog and in rainfall file headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scarpline.functions.binding import bind_once

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR}-\d\d-\d\d"
_MINUTES_SECONDS = r":[0-5]\d:[0-5]\d"
_ISO_PATTERN = rf"^{_ISO_DATE_PATTERN}( ([01]\d|2[0-3]){_MINUTES_SECONDS})?\z"
_MONTH_FIRST_PATTERN = rf"^\d\d/\d\d/{_YEAR} (0[1-9]|1[0-2]){_MINUTES_SECONDS} [AP]M\z"

# Three numbers with the same separator and an optional time. The second branch is a catch-all.
_ANY_ORDER_PATTERN = (
    r"(?s)^(?:(\d\d?|\d{4})([-/.])(\d\d?)\2(\d\d?|\d{4})"
    r"(?:[ T](\d\d):([0-5]\d)(?::([0-5]\d))?(?: ([AP])M)?)?|.*)\z"
)


def parse_event_time(column: str, strict: bool = False) -> Column:
    """Read ``07/31/2020 01:05:00 PM``, ``2020-07-31`` or ``2020-07-31 13:05:00``.

    Surrounding spaces are ignored. Any other text gives null, or fails the job if ``strict``.
    The result has no time zone and does not depend on that of the session, so an hour that a
    clock change skips is as readable as any other.
    """
    text = F.trim(column)
    month = F.substring(text, 1, 2)
    day = F.substring(text, 4, 2)
    year = F.substring(text, 7, 4)
    hour = F.substring(text, 12, 2).cast("int") % 12 + F.when(
        text.endswith("PM"), 12
    ).otherwise(0)
    reordered = F.concat(
        F.concat_ws("-", year, month, day),
        F.lit(" "),
        hour.cast("string"),
        text.substr(14, 6),
    )
    iso = F.when(text.rlike(_MONTH_FIRST_PATTERN), reordered).when(
        text.rlike(_ISO_PATTERN), text
    )
    timestamp = iso.try_cast("timestamp_ntz")
    if not strict:
        return timestamp
    parse_error = F.raise_error(F.concat(F.lit("Unreadable date: "), text))
    return F.when(text.isNotNull(), F.coalesce(timestamp, parse_error))


def parse_date_candidates(column: str) -> Column:
    """Parse a date string in each supported field order.

    Returns a struct of the ``separator`` and the candidate timestamps ``year_first``,
    ``month_first`` and ``day_first``. A candidate that is not a valid timestamp is null.

    The year has four digits and comes first or last; day and month have one or two digits. An
    optional ``HH:MM`` or ``HH:MM:SS`` follows a space or ``T``, and may end in ``AM`` or ``PM``.
    Surrounding spaces are trimmed.
    """

    # A failing try_ function throws internally, which is slow, so rule out common failures first.
    def to_int(digits: Column) -> Column:
        return F.concat(F.lit("0"), digits).cast("int")

    def build_candidates(fields: Column) -> Column:
        first, separator, middle, last, *time_parts, am_pm = (
            fields[i] for i in range(8)
        )
        hour, minute, second = map(to_int, time_parts)
        pm_offset = F.when(am_pm == "P", 12).otherwise(0)
        hour = F.when(am_pm == "", hour).when(
            hour.between(1, 12), hour % 12 + pm_offset
        )

        def build_timestamp(year: Column, month: Column, day: Column) -> Column:
            has_valid_lengths = (F.length(year) == 4) & (
                F.length(F.concat(month, day)) <= 4
            )
            is_plausible = (
                has_valid_lengths & (to_int(year) > 0) & (to_int(month) <= 12)
            )
            components = *map(to_int, (year, month, day)), hour, minute, second
            return F.when(is_plausible, F.try_make_timestamp_ntz(*components))

        return F.struct(
            separator.alias("separator"),
            build_timestamp(first, middle, last).alias("year_first"),
            build_timestamp(last, first, middle).alias("month_first"),
            build_timestamp(last, middle, first).alias("day_first"),
        )

    fields = F.regexp_replace(
        F.trim(column), _ANY_ORDER_PATTERN, "$1,$2,$3,$4,$5,$6,$7,$8"
    )
    return bind_once(F.split(fields, ","), build_candidates)


def parse_epoch(column: str) -> Column:
    """The date in units such as ``days since 1900-12-31 00:00``; null if there is none."""
    date_str = F.substring(F.trim(F.replace(column, F.lit("days since "))), 1, 10)
    return F.when(date_str.rlike(_ISO_DATE_PATTERN), date_str).try_cast("date")
