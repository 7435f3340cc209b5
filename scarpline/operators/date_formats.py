"""Date format inference and parsing for columns with no declared format.

``31/07/2020`` can only be day-first, but ``03/07/2020`` is valid in either order. Ambiguous dates
are resolved by a majority vote of the unambiguous dates with the same separator. Inference scans
every row, in a single aggregation with at most a dozen groups.
"""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scarpline.functions.binding import bind_once
from scarpline.functions.dates import parse_date_candidates

YEAR_FIRST = "YMD"
MONTH_FIRST = "MDY"
DAY_FIRST = "DMY"
EITHER, UNREADABLE = "either", "unreadable"


class DateFormats(NamedTuple):
    """Row counts keyed by date format, such as ``D.M.Y``.

    ``rows`` counts all rows assigned to a format; ``votes`` counts only the unambiguous day-first
    and month-first rows.
    """

    rows: Counter
    votes: Counter

    def order_of(self, separator: str) -> str:
        """Return the field order to use for ambiguous dates. Ties resolve to month-first."""
        dmy_votes, mdy_votes = (
            self.votes[separator.join(order)] for order in (DAY_FIRST, MONTH_FIRST)
        )
        return DAY_FIRST if dmy_votes > mdy_votes else MONTH_FIRST

    @property
    def shares(self) -> dict[str, float]:
        """The fraction of rows in each format."""
        return {
            fmt: count / self.rows.total() for fmt, count in sorted(self.rows.items())
        }

    def read(self, column: str) -> Column:
        """Parse ``column`` into a struct of ``event_time`` (null if invalid) and ``date_format``."""
        separators = {fmt[1] for fmt in self.votes}
        dmy_separators = sorted(
            sep for sep in separators if self.order_of(sep) == DAY_FIRST
        )

        def resolve_date(candidates: Column) -> Column:
            separator = candidates["separator"]
            detected_order = _detect_field_order(candidates)
            majority_order = F.when(
                separator.isin(dmy_separators), DAY_FIRST
            ).otherwise(MONTH_FIRST)
            order = F.when(detected_order == EITHER, majority_order).otherwise(
                detected_order
            )
            default_time = F.coalesce(
                candidates["year_first"], candidates["month_first"]
            )
            event_time = F.when(order == DAY_FIRST, candidates["day_first"]).otherwise(
                default_time
            )
            pattern = F.call_function("array_join", F.split(order, ""), separator)
            date_format = F.coalesce(pattern, F.lit(UNREADABLE))
            return F.struct(
                event_time.alias("event_time"), date_format.alias("date_format")
            )

        return bind_once(parse_date_candidates(column), resolve_date)


def _detect_field_order(candidates: Column) -> Column:
    """Return the field order that gives a valid date, ``either`` if ambiguous, or null if none."""
    month_first = candidates["month_first"]
    day_first = candidates["day_first"]
    return (
        F.when(candidates["year_first"].isNotNull(), YEAR_FIRST)
        .when(month_first.isNotNull() & day_first.isNotNull(), EITHER)
        .when(month_first.isNotNull(), MONTH_FIRST)
        .when(day_first.isNotNull(), DAY_FIRST)
    )


def infer_formats(df: DataFrame, column: str) -> DateFormats:
    """Infer a column's date formats by majority vote. Duplicate rows are each counted."""
    candidates = F.col("readings")
    order_counts = (
        df.select(parse_date_candidates(column).alias("readings"))
        .groupBy(candidates["separator"], _detect_field_order(candidates))
        .count()
        .collect()
    )
    formats = DateFormats(Counter(), Counter())
    for separator, order, count in order_counts:
        if order in (MONTH_FIRST, DAY_FIRST):
            formats.votes[separator.join(order)] += count
    for separator, order, count in order_counts:
        order = formats.order_of(separator) if order == EITHER else order
        formats.rows[separator.join(order) if order else UNREADABLE] += count
    return formats
