"""Point-in-time (as-of) lookups against an archive of dated full snapshots."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from playtally.functions.columns import all_not_null
from playtally.functions.dates import try_parse_date
from playtally.operators.duplicates import latest_per_key
from playtally.operators.joins import lookup_join
from playtally.sources.frames import create_small_df


class Snapshots:
    """An archive of full snapshots, each valid from the date in its `effective_date` string column.

    The snapshot in effect on a day is the latest one dated on or before it, across the whole archive. A key
    missing from it did not exist then; there is no fallback to older snapshots. Rows without a valid date are
    ignored, and each snapshot is deduplicated by key, keeping the row with the highest `revision_col`.
    """

    def __init__(
        self,
        archive: DataFrame,
        keys: Sequence[str] = ("network_id",),
        revision_col: str = "archive_id",
    ):
        self._keys = list(keys)
        self._dated = archive.withColumn(
            "effective_date", try_parse_date("effective_date")
        ).filter(all_not_null("effective_date"))
        self.rows = latest_per_key(
            self._dated.filter(all_not_null(*keys)),
            ["effective_date", *keys],
            [revision_col],
        )

    @cached_property
    def dates(self) -> list[date]:
        """The snapshot dates in ascending order. There is at most one per calendar day."""
        return sorted(
            day for (day,) in self._dated.select("effective_date").distinct().collect()
        )

    def effective_date(self, as_of: date) -> date | None:
        """Return the date of the snapshot in effect on `as_of`, or None before the first snapshot."""
        return max((day for day in self.dates if day <= as_of), default=None)

    def periods(self) -> DataFrame:
        """Return each snapshot's `effective_date`, with the following snapshot's date as `next_date`."""
        pairs = zip_longest(self.dates, self.dates[1:])
        return create_small_df(
            self.rows.sparkSession, pairs, "effective_date date, next_date date"
        )

    def with_effective_date(self, df: DataFrame, date_col: str) -> DataFrame:
        """Add the `effective_date` of the snapshot in effect on each row's date, null if there is none.

        The lookup is a binary search expression over the snapshot dates, so it needs no join or broadcast.
        """

        def build_search_expr(dates: list[date | None]) -> Column:
            if len(dates) == 1:
                return lit(dates[0]).cast("date")
            mid = len(dates) // 2
            return when(
                col(date_col) >= dates[mid], build_search_expr(dates[mid:])
            ).otherwise(build_search_expr(dates[:mid]))

        return df.withColumn("effective_date", build_search_expr([None, *self.dates]))

    def join_as_of(
        self, df: DataFrame, date_col: str, attributes: Sequence[str]
    ) -> DataFrame:
        """Add `effective_date` and the key's attributes in that snapshot. No rows are dropped or duplicated."""
        join_keys = ["effective_date", *self._keys]
        joined_df = lookup_join(
            self.with_effective_date(df, date_col),
            self.rows.select(*join_keys, *attributes),
            join_keys,
            "left",
        )
        return joined_df.select(*df.columns, "effective_date", *attributes)
