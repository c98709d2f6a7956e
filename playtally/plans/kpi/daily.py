"""The daily KPI table: streams and minutes by day and sixteen rule-derived keys. All measures are additive."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from copy import copy
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from playtally.defaults import HISTORY_START
from playtally.functions.columns import is_true
from playtally.functions.dates import iso_date
from playtally.functions.measures import available_minutes, total_minutes, total_streams
from playtally.operators.catalog import DETAIL_GUID
from playtally.operators.filters import Exclusions, filter_days
from playtally.operators.joins import broadcastable_fraction, small_tasks
from playtally.plans.kpi.classify import (
    NUMERIC_RULES,
    ACTIVE_SHEET,
    STAGES,
    apply_stages,
    catalog_fits_broadcast,
    enrich,
    load_kpi_rules,
)
from playtally.session import use_small_splits
from playtally.sources.feeds import Feeds
from playtally.sources.scratch import discard, materialize

# The table's columns, in the order downstream consumers expect.
RULE_KEYS = (
    "region",
    "gojivcaca",
    "t_device",
    "t_platform",
    "mvpd_provider",
    "caca_partner",
    "t_series",
    "ep_type",
    "vid_form",
    "t_behind_paywall",
    "sub_or_not",
    "discard_or_not",
    "t_daypart",
    "gt10str",
    "sea_no",
    "ent_or_not",
)
KPI_KEYS = ("day_dt", *RULE_KEYS)
KPI_MEASURES = ("strms", "duration_min_qty", "cont_ad_min_qty", "avail_length")


@dataclass(frozen=True)
class KpiSettings:
    """Traffic filters and the worksheet used for classification."""

    start: date = HISTORY_START
    sheet: str = ACTIVE_SHEET
    exclusions: Exclusions = field(default_factory=Exclusions)


class DailyKpi:
    """Aggregates clickstream rows into KPI rows.

    Rules are loaded and validated once, on construction, so an invalid sheet fails the job before any write.
    """

    def __init__(
        self,
        content: DataFrame,
        rule_catalog: DataFrame,
        settings: KpiSettings | None = None,
    ):
        self.content = content
        self.settings = settings or KpiSettings()
        self.sheet = load_kpi_rules(rule_catalog, self.settings.sheet)
        self._popular: DataFrame | None = None

    @classmethod
    def of(cls, feeds: Feeds, settings: KpiSettings | None = None) -> "DailyKpi":
        return cls(feeds.content, feeds.rules, settings)

    @contextmanager
    def narrowed_to(self, detail: DataFrame) -> Iterator["DailyKpi"]:
        """Yield a copy of this job for a small batch, such as one day, with the catalog pruned to the batch's videos.

        Pruning often makes an oversized catalog small enough to broadcast, which avoids shuffling the playback rows.
        """
        job = copy(self)
        if not catalog_fits_broadcast(self.content):
            watched_guids = (
                self.counted(detail)
                .select(col(DETAIL_GUID).alias("src_video_guid"))
                .distinct()
            )
            job.content = materialize(
                self.content.join(watched_guids, "src_video_guid", "left_semi")
            )
        yield job
        if job.content is not self.content:
            discard(job.content)

    @contextmanager
    def split_by_popularity(self, detail: DataFrame) -> Iterator["DailyKpi"]:
        """Yield a copy of this job tuned for a large batch. Run it inside the `with` block.

        If the full catalog is too large to broadcast, the most watched videos are broadcast and only the remaining
        playback rows are shuffled. Finding these hot keys costs a scan of the GUIDs and affects only performance.
        """
        job = copy(self)
        with small_tasks(detail), ExitStack() as stack:
            if not catalog_fits_broadcast(self.content) and (
                fraction := broadcastable_fraction(self.content)
            ):
                # Leave 50% headroom, since the materialized copy may compress worse than the catalog.
                job._popular = self._most_watched(detail, fraction / 2)
                # Hot-key rows are aggregated in the scan stage, so keep scan tasks no larger than join tasks would be.
                stack.enter_context(use_small_splits(detail.sparkSession, "4m"))
            yield job
        if job._popular is not self._popular:
            discard(job._popular)

    def _most_watched(self, detail: DataFrame, fraction: float) -> DataFrame:
        """Materialize all catalog rows for the top `fraction` of videos by view count."""
        views = materialize(
            self.counted(detail)
            .groupBy(col(DETAIL_GUID).alias("src_video_guid"))
            .count()
        )
        threshold = (
            views.agg(percentile_approx("count", 1.0 - fraction)).first()[0] or 0
        )
        popular = materialize(
            self.content.join(
                views.filter(col("count") > threshold), "src_video_guid", "left_semi"
            )
        )
        discard(views)
        return popular

    def counted(self, detail: DataFrame) -> DataFrame:
        """Filter to rows on or after the start date and apply the exclusions."""
        return self.settings.exclusions.apply(filter_days(detail, self.settings.start))

    def enriched(self, detail: DataFrame) -> DataFrame:
        return enrich(self.counted(detail), self.content)

    def classified(self, detail: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return the in-scope rows with all twenty rule outputs. Rules label rows and never filter them."""
        if self._popular is None or not catalog_fits_broadcast(self._popular):
            return apply_stages(self.enriched(detail), self.sheet, carry=carry)
        playback = self.counted(detail)
        hot_keys = self._popular.select(col("src_video_guid").alias(DETAIL_GUID))
        popular = enrich(playback, self._popular).filter(
            is_true(col(DETAIL_GUID) == col("src_video_guid"))
        )
        long_tail = enrich(
            playback.join(hot_keys, DETAIL_GUID, "left_anti"), self.content
        )
        return apply_stages(popular, self.sheet, carry=carry).union(
            apply_stages(long_tail, self.sheet, carry=carry)
        )

    def drill_down(self, detail: DataFrame) -> DataFrame:
        """Return the row-level detail behind the KPIs, with visitor and video identifiers."""
        identifiers = ("visitor_id", "reg_cookie", DETAIL_GUID)
        classified = self.classified(detail, identifiers)
        return classified.select(
            "day_dt", *identifiers, "video_air_dt_et", *NUMERIC_RULES, *RULE_KEYS
        )

    def summary(self, detail: DataFrame, keys: Sequence[str] = RULE_KEYS) -> DataFrame:
        """Aggregate to KPI rows in one scan and, if the catalog can be broadcast, one shuffle of partial sums.

        With fewer `keys`, rules that the output does not depend on are not evaluated.
        """
        # Group by the raw date so that only the aggregated rows need string formatting.
        classified = self.classified(
            detail.withColumn("_day", col("day_dt")), carry=["_day"]
        )
        totals = classified.groupBy("_day", *keys).agg(*kpi_measures())
        return totals.select(iso_date("_day").alias("day_dt"), *keys, *KPI_MEASURES)


def kpi_measures() -> list[Column]:
    """Return aggregate expressions that compute the four measures from classified rows."""
    return [
        total_streams("media_start_cnt").alias("strms"),
        total_minutes("new_sec_calc").alias("duration_min_qty"),
        total_minutes("cont_ad_sec").alias("cont_ad_min_qty"),
        available_minutes("media_start_cnt", "length_in_seconds").alias("avail_length"),
    ]


def summed_measures() -> list[Column]:
    """Return aggregate expressions that roll up the four measures from KPI rows."""
    return [F.sum(measure).alias(measure) for measure in KPI_MEASURES]
