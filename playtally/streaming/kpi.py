"""Incrementally update the daily KPI table from streaming clickstream data."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.kpi.classify import catalog_fits_broadcast
from playtally.plans.kpi.daily import KPI_KEYS, DailyKpi, summed_measures
from playtally.plans.kpi.loading import kpi_table
from playtally.streaming.job import StreamJob


class KpiStream(StreamJob):
    """Merges each micro-batch's sums into the daily totals. The batch id prevents double counting on replay."""

    feed = "video_detail"

    def __init__(self, spark: SparkSession, folder: str, kpi: DailyKpi):
        super().__init__(spark, folder)
        self.kpi = kpi
        self.table = kpi_table(spark, f"{folder}/kpi")
        self._cut_catalog_fit = True

    def select(self, stream: DataFrame) -> DataFrame:
        return self.kpi.counted(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(new_df)
                .groupBy(*KPI_KEYS)
                .agg(*summed_measures())
            )

        # Pruning the catalog scans the batch a second time, which only pays off if the result can be broadcast.
        # If the last pruned catalog was too large, retry only every `merge_every` batches.
        should_prune = self._cut_catalog_fit or batch_id % self.merge_every == 0
        with (
            self.kpi.narrowed_to(batch) if should_prune else nullcontext(self.kpi)
        ) as kpi:
            self._cut_catalog_fit = catalog_fits_broadcast(kpi.content)
            self.table.merge(
                kpi.summary(batch), merge_totals, batch_id, are_combined=True
            )

    def read(self) -> DataFrame:
        return self.table.read()
