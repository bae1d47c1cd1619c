"""Streaming monthly production totals that account for corrected and deleted allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pumpjack.functions.dates import month_of
from pumpjack.functions.nulls import or_zero
from pumpjack.functions.units import to_unit
from pumpjack.operators.changes import SYNCED_AT
from pumpjack.sources.tables import ALLOCATIONS
from pumpjack.storage.layout import Layout
from pumpjack.storage.replica import IS_DELETED
from pumpjack.storage.table import StoredTable
from pumpjack.streaming.batches import (
    StreamingJob,
    upsert_records,
    track_latest_versions,
    refresh_rollup,
)

UNIT_MONTH_KEY = ["unit_id", "production_month"]
MONTHLY_LAYOUT = Layout(period_of="production_month", cluster_by=["unit_id"])


class MonthlyProductionJob(StreamingJob):
    """Maintains monthly oil and gas totals for each unit.

    Streaming state tracks every month a record has belonged to. Affected months are recomputed from the latest
    record versions, because applying corrections as deltas would accumulate rounding errors.
    """

    feed = ALLOCATIONS

    def project(self, changes: DataFrame) -> DataFrame:
        versions = changes.select(
            "idrec",
            col("idrecunit").alias("unit_id"),
            month_of("dttm").alias("production_month"),
            to_unit(or_zero("volprodallocoil"), "bbl").alias("oil_bbl"),
            to_unit(or_zero("volprodallocgas"), "mcf").alias("gas_mcf"),
            self.feed.is_delete().alias(IS_DELETED),
            SYNCED_AT,
        )
        return track_latest_versions(versions, "idrec", UNIT_MONTH_KEY)

    def apply(self, batch: DataFrame) -> None:
        records_table = self.table(
            "records", [*UNIT_MONTH_KEY, "idrec"], MONTHLY_LAYOUT
        )
        upsert_records(records_table, batch)
        refresh_rollup(self._totals(), records_table, _monthly_totals)

    def read(self) -> DataFrame:
        return self._totals().read()

    def _totals(self) -> StoredTable:
        return self.table("totals", UNIT_MONTH_KEY, MONTHLY_LAYOUT)


def _monthly_totals(records: DataFrame) -> DataFrame:
    volume_sums = [
        F.sum(volume_col).alias(volume_col) for volume_col in ("oil_bbl", "gas_mcf")
    ]
    return records.groupBy(*UNIT_MONTH_KEY).agg(
        count("*").alias("record_count"), *volume_sums
    )
