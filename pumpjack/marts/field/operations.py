"""The asset dimension and the fact tables that reference it.

Object ids are only unique within a type, so assets are joined on the composite key (type, id). Volumes are
already in oilfield units, and barrels of oil equivalent (BOE) include NGL in this mart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from pumpjack.functions.dates import (
    combine_date_time,
    count_hour_boundaries,
    parse_typed_date,
)
from pumpjack.functions.nulls import or_zero, all_not_null, total
from pumpjack.functions.ratios import safe_divide
from pumpjack.functions.rules import decode
from pumpjack.functions.units import boe
from pumpjack.operators.checks import not_null
from pumpjack.operators.joins import lookup
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.plans.model import Incremental, Model, model
from pumpjack.sources.tables import FIELD_RECORDS
from pumpjack.storage.layout import Layout

COMPLETION, METER, TANK, EQUIPMENT, GATHERING_SYSTEM, ROUTE = range(1, 7)
OBJECT_LABELS = {
    COMPLETION: "COMPLETION",
    METER: "METER",
    TANK: "TANK",
    EQUIPMENT: "EQUIPMENT",
    GATHERING_SYSTEM: "GATHERING_SYSTEM",
    ROUTE: "ROUTE",
}
ASSET_KEY = ("object_type", "object_id")


@model(FIELD_RECORDS.staged("asset"), key=ASSET_KEY, shared=True)
def field_assets(records: DataFrame) -> DataFrame:
    """Deduplicate assets and enrich each with its completion and that completion's route."""
    object_type = col("object_type")
    assets = get_first_per_key(
        records.where(all_not_null(*ASSET_KEY)), ASSET_KEY, "record_id"
    )
    completions = lookup(
        assets.where(object_type == COMPLETION),
        assets.where(object_type == ROUTE),
        {"route_id": "object_id"},
        {"route_name": "name"},
    )
    type_label = decode(
        object_type, OBJECT_LABELS, concat(lit("UNKNOWN_"), object_type)
    )
    keyed_assets = assets.select(
        *ASSET_KEY,
        concat(type_label, lit("_"), "object_id").alias("object_key"),
        col("name").alias("asset_name"),
        when(object_type == COMPLETION, col("object_id"))
        .otherwise(col("completion_id"))
        .alias("completion_id"),
    )
    completion_columns = {"completion_name": "name", "route_name": "route_name"}
    return lookup(
        keyed_assets, completions, {"completion_id": "object_id"}, completion_columns
    )


def field_fact(
    *kinds: str, dated_by: str = "record_date"
) -> Callable[[Callable[..., DataFrame]], Model]:
    """Return a decorator that declares an incremental fact model over the given record kinds and `field_assets`."""
    records = FIELD_RECORDS.staged(*kinds)
    return model(
        records,
        field_assets,
        key=["record_id"],
        checks=[not_null("record_id")],
        layout=Layout(period_of=dated_by, cluster_by=[dated_by]),
        incremental=Incremental(records, lookups={field_assets: [ASSET_KEY]}),
    )


@field_fact("production", "disposition")
def field_production(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Return daily and monthly production and dispositions with uptime. Monthly rows include per-producing-day rates."""
    producing_days = when(col("grain") == "month", col("time_on"))
    return lookup(records, assets, ASSET_KEY, ["completion_name", "route_name"]).select(
        "record_id",
        "kind",
        "grain",
        "record_date",
        "code",
        "completion_name",
        "route_name",
        boe(total("oil_bbl", "ngl_bbl"), "gas_mcf").alias("boe"),
        F.round(
            safe_divide(100 * or_zero("time_on"), total("time_on", "time_idle")), 2
        ).alias("uptime_pct"),
        safe_divide("oil_bbl", producing_days).alias("oil_per_day_on"),
        safe_divide("gas_mcf", producing_days).alias("gas_per_day_on"),
    )


@field_fact("downtime", dated_by="started_at")
def field_downtime(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Return downtime events. Hours use the manually entered start and end if both parse, otherwise `time_idle`."""
    parsed_records = records.withColumns(
        {
            "started_at": combine_date_time(
                parse_typed_date("start_date"), "start_time"
            ),
            "ended_at": combine_date_time(parse_typed_date("end_date"), "end_time"),
        }
    )
    return lookup(parsed_records, assets, ASSET_KEY, ["completion_name"]).select(
        "record_id",
        "code",
        "completion_name",
        "started_at",
        "ended_at",
        coalesce(count_hour_boundaries("started_at", "ended_at"), "time_idle").alias(
            "hours"
        ),
        or_zero("oil_bbl").alias("lost_boe"),
    )


@field_fact("ticket")
def run_tickets(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Return run tickets for loads hauled from tanks or through meters."""
    asset_columns = ["asset_name", "completion_id", "completion_name"]
    tickets = records.where(col("object_type").isin(METER, TANK)).drop("completion_id")
    return lookup(tickets, assets, ASSET_KEY, asset_columns).select(
        "record_id",
        decode("object_type", OBJECT_LABELS).alias("equipment_type"),
        *asset_columns,
        "record_date",
        "oil_bbl",
        "water_bbl",
    )


@field_fact("reading")
def field_asset_readings(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Return tank, meter and equipment readings. Tank volumes are inventory levels, so tank rows include the change."""
    asset_columns = ["object_key", "asset_name", "completion_name"]
    is_tank = col("object_type") == TANK
    volume_changes = [
        when(is_tank, col(f"{fluid}_bbl") - col(f"begin_{fluid}_bbl")).alias(
            f"{fluid}_change_bbl"
        )
        for fluid in ("oil", "water")
    ]
    return lookup(records, assets, ASSET_KEY, asset_columns).select(
        "record_id",
        "object_type",
        "grain",
        "record_date",
        *asset_columns,
        "gas_mcf",
        "time_on",
        *volume_changes,
    )
