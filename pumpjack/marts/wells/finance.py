"""Well dimension for the finance marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pumpjack.functions.nulls import all_not_null
from pumpjack.functions.rules import decode
from pumpjack.marts.wells.golden import golden_wells
from pumpjack.marts.wells.headers import USER_FIELDS, well_user_fields
from pumpjack.marts.wells.stewardship import well_classes
from pumpjack.operators.joins import lookup
from pumpjack.plans.model import model

# Report display labels for the standard statuses.
ACTIVITY_LABELS = {
    "PRODUCING": "Producing",
    "SHUT_IN": "Shut In",
    "PLUGGED_ABANDONED": "Plugged & Abandoned",
    "TEMP_ABANDONED": "Temporarily Abandoned",
    "PLANNED": "Planned",
    "INJECTING": "Injector",
    "SOLD": "Sold",
}


@model(golden_wells, well_classes, well_user_fields, key=["well_id"])
def finance_wells(
    wells: DataFrame, classes: DataFrame, user_fields: DataFrame
) -> DataFrame:
    """Return golden wells that have an accounting record, keyed by accounting ID for joins to ledger facts."""
    accounting_wells = wells.where(all_not_null("accounting_id")).join(classes, "eid")
    return lookup(accounting_wells, user_fields, {"accounting_id": "record_id"}).select(
        col("accounting_id").alias("well_id"),
        "eid",
        "well_code",
        "well_name",
        "api_10",
        "basin",
        "state",
        "county",
        "well_type",
        decode("is_operated", {True: "OPERATED", False: "NON-OPERATED"}).alias(
            "operated_status"
        ),
        decode("status", ACTIVITY_LABELS, "Other").alias("activity_status"),
        *USER_FIELDS,
        "spud_date",
        "first_production_date",
    )
