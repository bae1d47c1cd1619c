"""Company working interest (WI) and net revenue interest (NRI), used as planning inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from pumpjack.functions.aggregates import max_where
from pumpjack.functions.identifiers import extract_eid_suffix
from pumpjack.functions.nulls import is_true, or_zero, all_not_null
from pumpjack.functions.rules import decode
from pumpjack.marts.ledger.details import cost_centres
from pumpjack.marts.ownership.decks import PRIMARY_SET, interests, revision_headers
from pumpjack.marts.wells.candidates import well_spine
from pumpjack.operators.checks import WARN, in_range
from pumpjack.operators.joins import keep_matching, lookup
from pumpjack.operators.ranking import get_rows_at_latest_date
from pumpjack.plans.model import model

OPEN_REVISION = 1
MEASURES = {"expense": "WI", "revenue": "NRI"}
ALL_PRODUCTS = "All Products"
PRODUCTS = {"oil": "OIL", "gas": "GAS", "plant": "PLANT PROD"}
PERCENT_TYPE = "decimal(12,8)"

# Lease NRI in percent: the default when the working interest is null, and the cap on plausible values.
DEFAULT_LEASE_NRI = 75.0
MAX_LEASE_NRI = 85.0


@model(
    interests, revision_headers, cost_centres, well_spine, key=["set_id", "company_id"]
)
def company_interest(
    held: DataFrame, revisions: DataFrame, wells: DataFrame, spine: DataFrame
) -> DataFrame:
    """Return each company's interest under the latest open revisions of a well's primary deck sets."""
    is_open = (col("revision_state") == OPEN_REVISION) & col("close_date").isNull()
    is_imported_revenue = (col("deck_type") == "revenue") & is_true("is_imported")
    eligible_revisions = revisions.where(
        is_open
        & (col("set_code") == PRIMARY_SET)
        & col("deck_type").isin(*MEASURES)
        & ~is_imported_revenue
    )
    interests_by_date = (
        lookup(
            held.where(all_not_null("company_id")),
            eligible_revisions,
            "revision_id",
            required=True,
        )
        .groupBy(
            "set_id", "deck_type", "well_id", "product", "company_id", "effective_date"
        )
        .agg(
            (F.sum("decimal_interest") * 100)
            .try_cast(PERCENT_TYPE)
            .alias("interest_pct")
        )
    )
    latest_interests = get_rows_at_latest_date(
        interests_by_date, ["set_id"], "effective_date"
    )
    with_eid = lookup(
        latest_interests,
        wells,
        {"well_id": "id"},
        {"eid": extract_eid_suffix("code")},
        required=True,
    )
    return keep_matching(with_eid, spine.where("in_planning"), "eid").select(
        "set_id",
        "company_id",
        "eid",
        decode("deck_type", MEASURES).alias("measure"),
        coalesce("product", lit(ALL_PRODUCTS)).alias("product"),
        "effective_date",
        "interest_pct",
    )


def _lease_nri(nri_column: str) -> Column:
    nri_pct = try_divide(100 * col(nri_column).cast("double"), col("wi").cast("double"))
    return (
        when(col("wi").isNull(), DEFAULT_LEASE_NRI)
        .when(nri_pct > MAX_LEASE_NRI, MAX_LEASE_NRI)
        .otherwise(nri_pct)
    )


@model(
    company_interest,
    key=["eid", "company_id"],
    checks=[in_range("working_interest", 0, 100, WARN)],
)
def lease_nri(held: DataFrame) -> DataFrame:
    """Compute NRI as a percentage of WI for each product. A deck set with no product applies to all products."""
    measure = col("measure")
    nri_aggregates = [
        max_where(
            (measure == "NRI") & col("product").isin(product, ALL_PRODUCTS),
            "interest_pct",
        ).alias(name)
        for name, product in PRODUCTS.items()
    ]
    well_interests = held.groupBy("eid", "company_id").agg(
        max_where(measure == "WI", "interest_pct").alias("wi"), *nri_aggregates
    )
    return well_interests.select(
        "eid",
        "company_id",
        or_zero("wi").cast(PERCENT_TYPE).alias("working_interest"),
        *(_lease_nri(name).alias(f"{name}_lease_nri") for name in PRODUCTS),
        is_true((col("oil") == col("gas")) & (col("gas") == col("plant"))).alias(
            "nri_match"
        ),
    )
