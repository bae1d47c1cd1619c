"""Forward price curve."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pumpjack.functions.dates import in_reporting_window
from pumpjack.functions.rules import decode
from pumpjack.operators.checks import WARN, not_null
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.plans.model import model
from pumpjack.sources.tables import OUTSIDE_RECORDS

CURVE_POINT_KEYS = ["index_code", "product_type", "delivery_date"]

# Each component's share of a barrel of the company's NGL.
NGL_WEIGHTS = {
    "Ethane": 0.314,
    "Propane": 0.324,
    "IsoButane": 0.044,
    "Normal Butane": 0.142,
    "Natural Gasoline": 0.175,
}


@model(
    OUTSIDE_RECORDS.staged("price_quote"),
    key=CURVE_POINT_KEYS,
    checks=[not_null("price", WARN)],
)
def price_curve(quotes: DataFrame, *, as_of: date) -> DataFrame:
    """Return the latest quote for each index, product and delivery date in the reporting window."""
    quotes_in_window = quotes.where(in_reporting_window("delivery_date", as_of))
    return get_first_per_key(
        quotes_in_window, CURVE_POINT_KEYS, "quoted_at desc, record_id desc"
    ).select(
        *CURVE_POINT_KEYS,
        "quoted_at",
        "price",
        (col("price") * decode("product_type", NGL_WEIGHTS)).alias(
            "ngl_component_price"
        ),
    )
