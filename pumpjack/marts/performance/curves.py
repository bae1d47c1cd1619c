"""Production decline analysis: a type curve across all units and an Arps fit per unit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    first,
    floor,
    lag,
    percentile_approx,
    sort_array,
    struct,
    unix_date,
)

from pumpjack.functions.nulls import or_zero
from pumpjack.marts.performance import arps
from pumpjack.marts.production.volumes import completion_days
from pumpjack.plans.model import model

DAYS_PER_MONTH = 30
QUANTILES = {"boe_q10": 0.1, "boe_q50": 0.5, "boe_q90": 0.9}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

MIN_FIT_DAYS = 30
FIT_FIELDS = ["initial_rate", "decline", "b_factor", "log_rmse"]

# Pickle the arps module by value so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(arps)


@model(completion_days, key=["month_on_production"])
def approx_type_curve(days: DataFrame) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentile daily rate by 30-day month since each unit first produced.

    The quantiles use mergeable sketches, which avoids collecting all of a month's values on one executor.
    """
    unit_window = Window.partitionBy("unit_id").orderBy("production_date")
    days_on_production = datediff(
        "production_date", first("production_date").over(unit_window)
    )
    month = col("month_on_production")
    type_curve = (
        days.where(col("gross_boe") > 0)
        .withColumn(
            "month_on_production",
            floor(days_on_production / DAYS_PER_MONTH).cast("int"),
        )
        .withColumn("opens_month", ~month.eqNullSafe(lag(month).over(unit_window)))
        .groupBy(month)
        .agg(
            count("*").alias("unit_days"),
            count_if("opens_month").alias("units"),
            percentile_approx(
                "gross_boe", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return type_curve.withColumns(quantile_columns).drop("quantiles")


def _fit_arps_column(days: str, rates: str) -> Column:
    """Fit an Arps curve to each row's parallel arrays of day numbers and rates, returning a struct of `FIT_FIELDS`."""

    @arrow_udf(", ".join(f"{name} double" for name in FIT_FIELDS))
    def fit_batch(days: pa.Array, rates: pa.Array) -> pa.Array:
        fits = np.empty((len(FIT_FIELDS), len(days)))
        for index, (unit_days, unit_rates) in enumerate(zip(days, rates)):
            day_numbers = unit_days.values.to_numpy().astype(float)
            fits[:, index] = arps.fit_arps(
                day_numbers - day_numbers[0], unit_rates.values.to_numpy()
            )
        return pa.StructArray.from_arrays(list(fits), names=FIT_FIELDS)

    return fit_batch(days, rates)


@model(completion_days, key=["unit_id"])
def decline_curve_fit(days: DataFrame) -> DataFrame:
    """Fit an Arps curve to each unit's oil rates, using only days with oil production and no downtime.

    Each unit's collected series has at most one value per day.
    """
    full_production_days = days.where(
        (col("oil_bbl") > 0) & (or_zero("downtime_hours") == 0)
    )
    data_point = struct(unix_date("production_date").alias("day"), "oil_bbl")
    unit_series = full_production_days.groupBy("unit_id").agg(
        count("*").alias("fit_days"),
        F.min("production_date").alias("start_date"),
        sort_array(collect_list(data_point)).alias("series"),
    )
    fitted = unit_series.where(col("fit_days") >= MIN_FIT_DAYS).withColumn(
        "fit", _fit_arps_column("series.day", "series.oil_bbl")
    )
    return fitted.select("unit_id", "fit_days", "start_date", "fit.*")
