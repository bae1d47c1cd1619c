"""Query named metrics with arbitrary dimensions and filters.

Facts are never joined to each other, which avoids double counting. Each is pre-aggregated by job, well and its own
dimensions; the partial aggregates are then unioned, joined once to the job and well dimensions, and re-aggregated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide

from pumpjack.marts.drilling.jobs import job_profiles
from pumpjack.marts.drilling.metric_catalog import (
    FACTS,
    JOB_DIMENSIONS,
    RATIOS,
    WELL_DIMENSIONS,
    Fact,
)
from pumpjack.marts.wells.golden import merged_wells
from pumpjack.operators.joins import lookup
from pumpjack.operators.reshape import union_all
from pumpjack.plans.model import Model

FACT_BY_METRIC = {name: fact for fact in FACTS for name in fact.totals}


class Between(NamedTuple):
    """An inclusive range filter."""

    low: Any
    high: Any


@dataclass(frozen=True)
class MetricRequest:
    """A metric query: metric names, group-by dimensions, and value or range filters on any dimension.

    Breakdowns reconcile to the fact totals: rows with no matching job or well get nulls for those dimensions.
    With `known_jobs_only`, job-level fact rows with no matching job are dropped.
    """

    metrics: Sequence[str]
    by: Sequence[str] = ()
    where: Mapping[str, Between | Sequence[Any]] = field(default_factory=dict)
    known_jobs_only: bool = False

    def __post_init__(self) -> None:
        unknown = [
            name
            for name in self.metrics
            if name not in FACT_BY_METRIC and name not in RATIOS
        ]
        if unknown or not self.metrics:
            raise ValueError(
                f"unknown metrics {unknown}; choose from {sorted([*FACT_BY_METRIC, *RATIOS])}"
            )
        for fact, measures in self._totals_by_fact().items():
            available = {
                *fact.dimensions,
                *WELL_DIMENSIONS,
                *(JOB_DIMENSIONS if fact.has_job else ()),
            }
            if unsupported := self._dimensions() - available:
                raise ValueError(
                    f"{measures} cannot be cut by {sorted(unsupported)}, only by {sorted(available)}"
                )
            if self.known_jobs_only and not fact.has_job:
                raise ValueError(f"{measures} belong to no job")

    def as_model(self, name: str, purpose: str = "") -> Model:
        """Build a model that computes the requested metrics, reading only the tables it needs."""
        inputs = [fact.rows for fact in self._totals_by_fact()]
        inputs += [job_profiles] if self._needs_jobs() else []
        inputs += [merged_wells] if self._dimensions() & WELL_DIMENSIONS.keys() else []
        return Model(
            name,
            lambda *dfs: self._answer(dict(zip(inputs, dfs))),
            inputs,
            self.by,
            purpose,
        )

    def _dimensions(self) -> set[str]:
        return {*self.by, *self.where}

    def _needs_jobs(self) -> bool:
        return self.known_jobs_only or bool(self._dimensions() & JOB_DIMENSIONS.keys())

    def _totals_by_fact(self) -> dict[Fact, list[str]]:
        names = [
            measure
            for metric in self.metrics
            for measure in RATIOS.get(metric, [metric])
        ]
        if self._needs_jobs() and self._dimensions() <= {
            *JOB_DIMENSIONS,
            *WELL_DIMENSIONS,
        }:
            # Include the job count so that job groups with no rows in the requested facts still appear.
            names.append("jobs")
        measures_by_fact: dict[Fact, list[str]] = {}
        for name in dict.fromkeys(names):
            measures_by_fact.setdefault(FACT_BY_METRIC[name], []).append(name)
        return measures_by_fact

    def _cuts(self, dimensions: Mapping[str, str]) -> dict[str, Column]:
        """Return the requested subset of `dimensions`, prefixed with `_` to avoid collisions with fact columns."""
        return {
            f"_{name}": expr(sql)
            for name, sql in dimensions.items()
            if name in self._dimensions()
        }

    def _answer(self, input_dfs: Mapping[Model, DataFrame]) -> DataFrame:
        measures_by_fact = self._totals_by_fact()
        well_cols = self._cuts(WELL_DIMENSIONS)
        join_keys = ["job_id"] * self._needs_jobs() + ["well_id"] * bool(well_cols)
        df = union_all(
            fact.subtotals(
                input_dfs[fact.rows], names, join_keys, self._cuts(fact.dimensions)
            )
            for fact, names in measures_by_fact.items()
        )
        if self._needs_jobs():
            df = lookup(
                df,
                input_dfs[job_profiles],
                "job_id",
                self._cuts(JOB_DIMENSIONS),
                self.known_jobs_only,
            )
        if well_cols:
            df = lookup(
                df, input_dfs[merged_wells], {"well_id": "drilling_id"}, well_cols
            )
        for dimension, values in self.where.items():
            df = df.where(_matches_filter(col(f"_{dimension}"), values))

        grouped = df.groupBy(*(col(f"_{name}").alias(name) for name in self.by))
        totals = grouped.agg(
            *(
                fact.total(name).alias(name)
                for fact, names in measures_by_fact.items()
                for name in names
            )
        )
        metrics = [
            try_divide(*RATIOS[name]).alias(name) if name in RATIOS else name
            for name in self.metrics
        ]
        return totals.select(*self.by, *metrics)


def _matches_filter(column: Column, allowed: Between | Sequence[Any]) -> Column:
    if isinstance(allowed, Between):
        return column.between(*allowed)
    return column.isin(list(allowed)) | (column.isNull() & lit(None in allowed))
