"""Materialize tables in dependency order, computing shared inputs once and testing each table before publishing."""

from __future__ import annotations

import logging
import threading
from collections import Counter
from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target

from pumpjack.plans.audit import (
    NewRowsBySource,
    CheckResult,
    DataTestError,
    get_check_results,
    audit_draft,
)
from pumpjack.plans.incremental import IncrementalLoad, LoadOptions
from pumpjack.plans.model import Model, Node, lineage
from pumpjack.plans.staging import RawStaged
from pumpjack.plans.warehouse import Warehouse
from pumpjack.sources.feed import Feed, Staged
from pumpjack.storage.scratch import Scratch
from pumpjack.storage.table import StoredTable
from pumpjack.storage.version import TableVersion

log = logging.getLogger(__name__)

BUILT = "built"
RESUMED = "resumed"
FAILED = "failed"
SKIPPED = "skipped"
# Sentinel in `Build.loads` that forces compaction of the incremental tables, however few changes they have.
COMPACTION_STEP = None


@dataclass(frozen=True)
class StepOutcome:
    """The result of a build step. For an incremental table, `versions` holds the published version after each load."""

    status: str
    checks: Sequence[CheckResult] = ()
    error: Exception | None = None
    versions: Sequence[TableVersion] = ()


class BuildError(RuntimeError):
    """Raised when some tables failed to build. All tables that do not depend on them were still built."""

    def __init__(self, outcomes: dict[str, StepOutcome]) -> None:
        failure_summary = "; ".join(
            f"{name}: {o.error}" for name, o in outcomes.items() if o.status == FAILED
        )
        skipped = [
            name for name, outcome in outcomes.items() if outcome.status == SKIPPED
        ]
        super().__init__(
            f"{failure_summary}; skipped: {', '.join(skipped) or 'nothing'}"
        )
        self.outcomes = outcomes


def raise_for_failures(outcomes: dict[str, StepOutcome]) -> None:
    """Raise `BuildError` if any step failed."""
    for outcome in outcomes.values():
        if outcome.error:
            raise BuildError(outcomes) from outcome.error


@dataclass(frozen=True)
class Build:
    """Materializes `tables` in a warehouse. Upstream models that are not listed are computed as views.

    Attributes:
        loads: Loads applied in order to each incremental table. A table is compacted once enough changes accumulate.
        full_refresh: Rebuild incremental tables instead of merging into them.
        run_id: Identifies the run. Tables already completed under this run ID are not rebuilt.
        only_if_missing: The subset of `tables` to build only if they have never been published.
        parallelism: Maximum number of steps that can run Spark jobs concurrently.
    """

    warehouse: Warehouse
    tables: Sequence[Model]
    loads: Sequence[LoadOptions | None] = (LoadOptions(),)
    full_refresh: bool = False
    run_id: str | None = None
    only_if_missing: Sequence[Model] = ()
    parallelism: int = 8

    def run(self) -> dict[str, StepOutcome]:
        """Build all tables, then raise `BuildError` if any step failed."""
        outcomes = self.attempt()
        raise_for_failures(outcomes)
        return outcomes

    def attempt(self) -> dict[str, StepOutcome]:
        """Build as many tables as possible and return each step's outcome in topological order."""
        stored_tables = {
            model: self.warehouse.table(model)
            for model in [*self.warehouse.staging.values(), *self.tables]
        }
        finished_models = {
            model
            for model, table in stored_tables.items()
            if self._is_finished(model, table)
        }
        steps = self._steps(stored_tables, finished_models)
        semaphore = threading.Semaphore(self.parallelism)
        self.warehouse.outdated.update(finished_models)
        for node in lineage(
            model
            for model in (stored_tables.keys() & steps) - finished_models
            if model.incremental
        ):
            if isinstance(node, Feed):
                self.warehouse.list_files(node)

        def run_step(
            node: Node, parent_futures: list[Future[StepOutcome]]
        ) -> StepOutcome:
            if any(
                future.result().status in (FAILED, SKIPPED) for future in parent_futures
            ):
                return StepOutcome(SKIPPED)
            try:
                with semaphore:
                    if node not in stored_tables:
                        self.warehouse.provide(
                            node, scratch.keep(self.warehouse.compute(node))
                        )
                        return StepOutcome(BUILT)
                    if node in finished_models:
                        return StepOutcome(
                            RESUMED, self._adopt(node, stored_tables[node])
                        )
                    versions = self._store(node, stored_tables[node])
                    return StepOutcome(
                        BUILT, self._adopt(node, stored_tables[node]), versions=versions
                    )
            except Exception as error:
                log.error("%s failed: %s", node.name, error)
                return StepOutcome(
                    FAILED,
                    error.results if isinstance(error, DataTestError) else (),
                    error,
                )

        futures: dict[Node, Future[StepOutcome]] = {}
        with Scratch(self.warehouse.spark) as scratch, ThreadPoolExecutor(
            len(steps) or 1
        ) as executor:
            for node, parents in steps.items():
                run_step_in_job_group = inheritable_thread_target(self.warehouse.spark)(
                    run_step
                )
                futures[node] = executor.submit(
                    run_step_in_job_group, node, [futures[parent] for parent in parents]
                )
        self.warehouse.forget_views(
            keep=[
                node
                for node in stored_tables.keys() & futures
                if not futures[node].result().error
            ]
        )
        return {node.name: future.result() for node, future in futures.items()}

    def _steps(
        self, stored_tables: Mapping[Model, StoredTable], finished_models: set[Model]
    ) -> dict[Node, list[Node]]:
        """Return the build DAG, mapping each table and expensive shared input to its upstream steps."""
        loaded_models = {
            model
            for model in stored_tables
            if model.incremental
            and not self.full_refresh
            and stored_tables[model].current()
        }
        first_load = self.loads[0] or LoadOptions()

        def get_fk_parents(node: Node) -> list[Node]:
            return (
                [check.parent for check in node.references(self.tables)]
                if node in stored_tables
                else []
            )

        def get_full_scan_inputs(node: Node) -> list[Node]:
            """List full scans. An initial load rescans some lookups to snapshot them; later loads read only subsets."""
            inputs = [] if node in loaded_models else self.warehouse.inputs_of(node)
            if inputs and node in stored_tables and (spec := node.incremental):
                lookups = (
                    list(spec.lookups)
                    if first_load.until and not first_load.with_parents
                    else spec.compared
                )
                inputs = [*(lookups if first_load.until else inputs), *lookups]
            return [] if node in finished_models else [*inputs, *get_fk_parents(node)]

        def get_dependencies(node: Node) -> list[Node]:
            ordering_deps = (
                [table for table in node.after if table in stored_tables]
                if isinstance(node, Model)
                else []
            )
            return (
                ordering_deps
                if node in finished_models
                else [
                    *self.warehouse.inputs_of(node),
                    *get_fk_parents(node),
                    *ordering_deps,
                ]
            )

        scan_counts = Counter(
            parent
            for node in lineage(self.tables, get_full_scan_inputs)
            for parent in get_full_scan_inputs(node)
        )
        shared_inputs = {
            node
            for node, count in scan_counts.items()
            if count > 1 and self._is_costly(node)
        }
        steps = [
            node
            for node in lineage(self.tables, get_dependencies)
            if node in stored_tables or node in shared_inputs
        ]
        return {
            step: [
                node for node in lineage([step], get_dependencies)[:-1] if node in steps
            ]
            for step in steps
        }

    def _is_costly(self, node: Node) -> bool:
        if isinstance(node, Staged):
            return node.feed.marker is not None and not self.warehouse.is_stored(node)
        return isinstance(node, Model) and node.shared

    def _is_finished(self, model: Model, table: StoredTable) -> bool:
        if model in self.only_if_missing:
            return table.current() is not None
        version = table.current() if self.run_id else None
        return version is not None and version.notes["run_id"] == self.run_id

    def _store(self, model: Model, table: StoredTable) -> list[TableVersion]:
        if not model.incremental:
            partition_source_df = (
                self.warehouse.frame(model.partitions_of)
                if model.partitions_of
                else None
            )
            self._publish(
                model,
                table,
                table.write(self.warehouse.compute(model), partition_source_df),
                self.run_id,
            )
            return []
        versions, is_snapshot_current = [], False
        loads = (
            [LoadOptions()]
            if isinstance(model.incremental.facts, RawStaged)
            else self.loads
        )
        for load_number, options in enumerate(loads, start=1):
            if options is not COMPACTION_STEP:
                load = IncrementalLoad(
                    self.warehouse, model, table, options, is_snapshot_current
                )
                if draft := load.draft(
                    None if self.full_refresh and load_number == 1 else table.current()
                ):
                    self._publish(
                        model,
                        table,
                        draft,
                        self.run_id if load_number == len(loads) else None,
                        load.arrived,
                    )
                is_snapshot_current = load.is_compared
            self._compact(
                model,
                table,
                (
                    1
                    if options is COMPACTION_STEP
                    else self.warehouse.settings.compact_after_loads
                ),
            )
            versions.append(table.published())
        return versions

    def _compact(self, model: Model, table: StoredTable, min_merges: int) -> None:
        if draft := table.compacted(min_merges, self.warehouse.settings.bucket_bytes):
            self._publish(model, table, draft, draft.notes["run_id"])

    def _publish(
        self,
        model: Model,
        table: StoredTable,
        draft: TableVersion,
        run_id: str | None,
        new_rows_by_source: NewRowsBySource | None = None,
    ) -> None:
        draft = audit_draft(
            self.warehouse, model, table, draft, self.tables, new_rows_by_source or {}
        )
        table.publish(draft.noting(run_id=run_id))
        log.info(
            "published %s version %d with %d rows",
            model.name,
            draft.number,
            draft.notes["row_count"],
        )

    def _adopt(self, model: Model, table: StoredTable) -> list[CheckResult]:
        """Register the published table for downstream models to read, and return its test results."""
        version = table.current()
        self.warehouse.provide(model, table.read(version))
        return get_check_results(version)
