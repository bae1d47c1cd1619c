"""Run data tests on a table's written files before they are published (write-audit-publish).

A rebuilt or compacted table is tested in full. A merge is tested incrementally: counts for its new rows are added
to the previous version's totals, and counts for the existing rows with the same keys are subtracted.
If the load tracks a foreign key's parent, only values in the changed rows or new parent records are rechecked.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pumpjack.operators.changes import sum_signed_counts
from pumpjack.operators.checks import (
    ERROR,
    UNIQUE_KEY,
    Rule,
    check_reference_counts,
    check_table,
    count_references,
)
from pumpjack.operators.joins import lookup
from pumpjack.operators.reshape import union_all
from pumpjack.plans.model import ForeignKey, Model
from pumpjack.plans.warehouse import Warehouse
from pumpjack.session import run_concurrently
from pumpjack.sources.feed import Staged
from pumpjack.storage.keys import KeySet
from pumpjack.storage.scratch import Scratch
from pumpjack.storage.table import StoredTable, get_upserted_rows
from pumpjack.storage.version import SignedCounts, TableVersion

log = logging.getLogger(__name__)

# Tally of row counts per foreign key value. Needed because a parent can be deleted without any child row changing.
REFERENCES_TALLY = "references"
SIGN, FAILS = "_sign", "_fails_rule_"

# Sources whose changes since the last version are fully known, mapped to their new rows (None if there are none).
NewRowsBySource = Mapping[Staged, DataFrame | None]


class CheckResult(NamedTuple):
    """The result of a single data test."""

    rule: str
    severity: str
    checked_rows: int
    failures: int

    def plus(self, other: CheckResult) -> CheckResult:
        """Return a result with the row and failure counts of both results summed."""
        checked_rows = self.checked_rows + other.checked_rows
        failures = self.failures + other.failures
        return CheckResult(self.rule, self.severity, checked_rows, failures)


class DataTestError(RuntimeError):
    """Raised when a table fails an error-severity data test."""

    def __init__(self, table: str, results: Sequence[CheckResult]) -> None:
        failure_summary = ", ".join(
            f"{r.rule} ({r.failures})"
            for r in results
            if r.failures and r.severity == ERROR
        )
        super().__init__(f"{table} failed its tests: {failure_summary}")
        self.results = results


def run_data_tests(
    warehouse: Warehouse,
    model: Model,
    df: DataFrame,
    stored_models: Collection[Model] = (),
) -> list[CheckResult]:
    """Run a model's data tests on `df`. Log warning-severity failures and raise `DataTestError` for errors."""
    fk_results = [
        _run_foreign_key_check(warehouse, check, df)
        for check in model.references(stored_models)
    ]
    return _enforce_check_results(
        model,
        [*_run_row_checks(model, _project_signed_rows(model, df, [], 1)), *fk_results],
    )


def audit_draft(
    warehouse: Warehouse,
    model: Model,
    table: StoredTable,
    draft: TableVersion,
    stored_models: Collection[Model],
    new_rows_by_source: NewRowsBySource,
) -> TableVersion:
    """Test a draft and return it with the results recorded. They always match `run_data_tests` on the full table."""
    foreign_keys = [
        fk for fk in model.checks if isinstance(fk, ForeignKey) and not fk.child
    ]
    fk_columns = [fk.column for fk in foreign_keys]
    tracked_fks = [
        fk
        for fk in foreign_keys
        if model.incremental and fk.parent in model.incremental.followed
    ]
    test_signatures = [
        *(
            f"{rule.name} {rule.severity} {rule.fails()}"
            for rule in _get_row_rules(model)
        ),
        *fk_columns,
    ]
    test_signatures += [f"{fk.column} follows {fk.parent.name}" for fk in tracked_fks]
    base = table.current()
    is_merge = base and (base.compacted_at, base.paths()) == (
        draft.compacted_at,
        draft.paths(),
    )
    can_reuse_results = is_merge and base.notes.get("tests") == test_signatures
    previous_results, tally = (
        (get_check_results(base), base.tallies.get(REFERENCES_TALLY))
        if can_reuse_results
        else ([], None)
    )

    def check_foreign_keys() -> tuple[dict[str, SignedCounts], list[CheckResult]]:
        updated_tally, results = None, []
        if model.incremental and fk_columns:
            counts_df = count_references(signed_df, fk_columns, SIGN)
            updated_tally = _update_reference_tally(
                warehouse, table, tally, counts_df, tracked_fks, new_rows_by_source
            )
        for check in model.references(stored_models):
            if check.child or not updated_tally:
                results.append(_run_foreign_key_check(warehouse, check, signed_df))
            elif check in tracked_fks:
                delta_result = _check_orphans_from_tally(
                    check,
                    table.read_tally(
                        updated_tally._replace(folders=updated_tally.folders[-1:])
                    ),
                )
                results.append(
                    reduce(
                        CheckResult.plus,
                        (
                            result
                            for result in previous_results
                            if result.rule == check.rule
                        ),
                        delta_result,
                    )
                )
            else:
                results.append(
                    _check_orphans_from_counts(
                        check,
                        sum_signed_counts(table.read_tally(updated_tally)),
                        warehouse.frame(check.parent),
                    )
                )
        return {REFERENCES_TALLY: updated_tally} if updated_tally else {}, results

    with Scratch(warehouse.spark) as scratch:
        if can_reuse_results:
            signed_df = _get_signed_changes(
                model, table, base, draft, fk_columns, scratch
            )
        else:
            signed_df = _project_signed_rows(model, table.read(draft), fk_columns, 1)
        check_rows = partial(_run_row_checks, model, signed_df, previous_results)
        row_results, (tallies, fk_results) = run_concurrently(
            warehouse.spark, check_rows, check_foreign_keys
        )
    draft = replace(draft, tallies=draft.tallies | tallies)
    results = _enforce_check_results(model, [*row_results, *fk_results])
    serialized_results = [result._asdict() for result in results]
    return draft.noting(
        tests=test_signatures,
        checks=serialized_results,
        row_count=get_key_check_result(results).checked_rows,
    )


def get_check_results(version: TableVersion) -> list[CheckResult]:
    """Return the test results recorded when a version was published."""
    return [CheckResult(**check) for check in version.notes["checks"]]


def get_key_check_result(results: Sequence[CheckResult]) -> CheckResult:
    """Return the unique key check's result, whose `checked_rows` is the table's row count."""
    return next(result for result in results if result.rule == UNIQUE_KEY)


def _get_row_rules(model: Model) -> list[Rule]:
    return [check for check in model.checks if isinstance(check, Rule)]


def _project_signed_rows(
    model: Model, df: DataFrame, fk_columns: Sequence[str], sign: int
) -> DataFrame:
    """Select the columns the tests need: the primary key, foreign keys, a failure flag per rule, and SIGN."""
    failure_flags = [
        rule.fails().alias(f"{FAILS}{index}")
        for index, rule in enumerate(_get_row_rules(model))
    ]
    return df.select(
        *dict.fromkeys([*model.key, *fk_columns]), *failure_flags, lit(sign).alias(SIGN)
    )


def _get_signed_changes(
    model: Model,
    table: StoredTable,
    base: TableVersion,
    draft: TableVersion,
    fk_columns: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Return a merge's upserted rows with a SIGN of 1, and the rows it replaces or deletes with a SIGN of -1."""
    changes_df = table.read_changes(draft, after=base.number)
    changed_keys = KeySet.counted(changes_df.select(*draft.key))
    replaced_df = _project_signed_rows(
        model, table.read(base, keys=changed_keys), fk_columns, -1
    )
    # Too many keys to broadcast means a shuffle. Materialize the result so the foreign key checks don't repeat it.
    if fk_columns and not changed_keys.is_broadcast:
        replaced_df = scratch.keep(replaced_df)
    return _project_signed_rows(
        model, get_upserted_rows(changes_df), fk_columns, 1
    ).unionByName(replaced_df)


def _run_row_checks(
    model: Model, signed: DataFrame, before: Sequence[CheckResult] = ()
) -> list[CheckResult]:
    """Check the unique key and row-level rules, and add the counts to the previous results in `before`."""
    rules = [
        replace(rule, fails=partial(col, f"{FAILS}{index}"))
        for index, rule in enumerate(_get_row_rules(model))
    ]
    results = [
        CheckResult(*row)
        for row in check_table(signed, model.key, rules, SIGN).collect()
    ]
    return list(map(CheckResult.plus, results, before)) if before else results


def _run_foreign_key_check(
    warehouse: Warehouse, check: ForeignKey, df: DataFrame
) -> CheckResult:
    child_df = warehouse.frame(check.child) if check.child else df
    return _check_orphans_from_counts(
        check, count_references(child_df, [check.column]), warehouse.frame(check.parent)
    )


def _update_reference_tally(
    warehouse: Warehouse,
    table: StoredTable,
    tally: SignedCounts | None,
    counts_df: DataFrame,
    tracked_fks: Sequence[ForeignKey],
    new_rows_by_source: NewRowsBySource,
) -> SignedCounts:
    """Append a draft's reference counts to the tally, flagging the values of `tracked_fks` with `has_parent`."""
    with Scratch(warehouse.spark) as scratch:
        previous_dfs = [table.read_tally(tally)] if tally else []
        counts_df = (
            scratch.keep(counts_df)
            if previous_dfs and tracked_fks and new_rows_by_source
            else counts_df
        )
        untracked_df = counts_df.where(
            ~col("reference").isin([check.column for check in tracked_fks])
        )
        tracked_dfs = [
            _build_reference_entries(
                warehouse, check, counts_df, previous_dfs, new_rows_by_source
            )
            for check in tracked_fks
        ]
        return table.extend_tally(tally, union_all([untracked_df, *tracked_dfs]))


def _build_reference_entries(
    warehouse: Warehouse,
    check: ForeignKey,
    counts_df: DataFrame,
    previous_dfs: Sequence[DataFrame],
    new_rows_by_source: NewRowsBySource,
) -> DataFrame:
    """Build one foreign key's tally entries: new counts, plus `has_parent` updates for inserted or deleted parents."""
    parent_df = warehouse.frame(check.parent)
    [key_field] = parent_df.select(*check.parent.key).schema
    fk_value = col("value").cast(key_field.dataType)
    matches_fk = col("reference") == check.column
    counts_df, *previous_dfs = (
        df.where(matches_fk).withColumn(key_field.name, fk_value)
        for df in (counts_df, *previous_dfs)
    )
    if previous_dfs and check.parent in new_rows_by_source:
        key_dfs = [
            df.select(key_field.name)
            for df in (counts_df, new_rows_by_source[check.parent])
            if df is not None
        ]
        affected_keys = KeySet.counted(union_all(key_dfs))
        parent_df, previous_dfs = warehouse.live(check.parent, affected_keys), list(
            map(affected_keys.matching, previous_dfs)
        )
    rechecked_df = lookup(
        union_all([counts_df, *previous_dfs]).drop("has_parent"),
        parent_df,
        key_field.name,
        {"has_parent": lit(True)},
    )
    retraction_dfs = [df.withColumn("n", -col("n")) for df in previous_dfs]
    return sum_signed_counts(
        union_all([rechecked_df, *retraction_dfs]).drop(key_field.name)
    )


def _check_orphans_from_tally(check: ForeignKey, entries_df: DataFrame) -> CheckResult:
    fk_entries_df = entries_df.where(col("reference") == check.column)
    checked_rows, failures = fk_entries_df.selectExpr(
        "sum(n)", "sum(n) filter (where has_parent is null)"
    ).first()
    return CheckResult(check.rule, check.severity, checked_rows or 0, failures or 0)


def _check_orphans_from_counts(
    check: ForeignKey, counts_df: DataFrame, parent_df: DataFrame
) -> CheckResult:
    [summary] = check_reference_counts(
        counts_df, {check.column: parent_df.select(*check.parent.key)}
    ).collect()
    return CheckResult(
        check.rule, check.severity, summary.checked_rows, summary.orphan_rows
    )


def _enforce_check_results(
    model: Model, results: list[CheckResult]
) -> list[CheckResult]:
    failed_results = [result for result in results if result.failures]
    if any(result.severity == ERROR for result in failed_results):
        raise DataTestError(model.name, results)
    for result in failed_results:
        log.warning(
            "%s: %s fails on %d of %d rows",
            model.name,
            result.rule,
            result.failures,
            result.checked_rows,
        )
    return results
