"""Generate a copy of the sample tables with synthetic data quality issues for testing."""

from __future__ import annotations

import random
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from pumpjack.sources.feed import Feed
from tests.support import ALL_FEEDS

# Columns to skew: about a third of the records of each kind share a single value in each column.
HOT_COLUMNS = {
    "well_id",
    "company_id",
    "party_id",
    "owner_id",
    "voucher_id",
    "invoice_id",
    "parent_id",
    "job_id",
    "object_id",
    "idrecunit",
    "idrecparent",
    "api_10",
    "api_14",
    "eid",
    "well_code",
    "code_1",
    "code_2",
    "code_3",
    "report_number",
    "dttm",
    "started_at",
    "journal_date",
    "effective_date",
    "run_at",
}


def write_dirty_copy(sample_dir: Path, target_dir: Path, seed: int = 0) -> None:
    """Copy all tables in random row order, injecting nulls, blanks, padding, zeros, hot keys and duplicates."""
    rng = random.Random(seed)
    for feed in ALL_FEEDS:
        table = pq.read_table(feed.path(str(sample_dir)))
        versions = {
            (row[feed.id], row.get("synced_at")): row for row in table.to_pylist()
        }
        hot_values: dict[tuple, Any] = {}
        rows = [_corrupt_row(feed, row, hot_values, rng) for row in versions.values()]
        rows += rng.choices(rows, k=len(rows) // 10) if feed.marker else []
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), feed.path(str(target_dir))
        )


def _corrupt_row(
    feed: Feed, row: dict[str, Any], hot_values: dict[tuple, Any], rng: random.Random
) -> dict[str, Any]:
    corrupted_row = dict(row)
    for name, value in row.items():
        if name in HOT_COLUMNS and value is not None and rng.random() < 1 / 3:
            corrupted_row[name] = hot_values.setdefault((row.get("kind"), name), value)
        elif name not in (feed.id, "kind", "synced_at"):
            corrupted_row[name] = _corrupt_value(value, rng)
    return corrupted_row


def _corrupt_value(value: Any, rng: random.Random) -> Any:
    draw = rng.random()
    if draw < 0.04:
        return None
    if isinstance(value, dict):
        return {name: _corrupt_value(field, rng) for name, field in value.items()}
    if isinstance(value, list):
        return [_corrupt_value(element, rng) for element in value]
    if draw < 0.08 and isinstance(value, str):
        return rng.choice(
            ["", " ", f" {value}  ", value.upper(), value.lower(), value[:4]]
        )
    if draw < 0.08 and isinstance(value, float):
        return rng.choice([0.0, -value])
    return value
