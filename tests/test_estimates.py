"""Tests for results with no SQL equivalent: approximate aggregates, curve fits, a classifier and PII masking."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from pumpjack.marts.crm import queries as crm
from pumpjack.marts.drilling import queries as drilling
from pumpjack.marts.drilling.spend_model import spend_category_model
from pumpjack.marts.performance import queries as performance
from pumpjack.marts.performance.arps import fit_arps
from pumpjack.marts.performance.curves import approx_type_curve, decline_curve_fit
from pumpjack.marts.quality import queries as quality
from pumpjack.marts.quality.ledger import approx_ledger_cardinality
from pumpjack.operators.naive_bayes import fit_weights, predict
from pumpjack.sources.tables import LEDGER_LINES, OUTSIDE_RECORDS
from pumpjack.storage.scratch import Scratch
from tests.support import frame, run_sql, to_sorted_tuples

COST_LINES_SCHEMA = (
    "idrec string, category string, name string, remark string, cost double"
)


def log_rate(days, initial_rate, decline, b_factor):
    log_decline = (
        decline * days
        if b_factor == 0
        else np.log1p(b_factor * decline * days) / b_factor
    )
    return np.log(initial_rate) - log_decline


def grid_search_min_error(days, rates):
    declines = np.concatenate([[0], np.geomspace(1e-6, 1e3, 600)])[:, None]
    return min(
        (np.log(rates) - log_rate(days, 1, declines, b)).std(axis=1).min()
        for b in np.linspace(0, 2, 21)
    )


def assert_valid_type_curve(curve_df, unit_days):
    producing_days = [row for row in unit_days if row[2] > 0]
    first_day = {
        unit: day
        for unit, day, _ in sorted(producing_days, key=lambda row: row[1], reverse=True)
    }
    rates_by_month = defaultdict(list)
    for unit, day, boe in producing_days:
        rates_by_month[(day - first_day[unit]).days // 30].append((boe, unit))

    curve_rows = curve_df.collect()
    assert {row.month_on_production for row in curve_rows} == rates_by_month.keys()
    for row in curve_rows:
        rates, units = zip(*sorted(rates_by_month[row.month_on_production]))
        assert (row.unit_days, row.units) == (len(rates), len(set(units)))
        for quantile, estimate in [
            (0.1, row.boe_q10),
            (0.5, row.boe_q50),
            (0.9, row.boe_q90),
        ]:
            low = math.floor((quantile - 0.01) * len(rates))
            high = math.ceil((quantile + 0.01) * len(rates)) + 1
            assert (
                rates[max(low, 1) - 1] <= estimate <= rates[min(high, len(rates)) - 1]
            )


def test_small_cardinalities_are_exact(spark, sources):
    sources.land(
        LEDGER_LINES,
        dict(
            gl_id=1, company_id=1, journal_date="2024-01-01", well_id="a", voucher_id=1
        ),
        dict(
            gl_id=2, company_id=1, journal_date="2024-12-31", well_id="a", voucher_id=2
        ),
        dict(gl_id=3, company_id=1, journal_date="2024-12-31", well_id="b", op="d"),
        dict(gl_id=4),
    )
    assert to_sorted_tuples(quality.approx_ledger_cardinality(spark, sources.path)) == [
        (1, 2024, 2, 1, 2, 0),
        (None, None, 1, 0, 0, 0),
    ]


def test_large_cardinalities_are_within_tolerance(spark):
    lines_df = spark.range(400_000).selectExpr(
        "1 as company_id",
        "date'2024-01-01' as journal_date",
        "string(id % 50000) as well_id",
        "id as voucher_id",
        "id % 900 as entity_vendor_id",
    )
    [row] = approx_ledger_cardinality(lines_df).collect()
    assert (row.wells, row.vouchers, row.vendor_count) == pytest.approx(
        (50_000, 400_000, 900), rel=0.03
    )


def test_type_curve_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(4)
    unit_days = [
        (
            f"u{unit}",
            date(2024, 1, 1) + timedelta(unit + day),
            rng.choice([0.0, -1.0, *[rng.expovariate(0.01)] * 8]),
        )
        for unit in range(150)
        for day in rng.sample(range(100), 60)
    ]
    production_df = frame(
        spark, "unit_id string, production_date date, gross_boe double", *unit_days
    )
    assert_valid_type_curve(approx_type_curve(production_df), unit_days)


@pytest.mark.parametrize("decline", [0, 1e-5, 0.002, 0.3])
@pytest.mark.parametrize("b_factor", [0, 0.01, 1, 2])
def test_fit_arps_recovers_noiseless_curve(decline, b_factor):
    days = np.arange(0.0, 900, 3)
    *parameters, error = fit_arps(days, np.exp(log_rate(days, 500, decline, b_factor)))
    assert error < 1e-6
    assert parameters[:2] == pytest.approx([500, decline], rel=1e-4, abs=1e-9)


@pytest.mark.parametrize(
    "shape", ["noisy", "rising", "flush first day", "cliff", "outlier"]
)
def test_fit_arps_is_at_least_as_accurate_as_grid_search(shape):
    rng = np.random.default_rng(5)
    days = np.concatenate(
        [[0.0], np.sort(rng.choice(np.arange(1.0, 700), 60, replace=False))]
    )
    rates = {
        "noisy": np.exp(log_rate(days, 80, 0.01, 0.8) + rng.normal(0, 0.2, days.size)),
        "rising": 10 + days,
        "flush first day": np.where(days == 0, 1e5, 3.0),
        "cliff": np.where(days < 500, 100, 0.01),
        "outlier": np.where(days == days[30], 1e-9, 50 / (1 + days / 40)),
    }[shape]
    initial_rate, decline, b_factor, error = fit_arps(days, rates)
    assert initial_rate > 0 and decline >= 0 and 0 <= b_factor <= 2
    assert error == pytest.approx(
        np.sqrt(
            np.mean(
                (np.log(rates) - log_rate(days, initial_rate, decline, b_factor)) ** 2
            )
        )
    )
    assert error <= grid_search_min_error(days, rates) + 1e-9


def test_decline_curve_fit_requires_thirty_full_production_days(spark):
    def make_daily_rows(unit, count):
        return [
            (
                unit,
                date(2024, 1, 2) + timedelta(n),
                100 * math.exp(-0.01 * n),
                (None, 0.0)[n % 2],
            )
            for n in range(count)
        ]

    invalid_rows = [
        (unit, day, oil, downtime)
        for unit in ("long", "short")
        for day, oil, downtime in [
            ("2024-01-01", 5.0, 3.0),
            ("2023-12-31", 0.0, 0.0),
            ("2023-12-30", None, None),
        ]
    ]
    schema = (
        "unit_id string, production_date date, oil_bbl double, downtime_hours double"
    )
    [fit] = decline_curve_fit(
        frame(
            spark,
            schema,
            *make_daily_rows("long", 30)[::-1],
            *make_daily_rows("short", 29),
            *invalid_rows,
        )
    ).collect()
    assert fit[:3] == ("long", 30, date(2024, 1, 2))
    assert fit[3:] == pytest.approx((100, 0.01, 0, 0), abs=1e-6)


def test_type_and_decline_curves_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    daily_rows = run_sql(source_dir, "production_daily").to_pylist()
    rates = [
        (row["unit_id"], row["production_date"], row["gross_boe"]) for row in daily_rows
    ]
    assert_valid_type_curve(performance.approx_type_curve(spark, source_dir), rates)

    valid_rows = [
        row
        for row in daily_rows
        if (row["oil_bbl"] or 0) > 0 and not row["downtime_hours"]
    ]
    fits = performance.decline_curve_fit(spark, source_dir).collect()
    counts = Counter(row["unit_id"] for row in valid_rows)
    assert {fit.unit_id: fit.fit_days for fit in fits} == {
        unit: count for unit, count in counts.items() if count >= 30
    }
    for fit in fits:
        unit_observations = [
            ((row["production_date"] - fit.start_date).days, row["oil_bbl"])
            for row in valid_rows
            if row["unit_id"] == fit.unit_id
        ]
        assert (
            fit.log_rmse <= grid_search_min_error(*np.array(unit_observations).T) + 1e-9
        )


def test_naive_bayes_matches_reference_formula(spark):
    training = [
        (["mud", "mud pump"], "Fluids"),
        (["mud"], "Fluids"),
        (["truck", "mud"], "Transport"),
        ([], "Rig"),
    ]
    cases = [["mud"], ["truck", "never seen"], []]
    vocabulary_size = (
        len({feature for features, _ in training for feature in features}) + 1
    )

    def expected_prediction(features):
        joint = {}
        for label, label_count in Counter(label for _, label in training).items():
            feature_counts = Counter(
                feature
                for row_features, row_label in training
                if row_label == label
                for feature in row_features
            )
            joint[label] = label_count * math.prod(
                (feature_counts[feature] + 1)
                / (feature_counts.total() + vocabulary_size)
                for feature in features
            )
        best_label = max(sorted(joint), key=joint.get)
        return best_label, pytest.approx(joint[best_label] / sum(joint.values()))

    with Scratch(spark) as scratch:
        weights = fit_weights(
            frame(spark, "words array<string>, kind string", *training),
            "words",
            "kind",
            scratch,
        )
        predictions_df = predict(
            frame(spark, "id int, words array<string>", *enumerate(cases)),
            "words",
            weights,
        )
        assert to_sorted_tuples(predictions_df.drop("words")) == [
            (case_id, *expected_prediction(features))
            for case_id, features in enumerate(cases)
        ]


def test_spend_model_beats_majority_class_baseline_on_test_set(spark, data_dir):
    lines = drilling.spend_category_model(spark, str(data_dir / "sf0.01")).collect()
    train_counts = Counter(line.category for line in lines if line.role == "train")
    test_lines = [line for line in lines if line.role == "test"]
    model_correct = sum(line.predicted_category == line.category for line in test_lines)
    baseline_correct = sum(
        line.category == train_counts.most_common(1)[0][0] for line in test_lines
    )
    assert len(test_lines) >= 100 and model_correct >= baseline_correct + 0.4 * len(
        test_lines
    )
    assert all(
        line.predicted_category in train_counts and 0 <= line.confidence <= 1
        for line in lines
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    test_id, train_id = (
        next(
            text
            for text in map(str, range(99))
            if (hashlib.md5(text.encode()).hexdigest()[0] in "012") == is_test
        )
        for is_test in (True, False)
    )
    non_training_rows = [
        (test_id, "Secret", "Acme", "secret sauce", -5.0),
        ("blank", None, None, None, None),
    ]
    assert to_sorted_tuples(
        spend_category_model(frame(spark, COST_LINES_SCHEMA, *non_training_rows)),
        "role",
        "predicted_category",
        "confidence",
    ) == [("test", None, 0), ("uncoded", None, 0)]
    with_training_df = frame(
        spark,
        COST_LINES_SCHEMA,
        *non_training_rows,
        (train_id, "Rig", None, "crew", 0.0),
    )
    assert (
        to_sorted_tuples(
            spend_category_model(with_training_df), "predicted_category", "confidence"
        )
        == [("Rig", 1)] * 3
    )


def test_masked_contacts(spark, sources):
    # All contact data here is synthetic, including the malformed JSON document.
    contact_json = """{"FIRSTNAME": " Jolene ", "LASTNAME": "", "EMAIL": "jolene@mail.test", "TAXID": "000-12-3456",
        "BIRTHDATE": "1970-05-17", "CITY": "Elk", "ADDRESS": "1 Elk Road", "CREATEDATE": "2024-02-03"}"""
    sources.land(
        OUTSIDE_RECORDS,
        dict(record_id="1", properties=contact_json),
        dict(record_id="2", properties='{"BIRTHDATE": "unknown", "TAXID": 123456789}'),
        dict(record_id="3", properties=contact_json[:40]),
        kind="crm_contact",
    )
    assert to_sorted_tuples(crm.masked_contacts(spark, sources.path)) == [
        (
            "1",
            "J***",
            None,
            "j***@mail.test",
            "***-**-3456",
            "1970-01-01",
            "Elk",
            None,
            "2024-02-03",
        ),
        ("2", None, None, None, "***-**-6789", None, None, None, None),
        ("3", *[None] * 8),
    ]
