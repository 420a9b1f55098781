"""Tests that estimates stay within their error bounds and models beat a baseline on held-out data."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerloom import Warehouse
from ledgerloom.models import card_labels
from ledgerloom.plans import review
from ledgerloom.queries import estimates
from ledgerloom.queries.shared_sql import LINE_CTES, fiscal_year
from ledgerloom.queries.snapshot import FISCAL_YEAR_START, RUN, Snapshot
from tests.support.random_tables import MAX_AMOUNT
from tests.support.tables import connect_duckdb, make_line, posted, collect_sorted


@pytest.fixture(params=["sample_folder", "hostile_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact_counts = connect_duckdb(folder).sql(
        f"""WITH {LINE_CTES} SELECT batch_number, {fiscal_year("created_at")}, count(*), count(DISTINCT doc_key),
        count(DISTINCT primary_ein) FROM lines GROUP BY ALL ORDER BY ALL"""
    )
    for actual, expected in zip(
        collect_sorted(estimates.estimate_feeder_documents(spark, folder)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.02)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    groups = connect_duckdb(folder).sql(
        """SELECT batch_number, tcode, list(amount ORDER BY amount) FROM ledger_lines
        WHERE record_status = 'P' AND amount IS NOT NULL AND reverse_code IS DISTINCT FROM '2' GROUP BY ALL"""
    )
    amounts = {(feeder, tcode): values for feeder, tcode, values in groups.fetchall()}
    actual = collect_sorted(estimates.estimate_amount_quantiles(spark, folder))
    assert len(actual) == len(amounts)
    for feeder, tcode, count, *quantiles, max_amount in actual:
        values = amounts[feeder, tcode]
        assert (count, max_amount, quantiles) == (
            len(values),
            values[-1],
            sorted(quantiles),
        )
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - probability * count) <= 0.001 * count + 1
            ]


def test_quantiles_preserve_18_digit_precision(spark, tables):
    high_precision_amount = Decimal("1234567890123456.78")
    folder = tables(
        ledger_lines=[
            posted("050", amount) for amount in (1, high_precision_amount, MAX_AMOUNT)
        ]
    )
    assert collect_sorted(
        estimates.estimate_amount_quantiles(spark, folder), "p50", "p99"
    ) == [(high_precision_amount, MAX_AMOUNT)]


def compute_pairwise_auc(scores_and_labels):
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def test_risk_model_beats_feeder_baseline_on_holdout_and_is_deterministic(
    spark, sample_folder, tmp_path
):
    result = review.predict_line_failure(
        Warehouse(spark, str(tmp_path), sample_folder), RUN, FISCAL_YEAR_START
    )
    baseline_scores = (
        connect_duckdb(sample_folder)
        .sql(
            f"""SELECT avg(label) FILTER (created_at < '{FISCAL_YEAR_START}') OVER (PARTITION BY batch_number), label
        FROM (SELECT *, (record_status <> 'P')::INT AS label FROM ledger_lines WHERE tier = 'ARCHIVE')
        QUALIFY created_at >= '{FISCAL_YEAR_START}'"""
        )
        .fetchall()
    )
    holdout_scores = collect_sorted(
        result.report.filter("line_set = 'TEST'"), "risk", "label"
    )

    assert len(holdout_scores) == len(baseline_scores)
    assert result.counts["quality"] == pytest.approx(
        compute_pairwise_auc(holdout_scores)
    )
    assert result.counts["quality"] > compute_pairwise_auc(baseline_scores)
    assert collect_sorted(
        estimates.predict_line_failure(spark, sample_folder)
    ) == collect_sorted(result.report)


def test_new_lines_are_scored_without_training_data(spark, tables):
    folder = tables(
        ledger_lines=[
            make_line(None, None, can_fy=None, document_ref=None, document_number=None)
        ]
    )
    assert collect_sorted(estimates.predict_line_failure(spark, folder)) == [
        (1, "NEW", None, 0.5)
    ]


def test_case_and_whitespace_variants_get_matching_pattern_label(spark, sample_folder):
    suggestions = estimates.suggest_card_labels(spark, sample_folder).collect()
    patterns = (
        connect_duckdb(sample_folder)
        .sql(
            "SELECT lookup_code, meaning FROM lookups WHERE lookup_type = 'CARD_LABEL'"
        )
        .fetchall()
    )
    is_correct = []
    for row in suggestions:
        normalized_message = re.sub(" +", " ", row.error_message)
        labels = {
            label
            for pattern, label in patterns
            if re.fullmatch(
                pattern.replace("%", ".*").replace("_", "."),
                normalized_message,
                re.I | re.S,
            )
        }
        if len(labels) == 1:
            is_correct.append(row.suggested_label in labels)
    assert len(is_correct) >= 20 and sum(is_correct) >= 0.95 * len(is_correct)
    assert all(0 <= row.confidence <= 1 for row in suggestions)


@pytest.mark.parametrize(
    ("examples", "label"),
    [(["PO 1 is not yet approved"], "Order unapproved"), ([], None)],
)
def test_suggestions_ignore_case_and_whitespace(spark, tables, examples, label):
    unlabelled = ["po 2 IS not yet approved", "Po 2 is\tnot  yet\nAPPROVED", "", "42"]
    requests = [
        {
            "record_status": "E",
            "error_message": message,
            "creation_date": datetime(2025, 1, 1),
        }
        for message in examples + unlabelled
    ]
    suggestions = {
        row[0]: row[1:]
        for row in collect_sorted(
            estimates.suggest_card_labels(spark, tables(card_changes=requests))
        )
    }
    assert (
        suggestions[unlabelled[0]]
        == suggestions[unlabelled[1]]
        == (1, label, label and 1.0)
    )
    assert suggestions[""] == suggestions["42"] == (1, label, label and 0.0)


def test_term_rarer_than_one_in_a_million_has_nonzero_weight(spark, tables):
    messages = spark.range(1_100_000).selectExpr(
        "IF(id = 0, 'rare', '') AS error_message", "array('Label') AS labels"
    )
    model = card_labels.fit(messages, Snapshot(spark, tables()).master)
    assert collect_sorted(model, "term", "weight > 0") == [("", False), ("rare", True)]
