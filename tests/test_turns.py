"""Evaluating a chain of lines in segments finds the same failures as a single pass, with work linear in its length."""

from collections import Counter
from itertools import groupby
from operator import itemgetter
from random import Random
from types import SimpleNamespace

import pytest

from ledgerloom.operators import turns
from ledgerloom.settings import DEFAULT_CODES
from tests.support.tables import collect_sorted

# Leave room between consecutive line IDs for file-closing and no-op steps.
LINE_ID_SPACING = 16


def make_payment(
    file_name, amount, margin, status="N", tcode="181", year=2025, exact=False
):
    return SimpleNamespace(**locals())


def group_by_file(lines):
    return [
        list(group)
        for _, group in groupby(
            enumerate(lines), lambda indexed_line: indexed_line[1].file_name
        )
    ]


def is_uneven(file_lines):
    totals_by_tcode = Counter()
    for _, line in file_lines:
        totals_by_tcode[line.tcode] += line.amount
    return len(set(totals_by_tcode.values())) > 1


def simulate_sequential_failures(chains):
    for chain_id, lines in enumerate(chains):
        paid = 0
        for file_lines in group_by_file(lines):
            failed_amount, failed_years = 0, set()
            for index, line in file_lines:
                margin = line.margin - paid + failed_amount
                fails_check = line.status != "E" and (
                    margin != 0 if line.exact else margin < 0
                )
                if fails_check:
                    yield chain_id, index
                if fails_check or line.status == "E":
                    failed_amount, failed_years = (
                        failed_amount + line.amount,
                        failed_years | {line.year},
                    )
            valid_lines = [
                line for _, line in file_lines if line.year not in failed_years
            ]
            is_checked = (
                any(line.status == "N" for line in valid_lines)
                and min(line.tcode for line in valid_lines) != "132"
            )
            paid += (
                0
                if is_checked and is_uneven(file_lines)
                else sum(line.amount for line in valid_lines)
            )


def pad_steps(rows, steps_per_segment):
    """Insert no-op steps so that each six-step segment holds at most `steps_per_segment[chain_id]` real steps."""
    for chain_id, chain_rows in groupby(rows, itemgetter(0)):
        for count, row in enumerate(chain_rows, 1):
            padding = (
                0
                if count % steps_per_segment[chain_id]
                else 6 - steps_per_segment[chain_id]
            )
            yield from [
                row,
                *(
                    (chain_id, row[1] + n + 1, None, row[3], False, [], [])
                    for n in range(padding)
                ),
            ]


def make_steps_df(spark, chains, steps_per_segment=None):
    rows = []
    for chain_id, file_lines in (
        (i, group) for i, lines in enumerate(chains) for group in group_by_file(lines)
    ):
        for index, line in file_lines:
            checks = (
                []
                if line.status == "E"
                else [("TXN015", line.margin, [("paid", -1)], line.exact, True)]
            )
            deltas = [("paid", line.amount), (str(line.year), 1)]
            rows.append(
                (
                    chain_id,
                    LINE_ID_SPACING * index,
                    None,
                    line.file_name,
                    line.status == "E",
                    checks,
                    deltas,
                )
            )
        years = {line.year for _, line in file_lines} - {
            line.year for _, line in file_lines if line.status == "E"
        }
        postings = [
            (
                any(x.status == "N" for x in group),
                min(x.tcode for x in group),
                [("paid", sum(x.amount for x in group))],
            )
            for group in (
                [line for _, line in file_lines if line.year == year] for year in years
            )
        ]
        checks = [(None, 0, [(str(year), 1)], False, True) for year in years]
        rows.append(
            (
                chain_id,
                LINE_ID_SPACING * index + 8,
                (is_uneven(file_lines), postings),
                line.file_name,
                None,
                checks,
                None,
            )
        )
    columns = ", ".join(
        f"{name} {dtype.replace(turns.AMOUNT, 'INT')}"
        for name, dtype in turns.STEP_SCHEMA.items()
    )
    df = spark.createDataFrame(
        list(pad_steps(rows, steps_per_segment)) if steps_per_segment else rows,
        f"chain INT, {columns}",
    ).coalesce(2)
    return turns.as_steps(df, **{name: name for name in turns.STEP_SCHEMA})


def collect_failures(failures):
    return collect_sorted(failures, "chain", f"line_id DIV {LINE_ID_SPACING}")


@pytest.fixture
def in_stretches(spark, monkeypatch):
    """Return a runner that reports the failed lines and the number of segments re-evaluated in each later pass."""
    original_measure, rerun_counts = turns.measure, []

    def measure_spy(*args, **aggregates):
        initial_states = original_measure(*args, **aggregates)
        rerun_counts.extend([initial_states.count] * bool(initial_states.count))
        return initial_states

    def run(chains, segment_size, steps_per_segment=None):
        failures = turns.evaluate_steps_in_segments(
            make_steps_df(spark, chains, steps_per_segment), DEFAULT_CODES, segment_size
        )
        return collect_failures(failures), rerun_counts

    monkeypatch.setattr(turns, "measure", measure_spy)
    return run


def generate_chain(rng):
    def random_payment():
        attributes = (
            rng.choice("NNNVE"),
            rng.choice(["181", "181", "191", "132"]),
            rng.choice([2024, 2025]),
        )
        return make_payment(
            rng.choice("abcdef"),
            rng.randint(-2, 6),
            rng.randint(-6, 15),
            *attributes,
            rng.random() < 0.25,
        )

    return sorted(
        (random_payment() for _ in range(rng.randint(1, 30))),
        key=lambda line: line.file_name,
    )


def test_segmented_evaluation_matches_single_pass(spark, in_stretches):
    chains = [generate_chain(Random(seed)) for seed in range(300)]
    expected = list(simulate_sequential_failures(chains))
    assert (
        collect_failures(
            turns.evaluate_steps(make_steps_df(spark, chains), DEFAULT_CODES)
        )
        == expected
    )
    steps_per_segment = [1, 2, 3, 4, 5, 6] * 50
    failures, rerun_counts = in_stretches(chains, 6, steps_per_segment)
    segment_counts = [
        -(-(len(lines) + len(group_by_file(lines))) // size)
        for lines, size in zip(chains, steps_per_segment)
    ]
    assert failures == expected
    assert len(rerun_counts) < max(segment_counts) and sum(rerun_counts) <= 2 * sum(
        segment_counts
    )


def test_long_overdrawn_document_converges_in_few_passes(in_stretches):
    failures, rerun_counts = in_stretches(
        [[make_payment("a", 10, margin=-40_005)] * 10_000], 300
    )
    assert failures == [(0, index) for index in range(4001)]
    assert len(rerun_counts) <= 2


def test_many_files_exhausting_one_obligation_converge_in_few_passes(in_stretches):
    failures, rerun_counts = in_stretches(
        [[make_payment(f"file{n}", 10, margin=4000) for n in range(1000)]], 20
    )
    assert failures == [(0, index) for index in range(401, 1000)]
    assert len(rerun_counts) <= 4


def test_document_near_balance_limit_averages_at_most_three_evaluations_per_segment(
    in_stretches,
):
    rng = Random(1)
    amounts = [rng.randrange(-60, 100) for _ in range(1000)]
    chains = [
        [
            make_payment(f"file{n}", amount, margin=50 - amount)
            for n, amount in enumerate(amounts)
        ]
    ]
    failures, rerun_counts = in_stretches(chains, 50)
    assert (
        failures == list(simulate_sequential_failures(chains))
        and 100 < len(failures) < 900
    )
    assert len(rerun_counts) > 2 and sum(rerun_counts) <= 2 * 40
