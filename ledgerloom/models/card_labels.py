"""Suggest labels for card errors that match no pattern, using pattern-labeled errors as training data.

The model is a table of term weights per label. A term has a high weight if it is common in one
label's messages and rare in the others. Each message is assigned the label with the highest total
weight, so noise around the discriminative terms does not affect the result. Weights are summed as
decimals to keep scores and suggestions deterministic.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, lit, to_aliased_columns
from ledgerloom.operators.cards import IS_STUCK, with_labels
from ledgerloom.operators.master_data import MasterData
from ledgerloom.operators.scale import null_safe_join, measure

# Weights are normalized so that a label's training messages average this score for that label.
FULL_SCORE = 1_000_000

_DECIMAL_TYPE = "DECIMAL(38,18)"
_LOWER_CASE = f"translate(error_message, '{ascii_uppercase}', '{ascii_lowercase}')"
_LETTERS = lit(r"\p{L}+")
_WORDS = f"regexp_extract_all({_LOWER_CASE}, {_LETTERS}, 0)"
# Unigrams, bigrams, and an empty term shared by every message.
_TERMS = "array_distinct(array('') || words || transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1))))"


def get_stuck_messages(changes: DataFrame, master: MasterData) -> DataFrame:
    """Return the distinct error messages of stuck requests, with their ``request_count`` and pattern ``labels``."""
    message_counts = (
        changes.filter(f"{IS_STUCK} AND error_message IS NOT NULL")
        .groupBy("error_message")
        .agg(*to_aliased_columns(request_count="count(*)"))
    )
    return with_labels(message_counts, master)


def _explode_terms(messages: DataFrame, *passthrough_exprs: str) -> DataFrame:
    return messages.selectExpr(*passthrough_exprs, f"{_WORDS} AS words").selectExpr(
        "* EXCEPT (words)", f"explode({_TERMS}) AS term"
    )


def fit(messages: DataFrame, master: MasterData) -> DataFrame:
    """Compute a ``weight`` per ``term`` and ``label`` from the messages that have exactly one label."""
    examples = messages.withColumns(
        to_column_map(labels="array_compact(labels)")
    ).filter("array_size(labels) = 1")
    term_counts = (
        _explode_terms(examples, "labels[0] AS label")
        .groupBy("term", "label")
        .agg(*to_aliased_columns(messages="count(*)"))
    )
    label_counts = examples.groupBy(*to_aliased_columns(label="labels[0]")).agg(
        *to_aliased_columns(examples="count(*)")
    )
    raw_weights = (
        master.attach(term_counts, label_counts, "label")
        .withColumns(
            to_column_map(share=f"CAST(messages / examples AS {_DECIMAL_TYPE})")
        )
        .withColumns(
            to_column_map(
                weight="IF(term = '', 0, pow(share, 2) / sum(share) OVER (PARTITION BY term))"
            )
        )
    )
    mean_scores = raw_weights.groupBy("label").agg(
        *to_aliased_columns(typical=f"sum(CAST(weight * share AS {_DECIMAL_TYPE}))")
    )
    weight_expr = f"CAST(coalesce(try_divide(weight * {FULL_SCORE}, typical), 0) AS {_DECIMAL_TYPE}) AS weight"
    return master.attach(raw_weights, mean_scores, "label").selectExpr(
        "term", "label", "examples", weight_expr
    )


def suggest_labels(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Return a ``suggested_label`` and ``confidence`` for each message that matches no pattern.

    Confidence is the label's normalized score, capped at 1, times its share of all label scores.
    Messages with no known terms fall back to the most frequent label with zero confidence.
    """
    unlabeled_messages = messages.filter("array_size(labels) = 0").withColumns(
        to_column_map(digest="sha2(error_message, 256)")
    )
    weights = measure(model)
    top_labels = (
        weights.attach(
            _explode_terms(unlabeled_messages, "digest"),
            weights.rows,
            ["term"],
            spread_by="digest",
        )
        .groupBy("digest", "label", "examples")
        .agg(*to_aliased_columns(score="sum(weight)"))
        .groupBy("digest")
        .agg(
            *to_aliased_columns(
                best="max(struct(double(score) AS score, examples, label))",
                scores="double(sum(score))",
            )
        )
    )
    return null_safe_join(
        unlabeled_messages, top_labels, ["digest"], "left"
    ).selectExpr(
        "error_message",
        "request_count",
        "best.label AS suggested_label",
        f"round(least(best.score / {FULL_SCORE}, 1) * best.score / greatest(scores, 1), 4) AS confidence",
    )
