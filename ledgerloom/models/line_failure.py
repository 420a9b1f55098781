"""Predict billing line failures from archived outcomes.

All features are low-cardinality categoricals, so any number of lines aggregates to a small table of
*profiles* (distinct feature and label combinations) with counts. Fitting a logistic regression on
the count-weighted profiles is equivalent to fitting it on the individual lines.
"""

from datetime import date
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from ledgerloom.functions.fiscal import fiscal_year
from ledgerloom.functions.lines import IS_REVERSAL
from ledgerloom.functions.sql import to_column_map, first_label, lit, to_aliased_columns
from ledgerloom.operators.line_checks import MISSING
from ledgerloom.operators.scale import null_safe_join, measure

FEATURES = ["feeder", "entry", "magnitude", "year_lag", "doubt"]
HASH_BUCKETS = 1 << 14
PROFILES_PER_TASK = 500_000

_IS_MALFORMED = f"""(coalesce({", ".join(MISSING.values())}) IS NOT NULL OR reverse_code NOT IN ('1', '2')
    OR coalesce(amount, 0) <= 0 OR can_fy > {fiscal_year("created_at")})"""


def build_line_features(ledger: DataFrame, test_start_date: date) -> DataFrame:
    """Build the ``line_set``, ``label`` and features of each line used for training or scoring.

    Archived lines are TRAIN before ``test_start_date`` and TEST from then on; new lines are NEW. To
    avoid label leakage, features use only what the sender submitted, never a status or a reply.
    """
    document_key = ["doc_key", "file_name"]
    malformed_docs = (
        ledger.filter(_IS_MALFORMED)
        .groupBy(*document_key)
        .agg(*to_aliased_columns(in_doubt="count(*) > 0"))
    )
    label_expr = first_label(
        (None, "tier <> 'ARCHIVE'"),
        (1, "record_status IN ('E', 'R')"),
        (0, "record_status = 'P'"),
    )
    line_set_expr = first_label(
        ("NEW", "tier = 'INTERFACE' AND record_status = 'N'"),
        (None, "label IS NULL"),
        ("TRAIN", f"CAST(created_at AS DATE) < {lit(test_start_date)}"),
        otherwise="TEST",
    )
    line_features = ledger.selectExpr(
        "line_id",
        *document_key,
        f"{label_expr} AS label",
        f"{line_set_expr} AS line_set",
        "batch_number AS feeder",
        f"concat_ws(' ', tcode, IF({IS_REVERSAL}, 'reversed', NULL)) AS entry",
        "coalesce(CAST(floor(log10(abs(amount) + 1)) AS STRING), '') AS magnitude",
        f"CAST(greatest(least({fiscal_year('created_at')} - can_fy, 3), -1) AS STRING) AS year_lag",
    ).filter("line_set IS NOT NULL")
    malformed_doc_expr = "nvl2(in_doubt, 'document has a malformed line', 'none')"
    return (
        null_safe_join(line_features, malformed_docs, document_key, "left")
        .withColumns(to_column_map(doubt=malformed_doc_expr))
        .drop(*document_key, "in_doubt")
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=HASH_BUCKETS
    ).transform(df)


def fit(line_features: DataFrame, path: str) -> None:
    """Fit the model on the TRAIN lines and save it to ``path``, which must not already exist."""
    profile_counts = (
        line_features.filter("line_set = 'TRAIN'")
        .groupBy(*FEATURES, "label")
        .agg(*to_aliased_columns(weight="count(*)"))
    )
    profiles = measure(profile_counts, lines="coalesce(sum(weight), 0)")
    # One pseudo-observation per class keeps the fit well defined with no history or no failures.
    prior = line_features.sparkSession.range(0, 2, 1, 1).selectExpr(
        *(f"'?' AS {name}" for name in FEATURES), "id AS label", "1 AS weight"
    )
    # Fix the summation order so that training is reproducible.
    num_tasks = ceil((profiles.count + 1) / PROFILES_PER_TASK)
    examples = (
        profiles.rows.unionByName(prior)
        .repartition(num_tasks, *FEATURES)
        .sortWithinPartitions(*FEATURES, "label")
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / (profiles.figures["lines"] + 2),
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    estimator.fit(_hash_features(examples)).save(path)


def score(line_features: DataFrame, path: str) -> DataFrame:
    """Predict the failure probability (``risk``) of each TEST and NEW line using the model at ``path``."""
    predictions = LogisticRegressionModel.load(path).transform(
        _hash_features(line_features.filter("line_set <> 'TRAIN'"))
    )
    return predictions.withColumn("chances", vector_to_array("probability")).selectExpr(
        "line_id", "line_set", "label", "round(chances[1], 8) AS risk"
    )


def compute_test_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC on the TEST lines, or None if either class (failed or posted) is missing."""
    outcome_counts = (
        predictions.filter("line_set = 'TEST'")
        .groupBy("risk", "label")
        .agg(*to_aliased_columns(weight="count(*)"))
    )
    outcomes = measure(outcome_counts, both="min(label) < max(label)")
    if not outcomes.figures["both"]:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="weight", numBins=0
    ).evaluate(outcomes.rows)
