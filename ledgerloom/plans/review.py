"""Jobs that train and save a model, then score with the saved model."""

import uuid
from datetime import date

from ledgerloom.models import card_labels, line_failure
from ledgerloom.plans.common import JobResult, load_master_data, with_audit_columns
from ledgerloom.settings import Run
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Append, Replace, Warehouse


def predict_line_failure(warehouse: Warehouse, run: Run, test_from: date) -> JobResult:
    """Train on archived lines before ``test_from``, then score later archived lines and new lines.

    The scores overwrite ``line_risks``. ``line_failure_models`` records the model path
    and the test AUC on the later archived lines.
    """
    model_path = f"{warehouse.root}/_models/line_failure-{uuid.uuid4().hex}"
    features = materialize(
        line_failure.build_line_features(warehouse.ledger(), test_from)
    )
    line_failure.fit(features, model_path)
    predictions = materialize(line_failure.score(features, model_path))
    test_auc = line_failure.compute_test_auc(predictions)
    model_metadata = warehouse.spark.sql(
        "SELECT :path AS model_path, :test_from AS test_from, CAST(:quality AS DOUBLE) AS quality",
        {"path": model_path, "test_from": test_from, "quality": test_auc},
    )
    changes = {
        "line_risks": Replace(predictions),
        "line_failure_models": Append(with_audit_columns(model_metadata, run)),
    }
    return JobResult(
        predictions,
        {**warehouse.publish("predict_line_failure", changes), "quality": test_auc},
    )


def suggest_card_labels(warehouse: Warehouse, run: Run) -> JobResult:
    """Retrain ``card_label_model`` and use it to rebuild ``card_label_suggestions`` for unlabeled messages."""
    master = load_master_data(warehouse, run)
    messages = materialize(
        card_labels.get_stuck_messages(warehouse.table("card_changes"), master)
    )
    counts = warehouse.publish(
        "fit_card_labels",
        {"card_label_model": Replace(card_labels.fit(messages, master))},
    )
    suggestions = card_labels.suggest_labels(
        messages, warehouse.table("card_label_model")
    )
    counts |= warehouse.publish(
        "suggest_card_labels", {"card_label_suggestions": Replace(suggestions)}
    )
    return JobResult(warehouse.table("card_label_suggestions"), counts)
