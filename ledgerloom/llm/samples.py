"""Size-limited stratified samples of labelled documents for training the classifiers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerloom.functions.sql import to_column_map, to_aliased_columns
from ledgerloom.llm.frames import TEXT

_SAMPLE_HASH_RANGE = 1 << 48
# Maximum size of a UTF-8 encoded character.
_MAX_BYTES_PER_CHAR = 4


@dataclass(frozen=True)
class SampleLimit:
    """Maximum size of a training sample, in documents and in bytes of text."""

    documents: int = 4000
    text_bytes: int = 8 << 20


def draw_sample(docs: DataFrame, labels: DataFrame, bound: SampleLimit) -> pa.Table:
    """Return ``text`` and ``label`` for a deterministic stratified sample, selected by a hash of the document id.

    ``labels`` has columns ``doc_id`` and ``label``. ``bound`` is split evenly across labels; a ``ValueError``
    is raised if it cannot fit one document per label. Documents with a null id, a null label or no text are
    excluded. Texts are not truncated unless none sampled for a label fits its quota; then a prefix of one is used.
    """
    labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    max_labels = min(bound.documents, bound.text_bytes // _MAX_BYTES_PER_CHAR)
    label_counts = labels.groupBy("label").count().limit(max_labels + 1).toArrow()
    if len(label_counts) > max_labels:
        raise ValueError(
            f"{bound} has no room for more than {max_labels} labels; pass a larger bound"
        )
    doc_quota, byte_quota = (
        total // max(len(label_counts), 1)
        for total in (bound.documents, bound.text_bytes)
    )

    # Downsample each label to about twice its quota to keep window partitions small for frequent labels.
    downsampled = (
        labels.join(broadcast(docs.sparkSession.createDataFrame(label_counts)), "label")
        .withColumns(
            to_column_map(
                draw=f"pmod(xxhash64(doc_id), {_SAMPLE_HASH_RANGE}) / {_SAMPLE_HASH_RANGE}"
            )
        )
        .filter(f"draw * count < {2 * doc_quota + 20}")
        .distinct()
    )
    sample_rank = to_column_map(
        turn="row_number() OVER (PARTITION BY label ORDER BY draw, doc_id)"
    )
    sampled_ids = (
        downsampled.withColumns(sample_rank)
        .filter(f"turn <= {doc_quota}")
        .select("doc_id", "label", "turn")
    )
    grouped_texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("label", "turn")
    )
    fits_quota = f"octet_length(text) <= {byte_quota}"
    candidates = (
        grouped_texts.agg(*to_aliased_columns(text=f"min({TEXT})"))
        .filter("text <> ''")
        .withColumns(
            to_column_map(
                choice=f"row_number() OVER (PARTITION BY label ORDER BY {fits_quota} DESC, turn)"
            )
        )
        .filter(f"{fits_quota} OR choice = 1")
        .withColumns(
            to_column_map(
                text=f"IF({fits_quota}, text, left(text, {byte_quota // _MAX_BYTES_PER_CHAR}))"
            )
        )
    )
    cumulative_bytes = to_column_map(
        used="sum(octet_length(text)) OVER (PARTITION BY label ORDER BY turn)"
    )
    sample = (
        candidates.withColumns(cumulative_bytes)
        .filter(f"used <= {byte_quota}")
        .toArrow()
    )
    return sample.sort_by([("label", "ascending"), ("turn", "ascending")]).select(
        ["text", "label"]
    )
