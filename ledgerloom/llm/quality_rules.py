"""Quality rules that measure how far a document deviates from typical text in a language.

Each language has a reference profile of two corpus-wide histograms: one of character classes, and one
of its most common words plus a bin for all others. A document's histograms are compared with these by
Jensen-Shannon distance, which ranges from 0 for identical to 1 for disjoint distributions.
"""

import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.functions.sql import to_column_map, first_label, to_aliased_columns
from ledgerloom.llm.arrays import (
    RollingHash,
    Texts,
    Words,
    build_byte_table,
    dictionary_encode,
    combine,
    range_mask,
    group_sums,
    mix64,
    counts_to_group_ids,
    to_struct_array,
)
from ledgerloom.llm.frames import annotate, flat_map_documents, store
from ledgerloom.operators.scale import measure

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "emphasis",
    "symbol",
    "control",
)

_PUNCTUATION = ".,;:'\"()-–—‘’“”„«»。、，"
_SYMBOL_BYTES = build_byte_table(*((value, value) for value in b"#*$%&|<>"))
_CLASS_BY_UNICODE_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "symbol",
    "S": "symbol",
}
_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    nearest_lang STRING, char_distance DOUBLE, word_distance DOUBLE"""


@dataclass(frozen=True)
class LanguageProfile:
    """Reference character class and word frequencies for one language.

    ``word_counts`` has one count per entry in ``words``, followed by the total for all other words.
    Only an ``established`` profile is applied to documents that are not labelled with its ``lang``.
    """

    lang: str
    class_counts: np.ndarray
    words: tuple[str, ...]
    word_counts: np.ndarray
    established: bool = True


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    To allow for sampling noise in short texts, each squared distance may exceed its squared
    threshold by ``noise / n_words``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    char_distance: float = 0.22
    char_noise: float = 1.0
    word_distance: float = 0.3
    word_noise: float = 6.0


def _character_class(point: int) -> int:
    character = chr(point)
    overrides = {
        "space": character.isspace(),
        "capital": character.isupper(),
        "punctuation": character in _PUNCTUATION,
        "emphasis": character in "!?¡¿！？",
    }
    default_class = _CLASS_BY_UNICODE_CATEGORY.get(
        unicodedata.category(character)[0], "control"
    )
    return CHARACTER_CLASSES.index(
        next((name for name, matches in overrides.items() if matches), default_class)
    )


def _histograms(
    row_idx: np.ndarray, bins: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        row_idx * num_bins + bins, minlength=num_rows * num_bins
    ).reshape(num_rows, num_bins)


def _count_character_classes(texts: Texts) -> np.ndarray:
    code_points, offsets = texts.code_points()
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = list(
        map(_character_class, distinct_code_points)
    )
    return _histograms(
        counts_to_group_ids(np.diff(offsets)),
        class_lookup[code_points],
        len(offsets) - 1,
        len(CHARACTER_CLASSES),
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION)).cast(pa.string())


def _count_by_language(texts: pa.Array, langs: pa.Array) -> pa.StructArray:
    """Pre-aggregate one batch by language: word and character class counts, total words, and non-blank texts."""
    partial_counts = []
    for lang in pc.unique(langs):
        words = Words.of(texts.filter(pc.equal(langs, lang)))
        word_counts = pc.value_counts(words.strings())
        for kind, terms, counts in (
            (
                "word",
                _normalize_words(word_counts.field("values")),
                word_counts.field("counts"),
            ),
            (
                "class",
                pa.array(CHARACTER_CLASSES),
                _count_character_classes(words.texts).sum(axis=0),
            ),
            (
                "total",
                pa.array(["words", "texts"]),
                pa.array([len(words), np.count_nonzero(words.counts)]),
            ),
        ):
            partial_counts.append(
                to_struct_array(
                    lang=pa.repeat(lang, len(terms)),
                    kind=pa.repeat(kind, len(terms)),
                    term=terms,
                    n=counts,
                )
            )
    return pa.concat_arrays(partial_counts)


def build_language_profiles(
    docs: DataFrame,
    common_words: int = 30,
    min_texts: int = 10,
    min_share: float = 0.001,
) -> list[LanguageProfile]:
    """Build a profile for every ``lang`` with at least one word, using exact counts over all its documents.

    A profile is established if it covers at least ``min_texts`` non-blank texts and ``min_share`` of
    all non-blank texts, so a few mislabelled rows cannot let other low-quality text pass. Documents
    with a null ``lang`` are ignored. Frequency ties go to the word that sorts first.

    Raises ``ValueError`` if the profiles are too large to broadcast (about 15,000 distinct labels).
    """
    schema = "lang STRING, kind STRING, term STRING, n BIGINT"
    partial_counts_df = flat_map_documents(
        docs.filter("lang IS NOT NULL"),
        _count_by_language,
        schema,
        col("lang").cast("string"),
        batch_bytes=4 << 20,
    )
    totals_df = partial_counts_df.groupBy("lang", "kind", "term").agg(
        *to_aliased_columns(n="sum(n)")
    )
    rank = to_column_map(
        rank="row_number() OVER (PARTITION BY lang, kind ORDER BY n DESC, term)"
    )
    top_terms = measure(
        totals_df.withColumns(rank).filter(
            f"rank <= {max(common_words, len(CHARACTER_CLASSES))}"
        ),
        store,
    )
    if not top_terms.is_small:
        raise ValueError(
            f"The references would take {top_terms.total_bytes} bytes; does lang name languages?"
        )

    counts: dict[str, dict[str, dict[str, int]]] = {}
    for row in sorted(top_terms.rows.collect(), key=lambda row: row.rank):
        counts.setdefault(row.lang, {}).setdefault(row.kind, {})[row.term] = row.n
    references = []
    min_support = max(
        min_texts,
        min_share
        * sum(lang_counts["total"]["texts"] for lang_counts in counts.values()),
    )
    for lang, lang_counts in sorted(
        item for item in counts.items() if "word" in item[1]
    ):
        top_words, top_counts = zip(*list(lang_counts["word"].items())[:common_words])
        class_counts = np.array(
            [lang_counts["class"][name] for name in CHARACTER_CLASSES]
        )
        word_counts = np.array(
            [*top_counts, lang_counts["total"]["words"] - sum(top_counts)]
        )
        references.append(
            LanguageProfile(
                lang,
                class_counts,
                top_words,
                word_counts,
                lang_counts["total"]["texts"] >= min_support,
            )
        )
    return references


def jensen_shannon_distance(
    counts: np.ndarray, reference_counts: np.ndarray
) -> np.ndarray:
    """Return the Jensen-Shannon distance between each row of ``counts`` and ``reference_counts``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference_counts / reference_counts.sum()
    return np.sqrt((entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2).clip(0, 1))


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    lines = pc.split_pattern(texts.strings(), "\n")
    codes, distinct_lines = dictionary_encode(lines.flatten())
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy()[codes] > 0
    )
    text_idx = lines.value_parent_indices().to_numpy()[has_word]
    first_occurrences = np.unique(
        text_idx * len(distinct_lines) + codes[has_word], return_index=True
    )[1]
    return np.bincount(np.delete(text_idx, first_occurrences), minlength=len(lines))


def _count_repeated_words(words: Words, codes: np.ndarray) -> np.ndarray:
    text_idx, starts = words.windows(3)
    trigram_ids, _ = dictionary_encode(
        combine(text_idx, RollingHash(mix64(codes + 1)).at(starts, 3))
    )
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    return group_sums(range_mask(starts, starts + 3, len(words)), words.bounds)


def _compute_quality_metrics(
    references: list[LanguageProfile], texts: pa.Array, labels: pa.Array
) -> pa.StructArray:
    words = Words.of(texts)
    nearest_idx = np.zeros(len(texts), np.int64)
    codes, vocabulary = dictionary_encode(words.strings())
    class_counts = _count_character_classes(words.texts)
    best_distances = np.full((2, len(texts)), np.inf)

    reference_words = pa.array(
        sorted({word for reference in references for word in reference.words}),
        pa.string(),
    )
    word_idx = (
        pc.index_in(_normalize_words(vocabulary), reference_words)
        .fill_null(-1)
        .to_numpy()[codes]
    )
    text_idx = counts_to_group_ids(words.counts)[word_idx >= 0]
    word_idx = word_idx[word_idx >= 0]
    for i, reference in enumerate(references):
        bins = (
            pc.index_in(reference_words, pa.array(reference.words))
            .fill_null(len(reference.words))
            .to_numpy()
        )
        word_counts = _histograms(
            text_idx, bins[word_idx], len(texts), len(reference.word_counts)
        )
        word_counts[:, -1] = words.counts - word_counts[:, :-1].sum(axis=1)
        distances = np.stack(
            [
                jensen_shannon_distance(class_counts, reference.class_counts),
                jensen_shannon_distance(word_counts, reference.word_counts),
            ]
        )
        is_eligible = reference.established or pc.equal(
            labels, reference.lang
        ).fill_null(False).to_numpy(False)
        is_closer = (distances.sum(axis=0) < best_distances.sum(axis=0)) & is_eligible
        nearest_idx[is_closer], best_distances[:, is_closer] = (
            i,
            distances[:, is_closer],
        )
    null_mask = (words.counts == 0) | np.isinf(best_distances[0])

    langs = pa.array([reference.lang for reference in references], pa.string())
    whitespace_counts = np.diff(words.texts.bounds) - group_sums(
        words.stops - words.starts, words.bounds
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=class_counts.sum(axis=1) - whitespace_counts,
        n_symbols=np.diff(
            np.searchsorted(
                np.flatnonzero(words.texts.flags(_SYMBOL_BYTES)), words.texts.bounds
            )
        ),
        n_dup_lines=_count_duplicate_lines(words.texts),
        n_repeat_words=_count_repeated_words(words, codes),
        nearest_lang=langs.take(pa.array(nearest_idx, mask=null_mask)),
        char_distance=pa.array(best_distances[0], mask=null_mask),
        word_distance=pa.array(best_distances[1], mask=null_mask),
    )


def apply_quality_rules(
    docs: DataFrame,
    references: list[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts, distances, the first ``failed_rule`` (if any) and ``kept`` without a shuffle.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once).

    ``char_distance`` and ``word_distance`` are measured against ``nearest_lang``, the eligible profile
    that minimizes their sum, with ties going to the first listed. A profile is eligible if it is
    established or matches the document's ``lang``, so a wrong, null or missing label is not penalized.
    All three columns are null if the text is null or blank (which fails as ``too_short``), or if no
    profile is eligible, in which case only the count-based rules apply.
    """

    def exceeds_threshold(distance_col: str, threshold: float, noise: float) -> str:
        return (
            f"pow({distance_col}, 2) > {threshold**2}D + try_divide({noise}D, n_words)"
        )

    failed_rule = first_label(
        ("too_short", f"n_words < {thresholds.min_words}"),
        (
            "repetitive",
            f"100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words",
        ),
        (
            "odd_characters",
            exceeds_threshold(
                "char_distance", thresholds.char_distance, thresholds.char_noise
            ),
        ),
        (
            "odd_words",
            exceeds_threshold(
                "word_distance", thresholds.word_distance, thresholds.word_noise
            ),
        ),
    )
    lang_col = (col("lang") if "lang" in docs.columns else lit(None)).cast("string")
    metrics_df = annotate(
        docs, partial(_compute_quality_metrics, references), _SCHEMA, lang_col
    )
    return metrics_df.withColumns(
        to_column_map(failed_rule=failed_rule, kept=f"({failed_rule}) IS NULL")
    )
