"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language from its prefixes, suffixes, character n-grams and lexicon
membership. Learned transition weights link adjacent words, and forward-backward computes each word's
posterior over languages (Lafferty, McCallum and Pereira, 2001). Labels are per document, so
code-switched training text is synthesized by concatenating runs of words from different documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm import broadcast
from ledgerloom.llm.arrays import (
    Texts,
    Words,
    counts_to_offsets,
    build_byte_table,
    dictionary_encode,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    to_struct_array,
)
from ledgerloom.llm.frames import TEXT, annotate
from ledgerloom.llm.samples import SampleLimit, draw_sample
from ledgerloom.llm.spans import SPANS_TYPE, spans_from_byte_ranges

UNDETERMINED = "und"

_LETTER_BYTES = build_byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_LEXICON_WORDS = 500

_SEQUENCES_PER_STEP = 128
_SEQUENCE_WORDS = 48
_MEAN_RUN_WORDS = 24
_LEARNING_RATE = 0.15

# Sparse features as parallel arrays: word indices and hashed feature indices into the weights.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Tokens:
    """The words of a batch that contain at least one letter.

    ``numbers`` holds their indices in ``words``, and ``codes`` their indices in the lowercase ``vocabulary``.
    """

    words: Words
    numbers: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = Words.of(texts, _LETTER_BYTES)
        codes, surface_forms = dictionary_encode(words.strings())
        lowercase_codes, vocabulary = dictionary_encode(pc.utf8_lower(surface_forms))
        word_indices = np.flatnonzero(
            pc.match_substring_regex(surface_forms, r"\pL").to_numpy(
                zero_copy_only=False
            )[codes]
        )
        return cls(
            words, word_indices, lowercase_codes[codes[word_indices]], vocabulary
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.numbers, self.words.bounds))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. For each ``lexicon`` word, ``listed_by`` is a hash of the set of languages that list it."""

    languages: tuple[str, ...]
    lexicon: pa.Array
    listed_by: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> Iterator[Features]:
        def hash_features(values: np.ndarray, family: int) -> np.ndarray:
            return (
                (values + np.uint32(family << 24)) * np.uint32(0x9E3779B1)
            ) >> np.uint32(32 - _FEATURE_BITS)

        code_points, offsets = Texts.of(vocabulary).code_points()
        lengths = np.diff(offsets)
        word_ids = counts_to_group_ids(lengths)
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
        for size in range(1, _MAX_AFFIX_LENGTH + 1):
            ngram_hashes = (ngram_hashes[:-1] ^ code_points[size - 1 :]) * np.uint32(
                0x01000193
            )
            if size <= _MAX_NGRAM_LENGTH:
                within_word = np.flatnonzero(
                    word_ids[: len(ngram_hashes)] == word_ids[size - 1 :]
                )
                yield word_ids[within_word], hash_features(ngram_hashes[within_word], 0)
            long_enough = np.flatnonzero(lengths >= size)
            yield long_enough, hash_features(ngram_hashes[offsets[long_enough]], 1)
            yield long_enough, hash_features(
                ngram_hashes[offsets[long_enough + 1] - size], 2
            )
        lexicon_indices = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        in_lexicon = np.flatnonzero(lexicon_indices >= 0)
        yield in_lexicon, hash_features(self.listed_by[lexicon_indices[in_lexicon]], 3)

    def potentials(self, features: Iterable[Features], words: int) -> np.ndarray:
        """Return the exponentiated score per word and language, scaled so that each word's maximum is 1."""
        scores = np.zeros((len(self.languages), words))
        for word_ids, feature_ids in features:
            for score, weights in zip(scores, self.weights):
                score += np.bincount(word_ids, weights.take(feature_ids), words)
        return np.ascontiguousarray(
            np.exp(np.maximum(scores - scores.max(axis=0), -30)).T, np.float32
        )


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward messages of concatenated sequences, each row up to a scale factor.

    Rows are packed by position, longest sequence first, so each step is vectorized across all sequences.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    position = concat_ranges(0, lengths)
    step_offsets = counts_to_offsets(np.bincount(position))
    packed_indices = step_offsets[position] + np.repeat(rank, lengths)
    packed = np.empty_like(potentials)
    packed[packed_indices] = potentials
    forward = packed.copy()
    backward = np.ones_like(packed)
    exp_transitions = np.exp(transitions).astype(packed.dtype)
    ones = np.ones((len(transitions), 1), packed.dtype)

    spans = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            step_offsets[2:].tolist(),
        )
    )
    for prev_start, start, stop in spans:
        incoming = forward[prev_start : prev_start + stop - start] @ exp_transitions
        forward[start:stop] *= incoming / (incoming @ ones)
    for prev_start, start, stop in reversed(spans):
        outgoing = (packed[start:stop] * backward[start:stop]) @ exp_transitions.T
        backward[prev_start : prev_start + stop - start] = outgoing / (outgoing @ ones)
    return forward.take(packed_indices, axis=0), backward.take(packed_indices, axis=0)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1), rows.dtype))


def _build_lexicon(
    tokens: _Tokens, labels: np.ndarray, n_languages: int
) -> tuple[pa.Array, np.ndarray]:
    """Build a lexicon from each language's most frequent words, requiring at least two occurrences."""
    listed_by = np.zeros(len(tokens.vocabulary), np.uint32)
    for language, language_hash in enumerate(
        mix64(np.arange(1, n_languages + 1)).astype(np.uint32)
    ):
        codes, counts = np.unique(tokens.codes[labels == language], return_counts=True)
        top = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        listed_by[codes[top[counts[top] > 1]]] ^= language_hash
    in_lexicon = np.flatnonzero(listed_by)
    return tokens.vocabulary.take(in_lexicon), listed_by[in_lexicon]


def _sample_token_runs(counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample the token indices for one training step, as runs with a random document, offset and length."""
    batch_size = _SEQUENCES_PER_STEP * _SEQUENCE_WORDS
    doc_indices = rng.choice(np.flatnonzero(counts), batch_size)
    starts = rng.integers(counts[doc_indices])
    lengths = np.minimum(
        rng.geometric(1 / _MEAN_RUN_WORDS, batch_size), counts[doc_indices] - starts
    )
    return concat_ranges(counts_to_offsets(counts)[doc_indices] + starts, lengths)[
        :batch_size
    ]


def _compute_gradients(
    model: LanguageModel, words: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight and transition gradients of the negative log-likelihood (expected minus observed counts)."""
    codes, vocabulary = dictionary_encode(words)
    features = list(model.features(vocabulary))
    potentials = model.potentials(features, len(vocabulary))[codes]
    forward, backward = forward_backward(
        potentials, np.full(_SEQUENCES_PER_STEP, _SEQUENCE_WORDS), model.transitions
    )
    one_hot = np.eye(len(model.languages), dtype=np.float32)[labels]

    word_ids, feature_ids = map(np.concatenate, zip(*features))
    errors = (
        np.bincount(codes, error)
        for error in (_normalize_rows(forward * backward) - one_hot).T
    )
    weight_gradients = np.stack(
        [
            np.bincount(feature_ids, error[word_ids], 1 << _FEATURE_BITS)
            for error in errors
        ]
    )

    non_initial = np.flatnonzero(np.arange(len(labels)) % _SEQUENCE_WORDS)
    exp_transitions = np.exp(model.transitions)
    source = forward[non_initial - 1]
    target = (potentials * backward)[non_initial]
    expected = exp_transitions * (
        source.T
        @ (target / ((source @ exp_transitions) * target).sum(axis=1, keepdims=True))
    )
    return (
        weight_gradients,
        expected - one_hot[non_initial - 1].T @ one_hot[non_initial],
    )


def fit_language_model(
    docs: DataFrame, sample_limit: SampleLimit = SampleLimit(), steps: int = 40
) -> LanguageModel:
    """Fit the CRF with AdaGrad on a sample of the documents that have a ``lang``, capped by ``sample_limit``.

    If none of them contains a letter, the model has no languages and predicts ``und`` for every text.
    """
    # Filter before sampling: a language's quota may be a single document, which must contain words.
    docs_with_letters = docs.filter(rf"{TEXT} RLIKE '\\p{{L}}'")
    sample = draw_sample(
        docs_with_letters,
        docs_with_letters.selectExpr("doc_id", "CAST(lang AS STRING) AS label"),
        sample_limit,
    )
    tokens = _Tokens.of(sample["text"].combine_chunks())
    counts = tokens.counts
    labels, languages = dictionary_encode(
        sample["label"].combine_chunks().take(counts_to_group_ids(counts))
    )
    parameters = np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32), np.zeros(
        (len(languages),) * 2
    )
    model = LanguageModel(
        tuple(languages.to_pylist()),
        *_build_lexicon(tokens, labels, len(languages)),
        *parameters,
    )

    rng = np.random.default_rng(0)
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    # A word has dozens of features but only one transition, so transitions use a higher learning rate.
    learning_rates = _LEARNING_RATE, 5 * _LEARNING_RATE
    for _ in range(steps if model.languages else 0):
        batch_indices = _sample_token_runs(counts, rng)
        gradients = _compute_gradients(
            model,
            tokens.vocabulary.take(tokens.codes[batch_indices]),
            labels[batch_indices],
        )
        for parameter, accumulator, learning_rate, gradient in zip(
            parameters, accumulators, learning_rates, gradients
        ):
            accumulator += gradient**2
            parameter -= learning_rate * gradient / np.sqrt(accumulator)
    return model


def predict_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    """Compute the output columns of :func:`identify_languages` for one batch."""
    tokens = _Tokens.of(texts if model.languages else pa.nulls(len(texts), pa.string()))
    counts = tokens.counts
    language_names = pa.array([*model.languages, UNDETERMINED])
    posteriors = np.zeros((0, 1))
    if len(tokens.codes):
        potentials = model.potentials(
            model.features(tokens.vocabulary), len(tokens.vocabulary)
        )
        forward, backward = forward_backward(
            potentials.take(tokens.codes, axis=0), counts, model.transitions
        )
        posteriors = _normalize_rows(forward * backward)

    text_ids = counts_to_group_ids(counts)
    labels = posteriors.argmax(axis=1)
    shares = np.stack(
        [np.bincount(text_ids, column, len(texts)) for column in posteriors.T]
    ) / np.maximum(counts, 1)
    run_starts, run_lengths = find_runs(text_ids, labels)
    starts = tokens.words.starts[tokens.numbers[run_starts]]
    stops = tokens.words.stops[tokens.numbers[run_starts + run_lengths - 1]]
    return to_struct_array(
        lang_pred=language_names.take(
            np.where(counts > 0, shares.argmax(axis=0), len(model.languages))
        ),
        lang_score=shares.max(axis=0).clip(0, 1).round(6),
        lang_spans=spans_from_byte_ranges(
            tokens.words.texts, starts, stops, language_names.take(labels[run_starts])
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans``, using only the text and without a shuffle.

    The prediction is the language with the highest expected share of the words, with ties broken
    alphabetically, and the score is that share. Each span is a run of words with the same most likely
    language, which is stored as its kind. A text that is null or has no letters gets ``und``, a score
    of 0 and no spans. The model is broadcast and takes 256 KB per language.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    schema = f"lang_pred STRING, lang_score DOUBLE, lang_spans {SPANS_TYPE}"
    # A batch holds several values per word and language, so shrink it as the number of languages grows.
    batch_bytes = (16 << 20) // max(len(model.languages), 8)
    return annotate(
        docs,
        lambda texts: predict_languages(broadcast_model.value, texts),
        schema,
        batch_bytes=batch_bytes,
    )
