from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import language
from ledgerloom.llm.language import (
    fit_language_model,
    forward_backward,
    identify_languages,
)
from ledgerloom.llm.samples import SampleLimit, draw_sample
from tests.llm.support import (
    SYLLABLES,
    collect,
    make_df,
    verify_and_list_spans,
    generate_text,
    with_edge_case_rows,
)

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(lang, 80, doc_id), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 15)
    ]
    edge_cases = [
        rows[0],
        (None, "no id", "west"),
        (90, None, "west"),
        (91, "123", "west"),
        (92, "no language", None),
    ]
    return fit_language_model(make_df(spark, rows + edge_cases, LABELLED_SCHEMA))


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    expected = np.zeros_like(potentials)
    for indices in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        for labels in map(list, product(range(3), repeat=len(indices))):
            expected[indices, labels] += potentials[indices, labels].prod() * np.exp(
                transitions[labels[:-1], labels[1:]].sum()
            )
    actual = np.multiply(*forward_backward(potentials, lengths, transitions))
    assert np.allclose(
        *(
            weights / weights.sum(axis=1, keepdims=True)
            for weights in (actual, expected)
        )
    )


def test_identifies_unseen_texts_and_returns_und_for_non_alphabetic_texts(spark, model):
    expected = {
        generate_text(lang, n_words, f"unseen {n_words}"): lang
        for lang in SYLLABLES
        for n_words in (3, 10, 40, 200, 20_000)
    }
    rows = with_edge_case_rows(expected)
    assert model.languages == ("east", "north", "south")
    for row in collect(identify_languages(make_df(spark, rows), model), rows):
        if row.text in expected:
            assert row.lang_pred == expected[row.text] and 0.9 < row.lang_score <= 1
        elif any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.lang_score <= 1
        else:
            assert (row.lang_pred, row.lang_score, row.lang_spans) == ("und", 0, [])


def test_splits_code_switched_text_at_language_boundaries(spark, model):
    segments = [
        (lang, generate_text(lang, n_words, "mixed")[:-1])
        for lang, n_words in [("south", 20), ("east", 10), ("north", 70)]
    ]
    text = " — ".join(segment for _, segment in segments)
    (row,) = identify_languages(make_df(spark, [(1, text)]), model).collect()
    assert [
        (lang, text[start:end])
        for lang, start, end in verify_and_list_spans(text, row.lang_spans)
    ] == segments
    assert (row.lang_pred, row.lang_score) == ("north", pytest.approx(0.7, abs=0.02))
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_predicts_und_without_training_data(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(make_df(spark, [(1, "words")]), model).first().lang_pred
        == "und"
    )


def test_sample_respects_limit_and_keeps_rare_label_regardless_of_partitioning(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id",
        "repeat('x', 1 + id % 50) AS text",
        "IF(id < 3, 'rare', 'hot') AS label",
    )
    limit = SampleLimit(documents=100, text_bytes=2000)
    sample = draw_sample(docs_df, docs_df.drop("text"), limit)
    assert sample["label"].to_pylist().count("rare") == 3 and 20 < len(sample) <= 53
    assert sum(map(len, sample["text"].to_pylist())) <= 2000
    assert sample == draw_sample(
        docs_df.repartition(3), docs_df.drop("text").repartition(5), limit
    )


def test_learns_rare_languages_when_there_are_many_labels(spark):
    # Synthetic languages with disjoint three-letter alphabets.
    word_by_lang = {
        f"lang {n:03}": "".join(chr(0x4E00 + 3 * n + offset) for offset in range(3))
        for n in range(255)
    }
    langs = [*word_by_lang] * 2 + [*word_by_lang][:250]
    rows = [
        (doc_id, f"{word_by_lang[lang]} " * 10, lang)
        for doc_id, lang in enumerate(langs)
    ]
    model = fit_language_model(make_df(spark, rows, LABELLED_SCHEMA), steps=5)
    assert model.languages == tuple(word_by_lang)
    holdout_df = make_df(
        spark,
        [(0, f"{word} " * 4, lang) for lang, word in word_by_lang.items()],
        LABELLED_SCHEMA,
    )
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(holdout_df, model).collect()
    )


def test_small_sample_covers_all_languages_despite_long_or_non_alphabetic_texts(spark):
    rows = [
        (0, generate_text("east", 500, 1), "east"),
        (1, generate_text("north", 20, 1), "north"),
    ]
    docs_df = make_df(
        spark,
        rows + [(doc_id, "123", "north") for doc_id in range(2, 50)],
        LABELLED_SCHEMA,
    )
    limit = SampleLimit(documents=2, text_bytes=1000)
    assert fit_language_model(docs_df, limit, steps=1).languages == ("east", "north")
    sample = draw_sample(docs_df, docs_df.selectExpr("doc_id", "lang AS label"), limit)
    assert len("".join(sample["text"].to_pylist()).encode()) <= 1000


def test_sample_raises_when_label_count_exceeds_document_limit(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "'x' AS text", "id AS label")
    with pytest.raises(ValueError, match="more than 2 labels"):
        draw_sample(docs_df, docs_df.drop("text"), SampleLimit(documents=2))


def get_feature_indices(model, word):
    """Return hashed feature indices for a word's character n-grams (1-3), affixes (1-4) and lexicon entry."""

    def hash_ngram(ngram):
        value = 0
        for char in ngram:
            value = (value ^ ord(char)) * 0x01000193 % 2**32
        return value

    ngrams = [
        (hash_ngram(word[start : start + size]), 0)
        for size in (1, 2, 3)
        for start in range(len(word) - size + 1)
    ]
    sizes = range(1, min(len(word), 4) + 1)
    affixes = [(hash_ngram(word[:size]), 1) for size in sizes] + [
        (hash_ngram(word[-size:]), 2) for size in sizes
    ]
    lexicon_features = [
        (int(value), 3)
        for entry, value in zip(model.lexicon.to_pylist(), model.listed_by)
        if entry == word
    ]
    return [
        (value + (feature_type << 24)) * 0x9E3779B1 % 2**32 >> 16
        for value, feature_type in ngrams + affixes + lexicon_features
    ]


def compute_labelling_probabilities(model, words):
    """Return the probability of every possible label sequence for the words."""
    scores = [
        model.weights[:, get_feature_indices(model, word)].astype(float).sum(axis=1)
        for word in words
    ]
    weights = {
        labels: np.exp(
            sum(map(np.take, scores, labels))
            + model.transitions[labels[:-1], labels[1:]].sum()
        )
        for labels in product(range(len(model.languages)), repeat=len(words))
    }
    return {
        labels: weight / sum(weights.values()) for labels, weight in weights.items()
    }


@pytest.fixture(scope="module")
def unsure(model):
    rng = np.random.default_rng(4)
    return replace(
        model,
        weights=rng.normal(0, 0.2, model.weights.shape),
        transitions=rng.normal(size=(3, 3)),
    )


def test_lang_score_is_expected_fraction_of_words(unsure):
    texts = ["The thoring de ña", "жико и ed 12 LLAado", "a b"]
    for text, prediction in zip(
        texts, language.predict_languages(unsure, pa.array(texts)).to_pylist()
    ):
        labellings = compute_labelling_probabilities(
            unsure, [word for word in text.lower().split() if word.isalpha()]
        ).items()
        fractions = [
            sum(prob * labels.count(n) / len(labels) for labels, prob in labellings)
            for n in range(3)
        ]
        assert prediction["lang_pred"] == unsure.languages[np.argmax(fractions)]
        assert prediction["lang_score"] == pytest.approx(max(fractions), abs=1e-5)


def test_gradients_are_expected_minus_observed_counts(unsure, monkeypatch):
    monkeypatch.setattr(language, "_SEQUENCES_PER_STEP", 2)
    monkeypatch.setattr(language, "_SEQUENCE_WORDS", 3)
    sequences = {("the", "ñaña", "the"): (1, 2, 1), ("жико", "и", "que"): (0, 0, 2)}
    expected = np.zeros_like(unsure.weights), np.zeros((3, 3))
    for words, true_labels in sequences.items():
        for labels, prob in compute_labelling_probabilities(unsure, words).items():
            np.add.at(
                expected[1], (labels[:-1], labels[1:]), prob - (labels == true_labels)
            )
            for word, label in zip(words, labels):
                np.add.at(
                    expected[0][label],
                    get_feature_indices(unsure, word),
                    prob - (labels == true_labels),
                )
    actual = language._compute_gradients(
        unsure, pa.array(sum(sequences, ())), np.array(sum(sequences.values(), ()))
    )
    assert all(
        np.allclose(*gradients, atol=1e-4) for gradients in zip(actual, expected)
    )


def test_tie_resolves_to_first_language(model):
    zero_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    (prediction,) = language.predict_languages(
        zero_model, pa.array(["the words"])
    ).to_pylist()
    assert (prediction["lang_pred"], prediction["lang_score"]) == ("east", 0.333333)
