"""Tests for the quality rules and classifier. Low-quality examples are deliberately corrupted synthetic text."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import quality_classifier as classifier
from ledgerloom.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    build_language_profiles,
)
from tests.llm import brute_force
from tests.llm.support import (
    SYLLABLES,
    collect,
    make_df,
    generate_text,
    with_edge_case_rows,
)

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
TEXT_CORRUPTIONS = {
    "odd_characters": lambda text: text.upper().replace(" ", "!! "),
    "odd_words": lambda text: " ".join(word for word in text.split() if len(word) > 5),
    "repetitive": lambda text: " ".join(
        word for word in text.split()[:3] for _ in range(60)
    ),
}


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 3], [1, 1]]), np.array([7, 0])
    )
    assert distances == pytest.approx([0, 1, 0.5579230])


def test_profiles_aggregate_all_documents_per_language(spark):
    rows = [
        (doc_id, generate_text(lang, 200, doc_id), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [
        rows[0],
        (None, None, "north"),
        (99, "", "west"),
        (100, "the the the", None),
    ]
    profiles = build_language_profiles(
        make_df(spark, rows, LABELLED_SCHEMA), common_words=6
    )
    assert [profile.lang for profile in profiles] == sorted(SYLLABLES)
    for profile in profiles:
        text = " ".join(row[1] or "" for row in rows if row[2] == profile.lang)
        word_counts = Counter(text.lower().replace(".", "").split())
        assert (
            list(zip(profile.words, profile.word_counts))
            == sorted(word_counts.items(), key=lambda w: (-w[1], w[0]))[:6]
        )
        assert profile.word_counts.sum() == word_counts.total()
        assert profile.class_counts[:2].tolist() == [
            sum(map(predicate, text)) for predicate in (str.islower, str.isupper)
        ]


def test_rarest_of_many_languages_is_scored_against_its_own_profile(spark):
    rows = [
        (doc_id, generate_text("north", 400, doc_id), f"north {doc_id}")
        for doc_id in range(300)
    ]
    rows.append((300, generate_text("east", 300, 1), "east"))
    docs_df = make_df(spark, rows, LABELLED_SCHEMA)
    profiles = build_language_profiles(docs_df)
    (row,) = apply_quality_rules(docs_df.filter("lang = 'east'"), profiles).collect()
    assert (row.nearest_lang, row.failed_rule) == ("east", None)
    assert [profile.lang for profile in profiles] == sorted(lang for _, _, lang in rows)


def test_counts_match_brute_force_and_each_rule_detects_its_corruption(spark):
    corpus = [
        (doc_id, generate_text(lang, 300, doc_id), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    expected_rules = {
        generate_text(lang, n_words, "clean"): None
        for lang in SYLLABLES
        for n_words in (50, 400, 30_000)
    }
    expected_rules |= {
        corrupt(generate_text(lang, 400, rule)): rule
        for rule, corrupt in TEXT_CORRUPTIONS.items()
        for lang in SYLLABLES
    }
    rows = with_edge_case_rows(
        [
            *expected_rules,
            generate_text("north", 49, 1),
            "a b c a b c d\n \n \nx#<|\nx#<|\nx#<| ",
            "a a a a",
        ]
    )
    profiles = build_language_profiles(make_df(spark, corpus, LABELLED_SCHEMA))
    for row in collect(apply_quality_rules(make_df(spark, rows), profiles), rows):
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == brute_force.compute_text_counts(row.text)
        assert row.failed_rule == expected_rules.get(
            row.text, "too_short"
        ) and row.kept == (row.failed_rule is None)
        assert (
            (row.nearest_lang is None)
            == (row.word_distance is None)
            == (row.n_words == 0)
        )


def test_mislabelled_row_does_not_affect_other_rows(spark):
    corpus = [
        (doc_id, generate_text(lang, 300, doc_id), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    corrupted_texts = [
        TEXT_CORRUPTIONS["odd_characters"](generate_text("north", 400, seed))
        for seed in range(4)
    ]
    docs_df = make_df(
        spark,
        corpus
        + [
            (100 + n, text, None if n else "xx")
            for n, text in enumerate(corrupted_texts)
        ],
        LABELLED_SCHEMA,
    )
    actual = apply_quality_rules(
        docs_df.filter("doc_id <> 100"), build_language_profiles(docs_df)
    ).collect()
    assert Counter(row.failed_rule for row in actual) == {None: 30, "odd_characters": 3}


def js_divergence(p_counts, q_counts):
    """Return the Jensen-Shannon distance (the square root of the divergence) between two Counters."""
    p, q = (
        {key: counts[key] / counts.total() for key in p_counts | q_counts}
        for counts in (p_counts, q_counts)
    )
    terms = (
        probs[key] * math.log2(2 * probs[key] / (p[key] + q[key]))
        for probs in (p, q)
        for key in p
        if probs[key]
    )
    return math.sqrt(max(sum(terms) / 2, 0))


def compute_corpus_divergences(text, corpus):
    def count_char_classes(content):
        predicates = (
            str.isspace,
            str.isupper,
            str.isalpha,
            str.isdigit,
            ".".__eq__,
            "!".__eq__,
            bool,
        )
        return Counter(
            next(n for n, predicate in enumerate(predicates) if predicate(char))
            for char in content
        )

    def tokenize(content):
        return [word.strip(".").lower() for word in content.split()]

    word_counts = Counter(tokenize(" ".join(corpus)))
    top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:30]
    histograms = (
        Counter(word if word in top_words else None for word in tokenize(content))
        for content in (text, " ".join(corpus))
    )
    return js_divergence(
        count_char_classes(text), count_char_classes("".join(corpus))
    ), js_divergence(*histograms)


def test_distances_and_kept_flag_match_brute_force_and_ties_use_first_profile(spark):
    corpus = {
        lang: [generate_text(lang, 100, seed) for seed in range(10)]
        for lang in SYLLABLES
    }
    labelled_rows = [
        (1, text, lang) for lang, texts in corpus.items() for text in texts
    ]
    profiles = build_language_profiles(make_df(spark, labelled_rows, LABELLED_SCHEMA))
    duplicate_profiles = [replace(profile, lang="twin") for profile in profiles]
    noise_tokens = ("AAA!", "12345678", "@@@@@@@@", "filler")
    texts = [
        generate_text(lang, 80, n) + f" {token}" * n
        for lang in SYLLABLES
        for token in noise_tokens
        for n in (0, 15, 75)
    ]
    actual = apply_quality_rules(
        make_df(spark, enumerate(texts)), profiles + duplicate_profiles
    ).collect()
    for row in actual:
        distances = {
            lang: compute_corpus_divergences(row.text, corpus[lang]) for lang in corpus
        }
        char_distance, word_distance = distances[
            nearest := min(distances, key=lambda lang: sum(distances[lang]))
        ]
        assert (row.nearest_lang, (row.char_distance, row.word_distance)) == (
            nearest,
            pytest.approx(distances[nearest]),
        )
        assert row.kept == (
            char_distance**2 <= 0.22**2 + 1 / row.n_words
            and word_distance**2 <= 0.3**2 + 6 / row.n_words
        )
    assert {row.kept for row in actual} == {True, False}


def test_only_count_based_rules_apply_without_profiles(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    assert (
        build_language_profiles(empty_df)
        == []
        == apply_quality_rules(empty_df, []).collect()
    )
    (row,) = apply_quality_rules(
        make_df(spark, [(1, generate_text("north", 60, 1))]), []
    ).collect()
    assert (row.kept, row.nearest_lang, row.char_distance) == (True, None, None)


def test_classifier_matches_reference_forward_pass():
    rng = np.random.default_rng(2)
    shapes = (4, 257, 32), (32, 16), 16, 16, 1
    model = classifier.QualityModel(*(rng.normal(0, 0.2, shape) for shape in shapes))

    def compute_probability(text):
        byte_ids = list((text or "").encode())
        byte_ids += [256] * (256 - len(byte_ids))
        hidden = []
        for start in [*range(0, len(byte_ids) - 256, 240), len(byte_ids) - 256]:
            conv_outputs = [
                sum(model.filters[n, byte_ids[pos + n]] for n in range(4))
                for pos in range(start, start + 253)
            ]
            hidden.append(
                np.tanh(np.max(conv_outputs, axis=0) @ model.hidden + model.hidden_bias)
            )
        return 1 / (
            1 + math.exp(-np.mean(hidden, axis=0) @ model.output - model.output_bias[0])
        )

    chunk_boundary_texts = (
        generate_text("north", 200, 1)[:size] for size in (255, 256, 257, 496, 497)
    )
    texts = [None, "", "é", generate_text("east", 400, 1), *chunk_boundary_texts]
    assert classifier.predict_probabilities(model, pa.array(texts)) == pytest.approx(
        list(map(compute_probability, texts))
    )


def test_chunks_overlap_and_cover_the_whole_text():
    text = generate_text("north", 150, 1)
    chunks, counts = classifier.chunk_texts(pa.array([None, text]))
    decoded_chunks = [bytes(chunk.tolist()).decode() for chunk in chunks.T[1:]]
    assert counts.tolist() == [1, len(decoded_chunks)]
    assert all(
        any(text[start : start + 16] in chunk for chunk in decoded_chunks)
        for start in range(len(text))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = classifier.QualityModel(
        *(rng.normal(0, 0.3, shape) for shape in [(3, 257, 4), (4, 5), 5, 5, 1])
    )
    texts = pa.array([generate_text("south", 90, 1), "short", ""])
    labels = np.array([1, 0, 1])

    def compute_loss(model):
        probs = classifier.predict_probabilities(model, texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in (
        classifier.compute_gradients(model, texts, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed_model = model._replace(**{name: getattr(model, name) + delta})
        assert compute_loss(perturbed_model) - compute_loss(model) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifier_separates_unseen_high_and_low_quality_texts(spark):
    def make_examples(seeds):
        positives = [
            generate_text(lang, 60 + 7 * (seed % 20), seed)
            for seed in seeds
            for lang in SYLLABLES
        ]
        negatives = [
            TEXT_CORRUPTIONS[rule](text)
            for text in positives
            for rule in ("odd_characters", "repetitive")
        ]
        return dict.fromkeys(positives, 1) | dict.fromkeys(negatives, 0)

    train_set = make_examples(range(25))
    holdout_set = make_examples(range(100, 115))
    labels = [
        *enumerate(train_set.values()),
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (9999, 0),
    ]
    model = classifier.fit_quality_model(
        make_df(spark, enumerate(train_set)),
        spark.createDataFrame(labels, "doc_id INT, label INT"),
    )
    corrupted_tail_text = generate_text("north", 2000, 1) + TEXT_CORRUPTIONS[
        "odd_characters"
    ](generate_text("north", 30_000, 2))
    rows = with_edge_case_rows([*holdout_set, corrupted_tail_text])
    scores = {
        row.text: row.quality_score
        for row in collect(classifier.score_quality(make_df(spark, rows), model), rows)
    }
    assert (
        np.mean([(scores[text] >= 0.7) == label for text, label in holdout_set.items()])
        >= 0.95
    )
    assert scores[corrupted_tail_text] < 0.3 and scores[None] == scores[""]
    assert all(0 <= score <= 1 for score in scores.values())


def test_score_defaults_to_one_half_without_labels(spark):
    model = classifier.fit_quality_model(
        make_df(spark, []), spark.createDataFrame([], "doc_id INT, label INT")
    )
    assert classifier.score_quality(make_df(spark, []), model).collect() == []
    assert (
        classifier.score_quality(make_df(spark, [(1, "text")]), model)
        .first()
        .quality_score
        == 0.5
    )


def test_document_with_conflicting_labels_trains_both_classes(spark):
    docs_df = make_df(spark, [(1, generate_text("north", 30, 1))])
    model = classifier.fit_quality_model(
        docs_df, spark.createDataFrame([(1, 0), (1, 1)], "doc_id BIGINT, label INT")
    )
    assert classifier.score_quality(
        docs_df, model
    ).first().quality_score == pytest.approx(0.5, abs=0.1)
