"""Small test corpora. All texts are synthetic."""

import random

SYLLABLES = {
    "north": ["thor", "ing", "wh", "st", "ed", "ble", "ough", "ck"],
    "south": ["ción", "ña", "lla", "ado", "ue", "rr", "ez", "jo"],
    "east": ["жи", "ко", "ва", "ст", "ния", "пр", "ов", "да"],
}
COMMON_WORDS = {
    "north": ["the", "of", "and", "to"],
    "south": ["de", "la", "que", "el"],
    "east": ["и", "в", "не", "на"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "123 456 !!!",
    "naïve 日本語 😀 end \x00",
    "\n\nline\r\nline\n",
]

# Names that collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMNS = [
    "result",
    "variant",
    "first",
    "label",
    "count",
    "spans",
    "line",
    "row",
    "own_doc_id",
    "a.b c",
    "n_words",
]


def generate_text(lang, num_words, seed):
    rng = random.Random(f"{lang} {seed}")

    def generate_word():
        return (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.4
            else "".join(rng.choices(SYLLABLES[lang], k=3))
        )

    sentences = (
        " ".join(
            generate_word() for _ in range(min(10, num_words - start))
        ).capitalize()
        + "."
        for start in range(0, num_words, 10)
    )
    return "".join(sentence + rng.choice(" \n") for sentence in sentences).rstrip()


def make_df(spark, rows, schema="doc_id BIGINT, text STRING"):
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(2)
        .selectExpr("*", *extra_columns)
    )


def with_edge_case_rows(texts):
    """Assign ids to the given and edge-case texts, then append a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-2))
    return [*rows, rows[3], (rows[4][0], rows[5][1]), (None, rows[0][1])]


def collect(result_df, input_rows):
    """Collect the result, asserting that all input rows and their extra columns are preserved."""
    result_rows = result_df.collect()
    assert sorted(repr((row.doc_id, row.text)) for row in result_rows) == sorted(
        repr(tuple(row[:2])) for row in input_rows
    )
    assert all(
        row[name] == "extra"
        for row in result_rows
        for name in CONFLICTING_COLUMNS
        if name != "n_words"
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    return result_rows


def verify_and_list_spans(text, spans):
    """Return (kind, start, end) in code points, asserting that the first 200 spans' byte offsets give the same text."""
    assert all(
        text[s.start : s.end].encode() == text.encode()[s.start_byte : s.end_byte]
        for s in spans[:200]
    )
    return [(span.kind, span.start, span.end) for span in spans]
