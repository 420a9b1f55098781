"""Line-level deduplication of repeated runs (found by winnowing) and of long or frequent single lines.

The minimum of each window of consecutive line hashes is a fingerprint, taking the rightmost on a tie
(Schleimer, Wilkerson and Aiken, 2003). Identical windows therefore share a fingerprint. Each
fingerprint is joined to its first occurrence, and the match is extended in both directions.

This avoids an all-pairs join on lines that appear in many documents. Where the surrounding lines
differ from those at the first occurrence, the unmatched windows are compared with each other, so no
duplicate is missed.

Headers, footers and license lines are usually shorter than a window. To catch those, every line of
every document is also joined to its own first occurrence. The module is pure Spark SQL.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, let, lit, to_aliased_columns
from ledgerloom.llm.frames import (
    ROW_KEY,
    TEXT,
    attach_sparse,
    select_keyed_texts,
    store,
    with_first_occurrence,
)
from ledgerloom.operators.scale import null_safe_join, measure

_POSITION_KEY = ["doc_id", "variant", "line"]
_IS_LATER_OCCURRENCE = (
    "struct(doc_id, variant, line) > struct(first.doc_id, first.variant, first.line)"
)
_LINES = r"split(text, '\n')"


def _trim_line(line: str) -> str:
    return rf"btrim({line}, ' \t\r\u000B\u000C')"


_NON_BLANK_LINES = (
    f"filter(transform({_LINES}, raw -> {_trim_line('raw')}), content -> content <> '')"
)


def _count_leading_true(conditions: str) -> str:
    """Return a SQL expression that counts the elements of a boolean array before the first false."""
    return f"CAST(array_position(array_append({conditions}, false), false) - 1 AS INT)"


def _winnow_fingerprints(texts: DataFrame, window_size: int) -> DataFrame:
    """Select the lines whose hash is the minimum of some window.

    ``before`` and ``after`` hold the neighbouring hashes, nearest first, and cover the windows in
    which the line is the minimum.
    """

    def build_context_expr(sign: str, comparison: str) -> str:
        neighbours = f"transform(sequence(1, {window_size}), step -> get(hashes, line {sign} step))"
        context_length = _count_leading_true(
            f"transform(near, other -> (other {comparison} own) IS TRUE)"
        )
        return let(
            f"slice(near, 1, least({context_length}, {window_size - 1}))",
            near=neighbours,
        )

    candidate = f"struct(line, own AS fingerprint, {build_context_expr('-', '>=')} AS before, {build_context_expr('+', '>')} AS after)"
    has_full_window = f"size(c.before) + 1 + size(c.after) >= {window_size}"
    selected = (
        f"filter(transform(hashes, (own, line) -> {candidate}), c -> {has_full_window})"
    )
    fingerprints = let(
        selected, hashes=f"transform({_NON_BLANK_LINES}, content -> xxhash64(content))"
    )
    return texts.selectExpr(
        "doc_id",
        "variant",
        f"inline({fingerprints}) AS (line, fingerprint, before, after)",
    )


def _find_repeated_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the starting ``line`` and ``length`` of each run that also occurs earlier. Runs may overlap."""
    matches = with_first_occurrence(
        store(_winnow_fingerprints(texts, window_size)),
        ["fingerprint"],
        *_POSITION_KEY,
        "before",
        "after",
    )
    match_lengths = {
        side: _count_leading_true(f"zip_with({side}, first.{side}, (a, b) -> a <=> b)")
        for side in ("before", "after")
    }
    extended = store(
        matches.filter(_IS_LATER_OCCURRENCE)
        .withColumns(
            to_column_map(up=match_lengths["before"], down=match_lengths["after"])
        )
        .drop("first")
    )
    matched_runs = extended.selectExpr(
        "doc_id", "variant", "line - up AS line", "up + 1 + down AS length"
    )

    # ``above`` is the number of lines in the window that precede its fingerprint.
    windows = extended.selectExpr(
        "*",
        f"explode(sequence({window_size - 1} - size(after), size(before))) AS above",
    )
    unmatched_windows = windows.filter(
        f"above > up OR {window_size - 1} - above > down"
    ).selectExpr(
        "doc_id",
        "variant",
        "line - above AS line",
        "fingerprint",
        f"xxhash64(above, slice(before, 1, above), slice(after, 1, {window_size - 1} - above)) AS context",
    )
    repeated_windows = with_first_occurrence(
        unmatched_windows, ["fingerprint", "context"], *_POSITION_KEY
    ).filter(_IS_LATER_OCCURRENCE)
    return matched_runs.filter(f"length >= {window_size}").union(
        repeated_windows.selectExpr(*_POSITION_KEY, str(window_size))
    )


def _find_repeated_single_lines(
    texts: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return every position after the first of each line that is long or appears in many documents."""
    line_key = ["fingerprint", "chars"]
    contents = texts.selectExpr(
        "doc_id", "variant", f"posexplode({_NON_BLANK_LINES}) AS (line, content)"
    )
    lines = store(
        contents.selectExpr(
            *_POSITION_KEY,
            "xxhash64(content) AS fingerprint",
            "length(content) AS chars",
        )
    )
    duplicates = store(
        with_first_occurrence(lines, line_key, *_POSITION_KEY).filter(
            _IS_LATER_OCCURRENCE
        )
    )

    long_lines = duplicates.filter(f"chars >= {min_chars}")
    short_lines = duplicates.filter(f"chars < {min_chars}")
    doc_frequencies = short_lines.groupBy(*line_key).agg(
        *to_aliased_columns(
            documents="1 + count(DISTINCT nullif(doc_id, first.doc_id))"
        )
    )
    frequent_lines = null_safe_join(
        short_lines, doc_frequencies.filter(f"documents >= {min_documents}"), line_key
    )
    return long_lines.select(*_POSITION_KEY).union(
        frequent_lines.select(*_POSITION_KEY)
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 20, min_documents: int = 10
) -> DataFrame:
    """Add ``n_lines``, ``n_removed_lines`` and ``kept_text``, the text with repeated lines removed.

    Lines are split on line feeds and trimmed before comparison. Blank lines are not counted, and are
    dropped only between two removed lines. A line is removed if it is part of ``min_lines``
    consecutive lines that also start earlier: in a document with a smaller ``doc_id``, or earlier in
    the same document. A single repeated line is also removed if it has at least ``min_chars``
    characters, or appears under at least ``min_documents`` distinct ids in the whole table.

    Duplicate rows get the same result, and different texts with the same id are ordered by hash.
    A null text has no lines and stays null. A row with a null id is left intact and affects no other row.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    texts = select_keyed_texts(docs)
    run_lines = _find_repeated_runs(texts, min_lines).withColumns(
        to_column_map(line="explode(sequence(line, line + length - 1))")
    )
    repeated_lines = run_lines.select(*_POSITION_KEY).union(
        _find_repeated_single_lines(texts, min_chars, min_documents)
    )
    removed_by_doc = repeated_lines.groupBy("doc_id", "variant").agg(
        *to_aliased_columns(removed="collect_set(line)")
    )
    docs, removed_col = attach_sparse(docs, removed_by_doc, "removed")

    # Removed lines are indexed among non-blank lines; ``numbers`` maps them to their original positions.
    removed_with_blanks = "sequence(IF(get(gone, i - 1) = line - 1, numbers[line - 1], numbers[line]), numbers[line])"
    kept_indices = f"array_except(every, flatten(transform(gone, (line, i) -> {removed_with_blanks})))"
    deduplicated_text = let(
        rf"array_join(transform({kept_indices}, number -> lines[number]), '\n')",
        gone=f"sort_array({removed_col})",
        lines=_LINES,
        every="sequence(0, size(lines) - 1)",
        numbers=f"filter(every, number -> {_trim_line('lines[number]')} <> '')",
    )
    output_columns = to_column_map(
        n_lines=f"CAST(coalesce(array_size(filter({_LINES}, raw -> {_trim_line('raw')} <> '')), 0) AS BIGINT)",
        n_removed_lines=f"CAST(coalesce(array_size({removed_col}), 0) AS BIGINT)",
        kept_text=f"IF({removed_col} IS NULL, CAST(text AS STRING), {deduplicated_text})",
    )
    return docs.withColumns(output_columns).drop(removed_col)


def _shingles(text: str, width: int) -> str:
    words = ", ".join(f"get(words, start + {offset})" for offset in range(width))
    lower_case = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return let(
        f"array_distinct(transform(sequence(0, greatest(size(words) - {width}, 0)), start -> concat_ws(' ', {words})))",
        words=f"regexp_extract_all({lower_case}, {lit(r'[^\x20\x09-\x0D]+')}, 0)",
    )


def find_edited_copies(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, min_share: float = 0.1
) -> DataFrame:
    """Return the row key and ``origin_id`` of near duplicates that line deduplication would hide.

    Line deduplication reduces such a document to its edited lines, which no longer resemble the original.
    Its origin is the earlier document, between half and twice its length, in which the largest share of
    its text first occurred as whole lines, provided that share is at least ``min_share``. It is a copy
    if the two full texts have a Jaccard index of at least ``threshold`` on ``width``-word shingles.
    This is not a full near-duplicate search: documents below ``min_share`` are left to that step.
    A row with a null id or no lines is never a copy.
    """
    texts = select_keyed_texts(docs)
    row_key = list(ROW_KEY)
    origin_key = ["origin_id", "origin_variant"]
    line_struct = (
        "struct(whole AS whole, xxhash64(content) AS hash, length(content) AS chars)"
    )
    lines = texts.selectExpr(
        *row_key,
        f"inline({let(f'transform({_NON_BLANK_LINES}, content -> {line_struct})', whole='length(text)')})",
    )
    occurrences = with_first_occurrence(
        store(lines), ["hash", "chars"], *row_key, "whole"
    )
    comparable = occurrences.filter(
        "first.doc_id < doc_id AND first.whole / whole BETWEEN 0.5 AND 2"
    )
    shares = comparable.groupBy(*row_key, "first").agg(
        *to_aliased_columns(share="sum(chars) / max(whole)")
    )
    best_origins = (
        shares.filter(f"share >= {min_share}")
        .groupBy(*row_key)
        .agg(*to_aliased_columns(best="max(struct(share, first))"))
    )
    pairs = store(
        best_origins.select(*row_key, "best.first.doc_id", "best.first.variant").toDF(
            *row_key, *origin_key
        )
    )

    candidate_ids = measure(
        pairs.selectExpr("explode(array(doc_id, origin_id)) AS doc_id").distinct(),
        store,
    )
    candidate_texts = store(
        candidate_ids.prefilter(texts, ["doc_id"])
        .dropDuplicates(row_key)
        .withColumns(to_column_map(text=TEXT))
    )
    text_pairs = null_safe_join(
        pairs.join(candidate_texts, row_key),
        candidate_texts.toDF(*origin_key, "origin_text"),
        origin_key,
    )
    is_similar = let(
        f"shared >= {threshold} * (size(own) + size(other) - shared)",
        own=_shingles("text", width),
        other=_shingles("origin_text", width),
        shared="size(array_intersect(own, other))",
    )
    return text_pairs.filter(f"IF(text = origin_text, true, {is_similar})").select(
        *row_key, "origin_id"
    )
