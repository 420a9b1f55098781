"""DuckDB SQL equivalents of selected ``queries`` functions. Table ids must be unique and non-null."""

_WORD = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _split_words_sql(
    table: str, key_col: str, text_expr: str, word_pattern: str
) -> str:
    return f"SELECT {key_col}, regexp_extract_all(coalesce({text_expr}, ''), '{word_pattern}') AS words FROM {table}"


def _word_windows_sql(words_table: str, key_col: str, width: str) -> str:
    return f"""
    SELECT {key_col}, start, width, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM (SELECT {key_col}, words, {width} AS width, unnest(range(1, len(words) - {width} + 2)) AS start FROM {words_table})
    WHERE width > 0"""


PASSAGES_REMOVED = f"""
WITH split AS ({_split_words_sql("documents", "doc_id", "text", _WORD)}),
later AS (FROM ({_word_windows_sql("split", "doc_id", "50")}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT doc_id, unnest(range(start, start + width)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

CONTAMINATION = f"""
WITH split AS ({_split_words_sql("documents", "doc_id", _LOWER_CASE, _ALPHANUMERIC_WORD)}),
items AS ({_split_words_sql("benchmark", "item_id", _LOWER_CASE, _ALPHANUMERIC_WORD)}),
wanted AS ({_word_windows_sql("items", "item_id", "least(len(words), 13)")}),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(own.start, own.start + own.width)) AS place
    FROM ({_word_windows_sql("split, (SELECT DISTINCT width AS size FROM wanted)", "doc_id", "size")}) own
    JOIN wanted USING (passage))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

SIMILARITY_GROUPS = f"""
WITH RECURSIVE split AS ({_split_words_sql("documents", "doc_id", _LOWER_CASE, _WORD)}),
shingles AS (SELECT DISTINCT doc_id, passage FROM ({_word_windows_sql("split", "doc_id", "least(len(words), 4)")})),
sizes AS (SELECT doc_id, count(passage) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS linked FROM sized one JOIN sized other USING (passage)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM split UNION SELECT linked, origin FROM reached JOIN links USING (doc_id)),
counted AS (SELECT doc_id, count(*) AS partners FROM links WHERE linked <> doc_id GROUP BY doc_id)
SELECT doc_id, n_shingles, min(origin) AS component_id, coalesce(partners, 0) AS n_links
FROM sizes JOIN reached USING (doc_id) LEFT JOIN counted USING (doc_id) GROUP BY ALL"""

FILTER_STEPS = f"""
WITH split AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '{_WORD}') AS words
    FROM documents),
judged AS (
    SELECT part, quality, toxic, list_filter([
        CASE WHEN len(words) < 50 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
        CASE WHEN 100 * length(regexp_replace(whole, '[^A-Z]+', '', 'g')) > 5 * length(whole) THEN 'C' END,
        CASE WHEN regexp_matches(whole, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY whole) THEN 'E' END
    ], lambda name: name IS NOT NULL) AS failed
    FROM split LEFT JOIN labels USING (doc_id)),
kinds AS (SELECT part, failed, quality, toxic, count(*) AS documents FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name),
steps AS (
    SELECT [a.name, b.name, c.name, d.name, e.name] AS names, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE list_unique(names) = 5),
fates AS (
    SELECT *, names[step] AS name,
        coalesce(list_min(list_transform(failed, lambda f: list_position(names, f))), 6) AS gone
    FROM kinds, steps),
counted AS (
    SELECT part, array_to_string(names, '') AS filter_order, step, name,
        sum(if(gone > step, documents, 0))::BIGINT AS kept,
        sum(if(gone = step, documents, 0))::BIGINT AS removed,
        sum(if(gone < step AND list_contains(failed, name), documents, 0))::BIGINT AS redundant,
        sum(if(failed = [name], documents, 0))::BIGINT AS unique_fails,
        sum(if(gone = step AND quality = 1, documents, 0))::BIGINT AS good_lost,
        sum(if(gone = step AND toxic = 1, documents, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (name), (sum(removed) OVER (PARTITION BY part, name))::BIGINT AS shapley FROM counted"""
