"""Near-duplicate detection: an exact Jaccard self-join on word shingles, reduced to connected components.

Candidates come from the filter in :mod:`ledgerloom.llm.pigeonhole`. Spark holds the inverted index of
segment subsets, and each task adds the one-deletion neighbourhoods for the block of sets it verifies.

1. Prune documents whose required units are all covered by unique subsets, since they cannot have a
   match. Most documents need only this one aggregation.
2. Deduplicate the remaining texts into one set each, and select each set's shortest posting lists.
3. Assign sets to size-bounded blocks by their longest posting list, which co-locates near duplicates.
   A set probes the blocks that hold members of its selected lists and is verified there. Document
   pairs are never materialized.
4. Probe in two passes. The first probes only the block with the most members of each list, which merges
   a large group of near duplicates in linear time. The second runs every probe that could still merge
   two groups. When counting links, no probe can be skipped. Instead, sets that differ only in unique
   shingles, such as pages from one template, form an equivalence class whose representative does the probing.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from ledgerloom.functions.sql import to_column_map, lit, to_aliased_columns
from ledgerloom.llm.arrays import counts_to_group_ids, to_struct_array
from ledgerloom.llm.frames import (
    ROW_KEY,
    TEXT,
    annotate,
    attach,
    flat_map_documents,
    salt_by_weight,
    select_keyed_texts,
    store,
)
from ledgerloom.llm.pigeonhole import (
    BAND_MASK,
    Segments,
    ShingleSets,
    Similarity,
    similar_members,
    similar_pairs,
)
from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.scale import null_safe_join, measure

# Shingle budget for a block's members, and for the probing sets that one task verifies against them.
BLOCK_SHINGLES = 100_000

_SETS_PER_BUNDLE = 10_000
_SET_WEIGHT = "size + 50"
_BAND = f"signature & {BAND_MASK}"


def _build_similarity(width: int, threshold: float) -> Similarity:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    return Similarity(width, Fraction(threshold).limit_denominator(1_000_000))


def _segment_texts(
    similarity: Similarity, texts: pa.Array
) -> tuple[Segments, np.ndarray, np.ndarray, np.ndarray]:
    """Segment each text for every band where it may have a match. Return segments, text indices, sizes and bands."""
    shingles = ShingleSets.of(texts, similarity.width)
    sets, bands = similarity.meeting_bands(
        shingles.sizes, np.flatnonzero(shingles.sizes)
    )
    return (
        Segments(similarity, shingles, sets, bands),
        sets,
        shingles.sizes[sets],
        bands,
    )


def _nonempty_subset_signatures(
    similarity: Similarity, texts: pa.Array, doc_ids: pa.Array
) -> pa.StructArray:
    segments, sets, sizes, bands = _segment_texts(similarity, texts)
    entry_indices = counts_to_group_ids(segments.counts)[segments.sizes > 0]
    return to_struct_array(
        signature=segments.signatures()[segments.sizes > 0],
        doc_id=doc_ids.take(sets[entry_indices]),
        units=similarity.units_for_any(sizes, bands)[entry_indices],
        bands=np.bincount(sets)[sets[entry_indices]],
    )


def _all_subset_signatures(
    similarity: Similarity, texts: pa.Array, set_ids: pa.Array
) -> pa.StructArray:
    segments, sets, sizes, bands = _segment_texts(similarity, texts)
    entry_indices = counts_to_group_ids(segments.counts)
    return to_struct_array(
        signature=segments.signatures(),
        set_id=set_ids.take(sets[entry_indices]),
        size=sizes[entry_indices],
        member=(bands == similarity.own_bands(sizes))[entry_indices],
        spare=(segments.counts - similarity.units_for_smaller(sizes, bands))[
            entry_indices
        ],
    )


def _explode_shingles(
    similarity: Similarity, texts: pa.Array, set_ids: pa.Array
) -> pa.StructArray:
    shingles = ShingleSets.of(texts, similarity.width)
    return to_struct_array(
        shingle=shingles.hashes.view(np.int64),
        set_id=set_ids.take(counts_to_group_ids(shingles.sizes)),
    )


def _find_candidate_rows(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the rows that may have a near duplicate, with their text, its ``digest`` and a ``row_id``."""
    schema = "signature BIGINT, doc_id BIGINT, units BIGINT, bands INT"
    subsets = flat_map_documents(
        select_keyed_texts(docs),
        partial(_nonempty_subset_signatures, similarity),
        schema,
        "doc_id",
    )
    signature_aggs = to_aliased_columns(
        owners="count(*)",
        doc_id="first(doc_id)",
        units="first(units)",
        bands="first(bands)",
    )
    unique_subsets = (
        subsets.groupBy("signature").agg(*signature_aggs).filter("owners = 1")
    )
    pruned_bands = (
        unique_subsets.groupBy(
            "doc_id", "units", "bands", *to_aliased_columns(band=_BAND)
        )
        .count()
        .filter("count >= units")
    )
    singleton_flags = pruned_bands.groupBy("doc_id").agg(
        *to_aliased_columns(alone="count(*) = max(bands)")
    )

    # Rows that share an id had their subsets counted together, so they cannot be safely pruned.
    ids = (
        docs.groupBy(*to_aliased_columns(doc_id=ROW_KEY["doc_id"]))
        .count()
        .join(singleton_flags, "doc_id", "left")
    )
    ids = measure(ids.filter("count > 1 OR alone IS NOT TRUE").select("doc_id"), store)
    rows = ids.prefilter(select_keyed_texts(docs), ["doc_id"]).filter(
        f"text RLIKE {lit(r'[^\x20\x09-\x0D]')}"
    )
    return store(
        rows.withColumns(
            to_column_map(
                text=TEXT,
                digest="unhex(sha2(text, 256))",
                row_id="monotonically_increasing_id()",
            )
        )
    )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return one set per distinct text, with its row count in ``copies``."""
    return store(
        rows.groupBy("digest").agg(
            *to_aliased_columns(
                set_id="min(row_id)", copies="count(*)", text="first(text)"
            )
        )
    )


def _build_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the posting lists that have more than one set.

    Within each band, all of a set's lists except the ``spare`` longest are marked ``chosen``.
    """
    schema = (
        "signature BIGINT, set_id BIGINT, size BIGINT, member BOOLEAN, spare BIGINT"
    )
    subsets = store(
        flat_map_documents(
            sets, partial(_all_subset_signatures, similarity), schema, "set_id"
        )
    )
    list_sizes = subsets.groupBy("signature").agg(
        *to_aliased_columns(length="count(*)", members="count_if(member)")
    )
    shared_subsets = null_safe_join(
        subsets, list_sizes.filter("length > 1 AND members > 0"), ["signature"]
    )
    longest_first = f"PARTITION BY set_id, {_BAND} ORDER BY members DESC, signature"
    chosen_expr = f"row_number() OVER ({longest_first}) > spare AS chosen"
    return store(
        shared_subsets.selectExpr(
            "signature", "length", "set_id", "size", "member", chosen_expr
        ).filter("member OR chosen")
    )


def _assign_blocks(
    postings: DataFrame, *partition_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each member a ``block`` based on its longest posting list and any ``partition_cols``.

    Return the assignments and the member postings joined to them.
    """
    members = postings.filter("member")
    blocking_key = (
        f"xxhash64(max(struct({', '.join(['length', 'signature', *partition_cols])})))"
    )
    keyed_sets = members.groupBy("set_id").agg(
        *to_aliased_columns(size="max(size)", home=blocking_key)
    )
    salted_sets = salt_by_weight(
        store(keyed_sets), ["home"], _SET_WEIGHT, BLOCK_SHINGLES, "set_id"
    )
    blocks = store(salted_sets.selectExpr("set_id", "xxhash64(home, piece) AS block"))
    return blocks, members.join(blocks, "set_id")


def _build_block_probes(
    postings: DataFrame, block_postings: DataFrame, *key: str
) -> DataFrame:
    """Build a probe from each set to every block in ``block_postings`` that shares one of its chosen lists.

    A set's lists mostly point to the same blocks, so blocks are deduplicated in bundles before exploding.
    """
    bundle_key = to_aliased_columns(
        bundle=f"pmod(block, length DIV {_SETS_PER_BUNDLE} + 1)"
    )
    bundles = block_postings.groupBy(*key, *bundle_key).agg(
        *to_aliased_columns(blocks="collect_set(block)")
    )
    bundles_by_set = null_safe_join(postings.filter("chosen"), bundles, key).groupBy(
        "set_id", "size", "bundle"
    )
    merged = bundles_by_set.agg(
        *to_aliased_columns(blocks="array_distinct(flatten(collect_set(blocks)))")
    )
    return merged.selectExpr("set_id", "size", "explode(blocks) AS block")


def _build_initial_probes(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first-pass blocks and probes. Each chosen list probes the block with the most of its members."""
    blocks, block_postings = _assign_blocks(postings)
    block_counts = block_postings.groupBy("signature", "block").count()
    top_blocks = block_counts.groupBy("signature").agg(
        *to_aliased_columns(block="max(struct(count, block)).block")
    )
    return blocks, null_safe_join(postings.filter("chosen"), top_blocks, ["signature"])


def _build_remaining_probes(
    postings: DataFrame, groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the second-pass blocks and probes.

    A set probes every block with a member of a chosen list, unless both sets are in that list's largest group.
    """
    grouped = postings.join(groups, "set_id")
    group_counts = grouped.groupBy("signature", "group_id").count().groupBy("signature")
    multi_group_lists = group_counts.agg(
        *to_aliased_columns(
            main="max(struct(count, group_id)).group_id", groups="count(*)"
        )
    ).filter("groups > 1")
    unresolved = store(
        null_safe_join(grouped, multi_group_lists, ["signature"]).withColumns(
            to_column_map(in_main="group_id = main")
        )
    )
    blocks, block_postings = _assign_blocks(unresolved, "in_main")
    probe_targets = block_postings.withColumns(
        to_column_map(in_main="explode(array(false, NOT in_main))")
    )
    return blocks, _build_block_probes(
        unresolved, probe_targets, "signature", "in_main"
    )


def _tiles(sets: DataFrame, blocks: DataFrame, visits: DataFrame) -> GroupedData:
    """Group each block's members with the sets that probe it. Heavily probed blocks are replicated across tiles."""
    tile_key = ["block", "piece"]
    visits = store(visits.select("block", "set_id", "size").distinct())
    salted_probes = salt_by_weight(
        visits, ["block"], _SET_WEIGHT, BLOCK_SHINGLES, "set_id"
    )
    members = blocks.join(salted_probes.select(*tile_key).distinct(), "block")
    tile_sets = members.selectExpr(*tile_key, "set_id", "true AS member").union(
        salted_probes.selectExpr(*tile_key, "set_id", "false")
    )
    roles = tile_sets.groupBy(*tile_key, "set_id").agg(
        *to_aliased_columns(member="bool_or(member)", visitor="bool_or(NOT member)")
    )
    return roles.join(sets, "set_id").groupBy(*tile_key)


def _indices_by_role(tile: pa.Table) -> list[np.ndarray]:
    return [np.flatnonzero(tile[role].to_numpy()) for role in ("member", "visitor")]


def _find_pairs_in_tile(
    similarity: Similarity, tile: pa.Table, groups: np.ndarray
) -> Iterator[tuple[int, int]]:
    return similar_pairs(
        similarity, tile["text"].combine_chunks(), groups, *_indices_by_role(tile)
    )


def _verified(
    similarity: Similarity,
    sets: DataFrame,
    groups: DataFrame,
    blocks: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Verify the probes in ``visits``, merge the groups of matching sets and return the updated assignments."""

    def merge_groups(tile: pa.Table) -> pa.Table:
        old_groups = tile["group_id"].to_numpy()
        new_groups = old_groups.copy()
        for pair in _find_pairs_in_tile(similarity, tile, new_groups):
            low, high = sorted(new_groups[list(pair)])
            new_groups[new_groups == high] = low
        return pa.table(
            {
                "high": old_groups[old_groups != new_groups],
                "low": new_groups[old_groups != new_groups],
            }
        )

    tiles = _tiles(sets.select("set_id", "text").join(groups, "set_id"), blocks, visits)
    components = connected_components(
        tiles.applyInArrow(merge_groups, "high BIGINT, low BIGINT")
    )
    merged = null_safe_join(
        groups, components.withColumnRenamed("high", "group_id"), ["group_id"], "left"
    )
    return store(merged.selectExpr("set_id", "coalesce(low, group_id) AS group_id"))


def _find_group_representatives(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each candidate row to its ``leader``, the smallest row key in its group."""
    candidates = _find_candidate_rows(docs, similarity)
    sets = _deduplicate_texts(candidates)
    postings = _build_postings(sets, similarity)
    groups = _verified(
        similarity,
        sets,
        sets.selectExpr("set_id", "set_id AS group_id"),
        *_build_initial_probes(postings),
    )
    groups = _verified(
        similarity, sets, groups, *_build_remaining_probes(postings, groups)
    )

    by_digest = sets.select("digest", "set_id").join(groups, "set_id")
    row_groups = store(
        null_safe_join(
            candidates.select(*ROW_KEY, "digest"), by_digest, ["digest"]
        ).select(*ROW_KEY, "group_id")
    )
    leaders = row_groups.groupBy("group_id").agg(
        *to_aliased_columns(leader="min(struct(doc_id, variant))")
    )
    return store(
        null_safe_join(row_groups, leaders, ["group_id"])
        .groupBy(*ROW_KEY)
        .agg(*to_aliased_columns(leader="min(leader)"))
    )


def _with_shingle_count(docs: DataFrame, width: int) -> DataFrame:
    return annotate(
        docs,
        lambda texts: to_struct_array(n_shingles=ShingleSets.of(texts, width).sizes),
        "n_shingles BIGINT",
    )


def group_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. A document's shingle set is its
    distinct runs of ``width`` words, or the whole text if that is shorter. Two documents are linked
    if the Jaccard index of their sets is at least ``threshold``; there are no false negatives.

    A text that is null or has no words has no shingles and no links. A row with a null id has no
    links and a null component. Rows that share an id are evaluated independently.
    """
    leaders = _find_group_representatives(docs, _build_similarity(width, threshold))
    grouped, leader_col = attach(_with_shingle_count(docs, width), leaders, "leader")
    return grouped.withColumns(
        to_column_map(component_id=f"coalesce({leader_col}.doc_id, doc_id)")
    ).drop(leader_col)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group found by :func:`group_near_duplicates`.

    Rows with the same id and text, including nulls, are also deduplicated.
    """
    docs, leader_col = attach(
        docs,
        _find_group_representatives(docs, _build_similarity(width, threshold)),
        "leader",
        distinct=True,
    )
    is_leader = " AND ".join(
        f"{leader_col}.{name} = {key_expr}" for name, key_expr in ROW_KEY.items()
    )
    return docs.filter(f"({is_leader}) IS NOT FALSE").drop(leader_col)


def _find_equivalence_classes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``class_id`` and class row count (``class_copies``) of each set with enough shared shingles to link.

    Sets with the same size and the same non-unique shingles have identical overlap with every other set.
    Within a class, either all pairs are linked (the class is ``tight``) or none are.
    """

    def compute_checksums(rows: DataFrame, alias: str) -> DataFrame:
        checksum = "struct(count(*) AS size, bit_xor(shingle) AS low, bit_xor(xxhash64(shingle)) AS high)"
        return rows.groupBy("set_id").agg(*to_aliased_columns(**{alias: checksum}))

    shingles = flat_map_documents(
        sets,
        partial(_explode_shingles, similarity),
        "shingle BIGINT, set_id BIGINT",
        "set_id",
    )
    unique_shingles = (
        shingles.groupBy("shingle")
        .agg(*to_aliased_columns(owners="count(*)", set_id="first(set_id)"))
        .filter("owners = 1")
    )
    class_key = {
        "size": "whole.size",
        "shared": "whole.size - coalesce(own.size, 0)",
        **{
            field: f"whole.{field} ^ coalesce(own.{field}, 0)"
            for field in ("low", "high")
        },
    }
    numerator, denominator = similarity.threshold.as_integer_ratio()
    with_checksums = sets.join(compute_checksums(shingles, "whole"), "set_id").join(
        compute_checksums(unique_shingles, "own"), "set_id", "left"
    )
    candidates = store(
        with_checksums.select(
            "set_id", "copies", *to_aliased_columns(**class_key)
        ).filter(f"{denominator} * shared >= {numerator} * size")
    )
    classes = candidates.groupBy(*class_key).agg(
        *to_aliased_columns(class_id="min(set_id)", class_copies="sum(copies)")
    )
    tight_expr = f"{denominator} * shared >= {numerator} * (2 * size - shared) AS tight"
    return store(
        null_safe_join(candidates, classes, list(class_key)).selectExpr(
            "set_id", "class_id", "class_copies", tight_expr
        )
    )


def _compute_link_stats(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a ``linked`` struct per candidate row, with its number of ``links`` and its group's ``least_id``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        set_ids = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        groups = set_ids.copy()
        for probe, matches, is_smaller in similar_members(
            similarity, tile["text"].combine_chunks(), *_indices_by_role(tile)
        ):
            link_counts[probe] += copies[matches].sum()
            # Update only smaller matches: a set of the same size counts the link in its own probe.
            link_counts[matches[is_smaller]] += copies[probe]
            if (groups[matches] != groups[probe]).any():
                groups_to_merge = np.unique(groups[np.append(matches, probe)])
                groups[np.isin(groups, groups_to_merge)] = groups_to_merge[0]
        return pa.table({"high": set_ids, "low": groups, "links": link_counts}).filter(
            (link_counts > 0) | (groups != set_ids)
        )

    candidates = _find_candidate_rows(docs, similarity)
    sets = _deduplicate_texts(candidates)
    classes = _find_equivalence_classes(sets, similarity)
    representatives = classes.filter("set_id = class_id").selectExpr(
        "set_id", "class_copies AS copies"
    )
    representatives = store(
        sets.select("set_id", "text").join(representatives, "set_id")
    )
    postings = _build_postings(representatives, similarity)
    blocks, block_postings = _assign_blocks(postings)
    tiles = _tiles(
        representatives,
        blocks,
        _build_block_probes(postings, block_postings, "signature"),
    )
    verified = store(
        tiles.applyInArrow(verify_tile, "high BIGINT, low BIGINT, links BIGINT")
    )
    components = connected_components(
        verified.filter("high <> low").select("high", "low")
    )
    link_totals = verified.groupBy("high").agg(*to_aliased_columns(links="sum(links)"))

    members = sets.select("digest", "copies", "set_id").join(classes, "set_id", "left")
    by_class = link_totals.join(components, "high", "left").withColumnRenamed(
        "high", "class_id"
    )
    by_digest = null_safe_join(members, by_class, ["class_id"], "left").selectExpr(
        "digest",
        "IF(tight OR links > 0, coalesce(low, class_id), set_id) AS group_id",
        "coalesce(links, 0) + IF(tight, class_copies, copies) - 1 AS links",
    )
    row_groups = store(
        null_safe_join(
            candidates.select(*ROW_KEY, "digest"), by_digest, ["digest"]
        ).drop("digest")
    )
    min_ids = row_groups.groupBy("group_id").agg(
        *to_aliased_columns(least_id="min(doc_id)")
    )
    by_row = null_safe_join(row_groups, min_ids, ["group_id"]).groupBy(*ROW_KEY)
    return store(by_row.agg(*to_aliased_columns(linked="min(struct(least_id, links))")))


def count_links(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Add ``n_links``, the number of other rows that :func:`group_near_duplicates` links directly to each row.

    Exact duplicates, and texts that differ only in unique shingles, are counted as one equivalence class
    without being compared. Every link between classes must be verified, so the cost of a group is
    quadratic in its number of classes, distributed over many tasks.
    """
    docs, stats_col = attach(
        docs, _compute_link_stats(docs, _build_similarity(width, threshold)), "linked"
    )
    return docs.withColumns(
        to_column_map(n_links=f"coalesce({stats_col}.links, 0)")
    ).drop(stats_col)


def group_and_count_links(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add the columns of both :func:`group_near_duplicates` and :func:`count_links` in one pass over the links."""
    docs, stats_col = attach(
        _with_shingle_count(docs, width),
        _compute_link_stats(docs, _build_similarity(width, threshold)),
        "linked",
    )
    output_columns = to_column_map(
        component_id=f"coalesce({stats_col}.least_id, doc_id)",
        n_links=f"coalesce({stats_col}.links, 0)",
    )
    return docs.withColumns(output_columns).drop(stats_col)
