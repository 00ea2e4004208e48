"""Near-duplicate clustering with an exact n-gram Jaccard self-join based on prefix trees.

1. Shingle sets are sorted in a global order (``build_shingle_sets``). Identical sets are deduplicated, as is each
   *family* of sets that differ only in shingles unique to each set, such as a form filled in a million times.
2. Prefix filtering: similar sets share a prefix token. Each such token has a leader, the first set containing it, and
   a set is shuffled once per leader. A long text with one near duplicate is thus shuffled once, not once per token.
3. Each leader's sets are partitioned into blocks of bounded size. A task indexes one block in a prefix tree and probes
   it with another. A pair is counted only under the leader of its first common token, and hence exactly once.
4. Tasks emit link counts and a spanning forest, never the pairs. Connected components then merges the forests.

Counting all links requires comparing every pair of blocks. Clustering does not: once most of a large group is known to
be connected, only the remaining sets are compared with the whole group.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.functions.columns import null_to_zero, sum_where
from dealmart.llm.batches import from_list_array
from dealmart.llm.prefix_tree import Sets, find_similar_sets
from dealmart.llm.rows import ORIGINAL, pack_original_rows, unpack_original_rows
from dealmart.llm.shingle_sets import ShingleSets, min_overlap, build_shingle_sets
from dealmart.operators.graph import connected_components
from dealmart.operators.joins import lookup_join, salted_join
from dealmart.sources.scratch import materialize

_TOKENS_PER_BLOCK = 500_000
_NODE = "struct<doc_id bigint, set_id bigint>"


def jaccard_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_sets: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each ``(doc_id, text)`` row.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text's shingles are its distinct n-grams of
    ``width`` words, compared by hash; a shorter text forms a single shingle. Two rows are linked when the Jaccard
    similarity of their shingle sets is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` counts the other directly linked rows; it is omitted if ``count_links`` is false.
    ``block_sets`` controls task size and does not affect the result.

    Texts are never truncated. Null texts and texts without words have empty sets and are never linked. Rows with a
    null id are not linked either, and get a null component. Rows with duplicate ids are each compared by their own text.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    sets = build_shingle_sets(documents, width, ratio)

    min_ids = [F.min(name).alias(name) for name in ("set_id", "doc_id")]
    families = materialize(
        sets.ordered.groupBy("family").agg(*min_ids, F.sum("copies").alias("copies"))
    )
    representatives = materialize(
        sets.ordered.select("set_id", "n_shingles", "tokens").join(
            families.drop("family"), "set_id"
        )
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _link_blocks(tile, ratio)

    def find_links(members: DataFrame) -> DataFrame:
        tiles = _tiles(members, representatives, block_sets).groupBy(
            "leader", "low_block", "high_block"
        )
        return materialize(
            tiles.applyInArrow(join_tile, f"node {_NODE}, root {_NODE}, n_links bigint")
        )

    members = _group_by_leader(representatives, ratio)
    linked = (
        find_links(members.withColumn("settled", F.lit(False)))
        if count_links
        else _find_component_links(members, find_links, block_sets)
    )
    groups = _compute_components(sets, families, linked, ratio).where("n_links > 0")
    result = salted_join(sets.documents, groups, ["digest"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        null_to_zero("n_links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_groups`` component, preserving all columns.

    Unlinked rows are kept, including all empty texts and rows with a null id. Rows with the same id count as one
    document: if any of them represents its component, the row whose text sorts first is kept.
    """
    groups = jaccard_groups(documents, width, threshold, count_links=False).dropna(
        subset="doc_id"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.expr("any(doc_id = component_id)").alias("stays")
    )
    duplicate_ids = materialize(id_stats.where("n > 1 OR NOT stays").drop("n"))
    flagged = lookup_join(
        pack_original_rows(documents, "doc_id"), duplicate_ids, ["doc_id"]
    )
    unique_docs = unpack_original_rows(flagged.where(F.isnull("stays")))
    if duplicate_ids.where("stays").isEmpty():
        return unique_docs
    first_row = F.min_by(
        ORIGINAL, F.struct(f"{ORIGINAL}.text", F.to_json(ORIGINAL))
    ).alias(ORIGINAL)
    return unique_docs.union(
        unpack_original_rows(flagged.where("stays").groupBy("doc_id").agg(first_row))
    )


def _compute_components(
    sets: ShingleSets, families: DataFrame, linked: DataFrame, threshold: Fraction
) -> DataFrame:
    """Derive ``component_id`` and ``n_links`` for each ``digest`` from the links between families."""
    components = connected_components(linked.select("node", "root")).select(
        "node.set_id", "component"
    )
    link_counts = linked.groupBy("node.set_id").agg(
        F.sum("n_links").alias("outer_links")
    )
    overlap = F.col("family.n_tokens").cast("bigint")
    size = F.col("family.n_shingles")
    has_internal_links = (
        overlap * threshold.denominator >= (2 * size - overlap) * threshold.numerator
    )
    family_stats = (
        families.join(link_counts, "set_id", "left")
        .join(components, "set_id", "left")
        .select(
            "family",
            F.coalesce("component.doc_id", "doc_id").alias("family_component"),
            F.when(has_internal_links, F.col("copies")).alias("linked_copies"),
            "outer_links",
        )
    )
    linked_families = family_stats.dropna(
        "all", subset=["linked_copies", "outer_links"]
    )
    members = salted_join(
        sets.ordered.select("set_id", "family"), linked_families, ["family"], "inner"
    )
    return sets.distinct.join(members, "set_id", "left").select(
        "digest",
        F.coalesce("family_component", "doc_id").alias("component_id"),
        (F.coalesce("linked_copies", "copies") - 1 + null_to_zero("outer_links")).alias(
            "n_links"
        ),
    )


def _group_by_leader(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and ``leader``; ``led`` lists the set's prefix tokens assigned to that leader."""
    prefix = F.slice(
        "tokens", 1, (F.size("tokens") - min_overlap(threshold) + 1).cast("int")
    )
    postings = sets.select("set_id", "n_shingles", F.explode(prefix).alias("token"))
    leaders = postings.groupBy("token").agg(
        F.min("set_id").alias("leader"), F.count("*").alias("holders")
    )
    assigned = salted_join(
        postings, materialize(leaders.where("holders > 1")), ["token"], "inner"
    )
    return materialize(
        assigned.groupBy("leader", "set_id", "n_shingles").agg(
            F.collect_list("token").alias("led")
        )
    )


def _find_component_links(
    members: DataFrame, find_links: Callable[[DataFrame], DataFrame], block_sets: int
) -> DataFrame:
    """Find a subset of the links that is sufficient to compute the exact connected components.

    The first pass compares each leader's sets with a one-block sample of them. Further links within the largest
    resulting component are redundant, so the second pass skips only those pairs.
    """
    large_groups = materialize(
        members.groupBy("leader")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > block_sets)
    )
    if large_groups.isEmpty():
        return find_links(members.withColumn("settled", F.lit(False)))
    members = lookup_join(members, large_groups, ["leader"])
    initial_links = find_links(
        members.withColumn(
            "settled",
            null_to_zero(F.pmod(F.xxhash64("set_id"), F.col("crowd"))) >= block_sets,
        )
    )
    components = connected_components(initial_links.select("node", "root")).select(
        "node.set_id", "component"
    )
    assigned = members.dropna(subset="crowd").join(components, "set_id", "left")
    assigned = materialize(
        assigned.withColumn("component", F.coalesce("component.set_id", "set_id"))
    )
    component_sizes = assigned.groupBy("leader", "component").count()
    largest = materialize(
        component_sizes.groupBy("leader").agg(
            F.max_by("component", "count").alias("largest")
        )
    )
    return initial_links.union(
        find_links(
            lookup_join(assigned, largest, ["leader"]).withColumn(
                "settled", F.expr("component = largest")
            )
        )
    )


def _tiles(members: DataFrame, sets: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each set to every block pair it belongs to, except pairs of ``settled`` blocks (numbered last)."""
    settled = F.col("settled")
    n_active = F.col("loose_blocks")

    def count_blocks(condition: Column) -> Column:
        n_blocks = F.greatest(
            F.count_if(condition) / block_sets,
            sum_where(condition, "n_shingles") / _TOKENS_PER_BLOCK,
        )
        return F.ceil(n_blocks).cast("int")

    counts = count_blocks(~settled).alias("loose_blocks"), count_blocks(settled).alias(
        "settled_blocks"
    )
    assigned = salted_join(
        members,
        members.groupBy("leader").agg(*counts).where(n_active > 0),
        ["leader"],
        "inner",
    )
    set_hash = F.hash("set_id")
    block = F.when(
        settled, n_active + F.pmod(set_hash, F.col("settled_blocks"))
    ).otherwise(F.pmod(set_hash, n_active))
    n_replicas = F.when(settled, n_active).otherwise(n_active + F.col("settled_blocks"))
    assigned = assigned.select(
        "leader", "set_id", "led", block.alias("block"), n_replicas.alias("partners")
    )
    replicated = assigned.join(sets, "set_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    return replicated.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )


def _link_blocks(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Join two blocks, or self-join one. Return each linked ``node``, its spanning tree ``root`` and ``n_links``."""
    tile = tile.sort_by("block").combine_chunks()
    hashes, bounds = from_list_array(tile["tokens"])
    vocabulary, tokens = np.unique(hashes, return_inverse=True)
    is_leader_token = np.zeros(len(vocabulary), bool)
    is_leader_token[vocabulary.searchsorted(from_list_array(tile["led"])[0])] = True
    sizes = tile["n_shingles"].to_numpy()
    copies = tile["copies"].to_numpy()

    def slice_sets(start: int, end: int) -> Sets:
        return Sets(
            tokens[bounds[start] : bounds[end]],
            bounds[start : end + 1] - bounds[start],
            sizes[start:end],
        )

    build_end = (
        tile["block"].to_numpy().searchsorted(tile["low_block"][0].as_py(), "right")
    )
    probe_start = tile["block"].to_numpy().searchsorted(tile["high_block"][0].as_py())
    id_order = np.lexsort((tile["set_id"].to_numpy(), tile["doc_id"].to_numpy()))
    n_links = np.zeros(len(tile), np.int64)
    roots = id_order.argsort()
    if build_end > 0 and probe_start < len(tile):
        for build_idx, probes in find_similar_sets(
            slice_sets(0, build_end),
            slice_sets(probe_start, len(tile)),
            threshold,
            is_leader_token,
        ):
            matches = probes[probes + probe_start > build_idx] + probe_start
            n_links[build_idx] += copies[matches].sum()
            n_links[matches] += copies[build_idx]
            merged = np.zeros(len(tile), bool)
            merged[roots[matches]] = merged[roots[build_idx]] = True
            roots[merged[roots]] = merged.argmax()
    nodes = tile.select(["doc_id", "set_id"]).to_struct_array()
    return pa.table(
        {"node": nodes, "root": nodes.take(id_order[roots]), "n_links": n_links}
    ).filter(n_links > 0)
