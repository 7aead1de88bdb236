"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and full shingle sets verify them.

Candidate pairs are never materialized, and buckets are never truncated:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Nodes that share a band form a bucket. Buckets with the same minimum node, their *pivot*, are merged into one
   *cell*, which avoids shuffling a shingle set once per band.
3. Each cell is partitioned into bounded blocks that all include the pivot. A task finds the edges within a block and
   emits only a spanning forest. This resolves typical cells and connects very large groups of duplicates.
4. Multi-block cells that are still disconnected repeat step 3, using exact buckets of rare shingles instead of bands.
   This separates texts that only share a template, regardless of how many there are.
5. In the remaining cells, nodes outside the largest component are compared with all other nodes, one block pair (*tile*)
   at a time. Only this step is quadratic, and only in nodes too close to the threshold for any bound to prune.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickledger.llm.documents import KEY, join_document_results, document_key
from clickledger.llm.sketches import Sketcher
from clickledger.llm.tasks import apply_text_udf, temp_column_name, with_struct_fields
from clickledger.operators.identity import connected_components
from clickledger.operators.lookups import lookup_join
from clickledger.workspace import stage

# Target number of shingles per block. A fixed overhead per set also bounds the number of tiny sets in a block.
SHINGLES_PER_BLOCK = 1_000_000
_SET_OVERHEAD = 250
# Large blocks only reduce replication. Where replication is low, scale blocks by this factor to balance the load.
_SMALL_BLOCK = 1 / 8


def group_near_duplicates(
    docs: DataFrame,
    sketcher: Sketcher = Sketcher(),
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    The full ``text`` is split into words on ASCII whitespace, with A to Z lowercased. Each connected component of near
    duplicates is identified by its smallest document id. Exactly one row per component is kept: the one with the
    smallest id (nulls last), with ties broken by the smallest text hash. This also deduplicates identical rows. A text
    that is null or has no words has no shingles, matches nothing and is always kept. Other columns are ignored, and
    empty input returns no rows.
    """
    signatures = stage(_compute_signatures(docs, sketcher), "signatures")
    non_empty_docs = signatures.filter(F.col("n_shingles") > 0)
    node_by_digest = non_empty_docs.groupBy("set_digest").agg(
        F.min("row").alias("node")
    )
    doc_nodes = stage(
        lookup_join(non_empty_docs.drop("bands"), node_by_digest, ["set_digest"]).drop(
            "set_digest"
        ),
        "nodes",
    )
    nodes = doc_nodes.filter(F.col("row") == F.col("node")).select(
        "node", *KEY, "n_shingles"
    )
    bands = non_empty_docs.join(
        nodes.select(F.col("node").alias("row")), "row", "left_semi"
    )
    candidates = _find_lsh_candidates(
        bands.select(F.col("row").alias("node"), F.explode("bands").alias("band"))
    )
    weight = (F.col("n_shingles") + _SET_OVERHEAD) / shingles_per_block
    members = stage(
        candidates.join(nodes, "node").withColumn(
            "weight", F.least(weight, F.lit(1.0))
        ),
        "candidates",
    )
    labelled = stage(
        _with_component_label(doc_nodes, _find_components(docs, members, sketcher)),
        "components",
    )

    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *KEY, "row")
    canonical_docs = labelled.groupBy("label").agg(F.min(sort_key).alias("first"))
    component_id = F.col("first.doc_id").alias("component_id")
    is_kept = (F.col("row") == F.col("first.row")).alias("kept")
    grouped = lookup_join(labelled, canonical_docs, ["label"]).select(
        *KEY, "n_shingles", component_id, is_kept
    )
    empty_docs = signatures.filter(F.col("n_shingles") == 0)
    return grouped.union(empty_docs.select(*KEY, "n_shingles", "doc_id", F.lit(True)))


def drop_near_duplicates(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Return the documents that :func:`group_near_duplicates` keeps, with all their columns."""
    keep_flags = group_near_duplicates(docs, sketcher).groupBy(*KEY)
    keep_flags = keep_flags.agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    duplicates = stage(keep_flags.filter(~F.col("all_stay")), "duplicates")
    result_col = temp_column_name()
    unique_docs = join_document_results(docs, duplicates, result_col, "left_anti")
    repeated_keys = duplicates.filter("one_stays")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_document_results(docs, repeated_keys, result_col, "inner")
        .dropDuplicates([result_col])
        .drop(result_col)
    )


def _compute_signatures(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    def compute_signature(text: bytes | None) -> tuple:
        shingles = sketcher.shingles(text or b"")
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            sketcher.band_keys(sketcher.samples(shingles)),
        )

    schema = "n_shingles long, set_digest binary, bands array<long>"
    keyed_docs = docs.select(*document_key(), "text")
    signatures = with_struct_fields(
        keyed_docs,
        apply_text_udf(docs.sparkSession, "text", schema, lambda: compute_signature),
    ).drop("text")
    return signatures.withColumn("row", F.monotonically_increasing_id())


def _find_lsh_candidates(bands: DataFrame) -> DataFrame:
    """Return ``(cell, node)`` for nodes that share a band with another node. The cell id is its buckets' pivot."""
    buckets = bands.groupBy("band").agg(
        F.min("node").alias("cell"), F.count("*").alias("size")
    )
    return (
        lookup_join(bands, buckets.filter(F.col("size") > 1), ["band"])
        .select("cell", "node")
        .distinct()
    )


def _find_components(
    docs: DataFrame, members: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return ``(node, component)`` for every node with at least one edge."""
    # This is the only join against the full corpus. All search passes reuse the staged candidate texts.
    candidates = join_document_results(
        docs.select("doc_id", "text"),
        members.select("node", *KEY).distinct(),
        "member",
        "inner",
    )
    texts = stage(
        candidates.select("member.node", "text").dropDuplicates(["node"]),
        "candidate-texts",
    )

    def compute_components(tiled_members: DataFrame) -> DataFrame:
        return stage(
            connected_components(_find_verified_edges(texts, tiled_members, sketcher)),
            "linked",
        )

    tiled_members = _assign_diagonal_tiles(members.withColumn("label", F.col("node")))
    components = compute_components(tiled_members)
    for assign_tiles in (
        lambda df: _assign_diagonal_tiles(
            _regroup_by_prefix_filter(texts, df, sketcher)
        ),
        _tiles_across_blocks,
    ):
        unresolved = _find_unresolved_members(tiled_members, components)
        if unresolved.isEmpty():
            break
        tiled_members = assign_tiles(unresolved)
        components = _merge_components(components, compute_components(tiled_members))
    return components


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Update the components with ``merges``, whose nodes are existing component ids or previously isolated nodes."""
    joined = lookup_join(
        components, merges.toDF("component", "merged"), ["component"], "left"
    )
    relabelled = joined.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return stage(
        relabelled.union(merges.join(components, "node", "left_anti")), "merged"
    )


def _find_unresolved_members(
    tiled_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of cells that span multiple blocks and multiple components, with their current labels."""
    members = _with_component_label(
        tiled_members.filter(F.col("n_blocks") > 1).select("cell", "node", "weight"),
        components,
    )
    unresolved_cells = (
        members.groupBy("cell").agg(_has_multiple_labels()).filter("is_mixed")
    )
    return stage(
        lookup_join(members, unresolved_cells, ["cell"], "left_semi"), "unsettled"
    )


def _regroup_by_prefix_filter(
    texts: DataFrame, members: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Assign members to new cells using prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008).

    Two sets are compared in the bucket of their rarest shared shingle. Their overlap is bounded by its ``reach``: the
    number of shingles in a set that are at least as frequent. A set is excluded from buckets where this is too small.
    """
    reach = F.col("reach")
    size = F.col("size")
    min_percent = sketcher.min_percent
    shingle_sets = stage(
        _build_shingle_blocks(texts, members, sketcher), "shingle-sets"
    )
    prefixes = stage(
        _explode_prefix_shingles(shingle_sets, min_percent), "rare-shingles"
    )

    with_min_size = lookup_join(
        prefixes,
        prefixes.groupBy("shingle").agg(F.min(size).alias("smallest")),
        ["shingle"],
    )
    candidates = with_min_size.filter(
        (100 + min_percent) * reach >= min_percent * (size + F.col("smallest"))
    )
    # Use the set with the fewest rarer shingles as the pivot, since it is the most likely to match all the others.
    pivot = F.min_by("node", F.struct(size - reach, size, "node")).alias("cell")
    buckets = (
        candidates.groupBy("shingle")
        .agg(pivot, _has_multiple_labels())
        .filter("is_mixed")
    )
    cells = (
        lookup_join(candidates, buckets, ["shingle"]).select("cell", "node").distinct()
    )
    return stage(
        cells.join(shingle_sets.select("node", "weight", "label"), "node"), "candidates"
    )


def _build_shingle_blocks(
    texts: DataFrame, members: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return each node once with its ``shingles`` and a bounded ``block`` of its first cell, co-locating similar sets."""

    def extract_shingles(text: bytes) -> tuple:
        return (sketcher.shingles(text).view(np.int64),)

    nodes = members.groupBy("node", "weight", "label").agg(F.min("cell").alias("cell"))
    block_counts = nodes.groupBy("cell").agg(
        F.ceil(F.sum("weight") / _SMALL_BLOCK).alias("n_blocks")
    )
    node_blocks = lookup_join(nodes, block_counts, ["cell"]).withColumn(
        "block", F.xxhash64("cell", _block_id(F.col("n_blocks")))
    )
    shingles_struct = apply_text_udf(
        texts.sparkSession, "text", "shingles array<long>", lambda: extract_shingles
    )
    return with_struct_fields(texts.join(node_blocks, "node"), shingles_struct).select(
        "block", "node", "weight", "label", "shingles"
    )


def _count_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return ``(block, shingle, count)`` for shingles that occur in multiple sets, counted across all blocks.

    Counts are pre-aggregated per block, so a shingle produces one row per block no matter how many sets contain it.
    """

    def count_block_shingles(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            pc.list_flatten(block["shingles"]).to_numpy(), return_counts=True
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(shingles)),
                "shingle": shingles,
                "count": counts,
            }
        )

    blocks = shingle_sets.select("block", "shingles").groupBy("block")
    partial_counts = blocks.applyInArrow(
        count_block_shingles, "block long, shingle long, count long"
    )
    return partial_counts.withColumn(
        "count", F.sum("count").over(Window.partitionBy("shingle"))
    ).filter(F.col("count") > 1)


def _explode_prefix_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per set and shared shingle whose ``reach`` is at least ``min_percent`` of the set's ``size``."""

    def extract_prefixes(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        shingles_by_frequency = shared_counts.sort_by(
            [("count", "descending"), ("shingle", "ascending")]
        )["shingle"]
        shingles = block["shingles"].combine_chunks()
        frequency_ranks = pc.index_in(
            shingles.flatten(), shingles_by_frequency.combine_chunks()
        )
        entries = pa.table(
            {"owner": shingles.value_parent_indices(), "place": frequency_ranks}
        ).drop_null()
        entries = entries.sort_by([("owner", "ascending"), ("place", "ascending")])
        set_indices = entries["owner"].to_numpy()
        sizes = block["size"].to_numpy()
        reach = np.arange(1, len(set_indices) + 1) - np.searchsorted(
            set_indices, set_indices
        )
        in_prefix = 100 * reach >= min_percent * sizes[set_indices]
        prefixes = block.select(["node", "label", "size"]).take(set_indices[in_prefix])
        prefixes = prefixes.append_column(
            "shingle", shingles_by_frequency.take(entries["place"].filter(in_prefix))
        )
        return prefixes.append_column("reach", pa.array(reach[in_prefix]))

    sets_with_size = shingle_sets.select(
        "block",
        "node",
        "label",
        F.size("shingles").cast("long").alias("size"),
        "shingles",
    )
    blocks = sets_with_size.groupBy("block").cogroup(
        _count_shared_shingles(shingle_sets).groupBy("block")
    )
    return blocks.applyInArrow(
        extract_prefixes, "node long, label long, size long, shingle long, reach long"
    )


def _has_multiple_labels() -> Column:
    return (F.min("label") != F.max("label")).alias("is_mixed")


def _with_component_label(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``label`` column with the node's component id, or the node id if it has no edges."""
    joined = lookup_join(rows, components, ["node"], "left")
    return joined.withColumn("label", F.coalesce("component", "node")).drop("component")


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Partition each cell into blocks for within-block comparison, replicating the pivot to every block."""
    is_pivot = F.col("node") == F.col("cell")
    n_blocks = F.col("n_blocks")
    block_counts = members.groupBy("cell").agg(
        F.ceil(_total_weight(~is_pivot) / _SMALL_BLOCK).alias("n_blocks")
    )
    block_ids = F.when(is_pivot, _index_sequence(n_blocks)).otherwise(
        F.array(_block_id(n_blocks))
    )
    with_block_counts = stage(lookup_join(members, block_counts, ["cell"]), "cells")
    return with_block_counts.withColumn(
        "tiles", F.transform(block_ids, lambda block: _tile_assignment(block, block))
    )


def _tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Split each cell into core (largest component) and non-core blocks, and tile all pairs except core-to-core."""
    component_weights = members.groupBy("cell", "label").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("cell").agg(
        F.max_by("label", "weight").alias("core")
    )
    members = stage(lookup_join(members, largest_components, ["cell"]), "cores")
    outside_core = F.col("label") != F.col("core")
    core_block_weight = F.greatest(
        F.least(_total_weight(outside_core), F.lit(1.0)), F.lit(_SMALL_BLOCK)
    )
    block_counts = members.groupBy("cell").agg(
        F.ceil(_total_weight(outside_core)).alias("n_outer"),
        F.ceil(_total_weight(~outside_core) / core_block_weight).alias("n_core"),
    )
    n_outer = F.col("n_outer")
    n_core = F.col("n_core")
    own_block = F.when(outside_core, _block_id(n_outer)).otherwise(
        n_outer + _block_id(n_core)
    )
    partner_blocks = _index_sequence(
        F.when(outside_core, n_outer + n_core).otherwise(n_outer)
    )
    with_block_counts = lookup_join(
        members, stage(block_counts, "block-counts"), ["cell"]
    )
    return with_block_counts.withColumn(
        "tiles",
        F.transform(
            partner_blocks, lambda partner: _tile_assignment(own_block, partner)
        ),
    )


def _find_verified_edges(
    texts: DataFrame, members: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return verified edges between the labels of members that share one of their ``tiles``.

    Full shingle sets are recomputed here for candidates only. Storing them all would take more space than the corpus.
    """

    def compute_features(text: bytes) -> tuple:
        shingles = sketcher.shingles(text)
        return (
            shingles.tobytes(),
            sketcher.odd_sketch(sketcher.samples(shingles)).tobytes(),
        )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("on_right", "ascending"), ("label", "ascending")])
        shingle_sets = [
            np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
        ]
        sketches = np.frombuffer(
            b"".join(tile["sketch"].to_pylist()), np.uint64
        ).reshape(len(shingle_sets), -1)
        n_left = (
            None
            if tile["left"][0] == tile["right"][0]
            else tile["on_right"].to_pylist().count(False)
        )
        edges = list(
            sketcher.spanning_links(
                shingle_sets, sketches, tile["label"].to_numpy(), n_left
            )
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    # The collected list is bounded: a node has at most one cell per band or per rare shingle.
    cells_by_node = members.groupBy("node", "label").agg(
        F.collect_list(F.struct("cell", "tiles")).alias("cells")
    )
    features_struct = apply_text_udf(
        texts.sparkSession,
        "text",
        "shingles binary, sketch binary",
        lambda: compute_features,
    )
    node_features = with_struct_fields(
        texts.join(cells_by_node, "node"), features_struct
    )
    cell_rows = node_features.select("label", "shingles", "sketch", F.inline("cells"))
    tile_rows = cell_rows.select(
        "label", "shingles", "sketch", "cell", F.inline("tiles")
    )
    return tile_rows.groupBy("cell", "left", "right").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _total_weight(condition: Column) -> Column:
    """Sum the weights of members matching ``condition``, in units of full blocks."""
    return F.sum(F.when(condition, F.col("weight")).otherwise(0.0))


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _tile_assignment(own: Column, partner: Column) -> Column:
    """Return the tile that compares blocks ``own`` and ``partner``, and whether ``own`` is on its right side."""
    left = F.least(own, partner)
    right = F.greatest(own, partner)
    return F.struct(
        left.alias("left"), right.alias("right"), (own > partner).alias("on_right")
    )
