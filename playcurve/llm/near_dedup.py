"""Cluster near-duplicate documents using DartMinHash LSH banding and exact verification.

Candidate pairs are never enumerated per LSH bucket. Each bucket is keyed by its minimum document
id, the *pivot*, and buckets with the same pivot form a *candidate group*. A task computes a group's
connected components under exact similarity and emits one edge per document.

A group too large for one task, an *oversized group*, is hash-partitioned into blocks, with the
pivot replicated to each. This resolves a huge group of near-duplicates in linear time. If unmatched
members remain, the step is repeated around the *hub*, the member that adds the least to the group's
shared content. Blocks are then compared pairwise only if their members are not yet connected and
their weight bounds still allow a match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcurve.llm.arrays import list_array, split_text_batches
from playcurve.llm.buckets import find_shared_occurrences
from playcurve.llm.corpus import (
    MaterializeFn,
    select_id_and_text,
    deduplicate_by_id,
    get_partition_count,
    steps,
    estimate_input_bytes,
)
from playcurve.llm.darts import (
    WeightedSets,
    compute_band_keys,
    compute_dart_signatures,
    build_shingle_sets,
)
from playcurve.operators.balance import (
    lookup_join,
    prefilter_by_ids,
    ensure_min_parallelism,
)
from playcurve.operators.graph import connected_components
from playcurve.sources.workspace import materialize

BLOCK_BYTES = 2 << 20
_INPUT_BYTES_PER_BUCKET = 8 << 20
_ROUNDING_TOLERANCE = 1e-9
# Shingle weights are below 32, so a scaled weight fits in 31 bits.
_WEIGHT_SCALE = 1 << 26


def find_connected_components(sets: WeightedSets, threshold: float) -> np.ndarray:
    """Label each text with the lowest index in its component of the weighted Jaccard graph."""
    owners, weights = sets.owners, sets.weights
    totals = np.bincount(owners, weights)
    threshold = threshold - _ROUNDING_TOLERANCE
    _, elements, doc_freqs = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[elements] > 1
    owners = owners[is_shared]
    elements = elements[is_shared]
    weights = weights[is_shared]
    offsets = np.searchsorted(owners, np.arange(len(totals) + 1))

    roots = np.arange(len(totals))
    unvisited = np.bincount(owners, weights, len(totals)) >= threshold * totals
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier and unvisited.any():
            node = frontier.pop()
            node_slice = slice(offsets[node], offsets[node + 1])
            node_weights = np.bincount(
                elements[node_slice], weights[node_slice], len(doc_freqs)
            )
            overlap = np.bincount(
                owners, np.minimum(weights, node_weights[elements]), len(totals)
            )
            matches = np.flatnonzero(
                unvisited & (overlap >= threshold * (totals + totals[node] - overlap))
            )
            roots[matches], unvisited[matches] = root, False
            frontier += matches.tolist()
    return roots


def _hash_to_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.expr(blocks))


@dataclass(frozen=True)
class NearDuplicates:
    """Cluster documents whose shingles have weighted Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` lower-cased words; a shorter text is a single shingle. Every
    match is verified exactly. A pair at the threshold is missed with probability
    ``(1 - threshold ** band_size) ** bands``, by default 1 in 20,000, and more similar pairs far
    less often. A task compares about ``block_size`` documents, or twice that for a pair of blocks;
    buckets are never truncated.

    Null text is treated as empty, and all texts without words form one cluster. Rows with a null id
    are dropped; for duplicate ids, the row with the greatest text is kept. Texts are never
    truncated. Empty input returns no rows. Other columns do not affect clustering.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_size: int = 256

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id``, the minimum id in its cluster."""
        texts = deduplicate_by_id(select_id_and_text(docs))
        labelled = texts.select("doc_id").join(
            self._duplicates(texts), "doc_id", "left"
        )
        return labelled.select(
            "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
        )

    def representatives(self, docs: DataFrame) -> DataFrame:
        """Return the row with the minimum id in each cluster, keeping all columns."""
        docs = deduplicate_by_id(docs)
        return docs.join(
            self._duplicates(select_id_and_text(docs)), "doc_id", "anti"
        ).select(docs["*"])

    def _duplicates(self, texts: DataFrame) -> DataFrame:
        """Return the ``class_id`` of every document that is not its cluster's representative.

        Exact duplicates skip the search and the graph, and inherit the cluster of their
        lowest-id copy.
        """
        with steps(texts.sparkSession) as save:
            signatures = save(self._signed(ensure_min_parallelism(texts, "doc_id")))
            exact_dups = save(
                _non_pivot_rows(signatures.select("doc_id", "digest"), "digest", save)
            )
            distinct = signatures.join(exact_dups.select("doc_id"), "doc_id", "anti")
            banded = distinct.select("doc_id", F.explode("bands").alias("band"))
            members = save(_with_pivots(banded, "band", save).distinct())

            edges = self._links(
                members, texts, signatures.select("doc_id", "total"), save
            )
            labels = connected_components(save(edges.distinct().toDF("a", "b")), save)
            near_dups = save(
                _non_pivot_rows(labels.toDF("doc_id", "component"), "component", save)
            )
            exact_dups = lookup_join(
                exact_dups,
                near_dups.toDF("pivot", "first"),
                ["pivot"],
                "doc_id",
                "left",
            )
            exact_labels = exact_dups.selectExpr(
                "doc_id", "coalesce(first, pivot) AS class_id"
            )
            return materialize(exact_labels.union(near_dups))

    def _signed(self, texts: DataFrame) -> DataFrame:
        """Compute each text's ``digest``, LSH keys (``bands``) and ``total`` shingle weight."""

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                sets = build_shingle_sets(batch["text"], self.shingle_words)
                keys = compute_band_keys(
                    compute_dart_signatures(sets, self.bands * self.band_size),
                    self.bands,
                )
                bands = list_array(keys.ravel(), np.full(len(batch), self.bands))
                totals = pa.array(np.bincount(sets.owners, sets.weights))
                batch = batch.drop_columns("text").append_column("bands", bands)
                yield batch.append_column("total", totals)

        with_digest = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        schema = "doc_id long, digest binary, bands array<long>, total double"
        return with_digest.mapInArrow(compute_signatures, schema)

    def _links(
        self,
        members: DataFrame,
        texts: DataFrame,
        totals: DataFrame,
        save: MaterializeFn,
    ) -> DataFrame:
        """Return edges that connect all similar documents within each candidate group."""
        load = F.greatest(
            F.lit(1 / self.block_size), F.octet_length("text") / BLOCK_BYTES
        )
        texts = prefilter_by_ids(texts, "doc_id", members).join(
            members, "doc_id", "semi"
        )
        texts = save(texts.withColumn("load", F.least(load, F.lit(1.0))))
        loads = texts.select("doc_id", "load")

        block_counts = (
            members.join(loads, "doc_id").groupBy("pivot").agg(F.ceil(F.sum("load")))
        )
        oversized_groups = save(
            block_counts.toDF("pivot", "blocks").filter("blocks > 1")
        )
        members = lookup_join(
            members, oversized_groups, ["pivot"], "doc_id", "left"
        ).fillna(1, "blocks")
        roots = save(self._roots(_assign_pivot_blocks("pivot", members), texts))

        oversized_members = lookup_join(
            roots, oversized_groups, ["pivot"], "doc_id", "semi"
        )
        if oversized_members.filter("root <> pivot").count():
            shared_weights = self._shared_weights(
                texts.join(oversized_members, "doc_id", "semi")
            )
            weights = shared_weights.join(totals, "doc_id").join(loads, "doc_id")
            # Upper bound: the best possible match contains the shared shingles and nothing else.
            candidates = weights.filter(self._could_link("shared"))
            oversized_members = save(
                oversized_members.distinct().join(candidates, "doc_id")
            )
            roots = roots.union(self._crowd_roots(oversized_members, texts, save))
        return roots.select("doc_id", "root").filter("doc_id <> root")

    def _could_link(self, other_total_col: str) -> Column:
        """Check if a text's ``shared`` weight allows a match with a text of the given weight."""
        union = F.col("total") + F.col(other_total_col) - F.col("shared")
        return F.col("shared") >= (self.threshold - 2 * _ROUNDING_TOLERANCE) * union

    def _crowd_roots(
        self, members: DataFrame, texts: DataFrame, save: MaterializeFn
    ) -> DataFrame:
        """Find edges within oversized groups that the pivot pass may have missed."""
        members = members.withColumn("with_pivot", F.expr("root = pivot")).drop("root")
        hubs = members.groupBy("pivot").agg(
            F.expr(
                "min(struct(2 * total - shared AS bulk, doc_id, with_pivot)) AS hub"
            ),
            F.expr("min(total) AS lightest"),
            F.expr("ceil(sum(load)) AS blocks"),
            F.expr("every(with_pivot) AS settled"),
        )
        members = lookup_join(
            members, save(hubs.filter("NOT settled")), ["pivot"], "doc_id"
        )
        members = members.filter(self._could_link("lightest"))
        candidates = members.filter(
            "doc_id = hub.doc_id OR NOT (with_pivot AND hub.with_pivot)"
        )
        roots = save(
            self._roots(
                _assign_pivot_blocks("hub.doc_id", candidates), texts
            ).distinct()
        )

        linked_to_hub = F.expr("root <=> hub.doc_id")
        linked_to_pivot = F.col("with_pivot") | (
            linked_to_hub & F.col("hub.with_pivot")
        )
        # In any matching pair, at least one text could match a text of its own total weight.
        skip_flags = [linked_to_pivot, linked_to_hub, ~self._could_link("total")]
        members = save(members.join(roots, ["doc_id", "pivot"], "left"))
        return roots.union(
            self._roots(_assign_pairwise_tiles(members, skip_flags), texts)
        )

    def _roots(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Find each document's component root within each of its pivot's ``tiles``.

        The root is the component's document flagged ``leads``, if any, or else its minimum id.
        """

        def find_tile_roots(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("leads", "descending"), ("doc_id", "ascending")])
            sets = build_shingle_sets(tile["text"].combine_chunks(), self.shingle_words)
            roots = tile["doc_id"].take(find_connected_components(sets, self.threshold))
            return tile.select(["doc_id", "pivot"]).append_column("root", roots)

        return (
            assignments.join(texts.select("doc_id", "text"), "doc_id")
            .select(
                "doc_id", "pivot", "leads", F.explode("tiles").alias("tile"), "text"
            )
            .repartition(get_partition_count(texts.sparkSession), "pivot", "tile")
            .groupBy("pivot", "tile")
            .applyInArrow(find_tile_roots, "doc_id long, pivot long, root long")
        )

    def _shared_weights(self, texts: DataFrame) -> DataFrame:
        """Compute a tight upper bound on each document's shingle weight ``shared`` with others.

        This bounds its similarity to any other document, which prunes the buckets caused by
        boilerplate that would otherwise take quadratic time.
        """
        shingle_words = self.shingle_words

        def extract_weights(
            batch: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            owners, elements, weights = build_shingle_sets(batch["text"], shingle_words)
            scaled_weights = np.ceil(weights * _WEIGHT_SCALE).astype(np.int64)
            # The upper 32 bits hold the shingle index, so a shingle reported twice counts once.
            values = np.arange(len(scaled_weights)) << 32 | scaled_weights
            return elements, batch["doc_id"].to_numpy()[owners], values

        num_buckets = get_partition_count(
            texts.sparkSession, estimate_input_bytes(texts), _INPUT_BYTES_PER_BUCKET
        )
        shared = find_shared_occurrences(
            texts.select("doc_id", "text"), extract_weights, num_buckets
        )
        add_weight_sql = f"(total, value) -> total + value % {1 << 32}"
        scaled_total = F.expr(
            f"aggregate(array_distinct(values), 0L, {add_weight_sql})"
        )
        return shared.select("doc_id", (scaled_total / _WEIGHT_SCALE).alias("shared"))


def _with_pivots(df: DataFrame, key: str, save: MaterializeFn) -> DataFrame:
    """Return each ``doc_id`` with a non-unique ``key``, and that key's minimum id as ``pivot``."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("rows")
    )
    pivots = save(groups.filter("rows > 1").drop("rows"))
    return lookup_join(df, pivots, [key], "doc_id").select("doc_id", "pivot")


def _non_pivot_rows(df: DataFrame, key: str, save: MaterializeFn) -> DataFrame:
    """Return the result of ``_with_pivots``, excluding the pivots themselves."""
    return _with_pivots(df, key, save).filter("doc_id <> pivot")


def _assign_pivot_blocks(leader_col: str, members: DataFrame) -> DataFrame:
    """Hash a pivot's members into ``blocks``, replicating the ``leader_col`` document to all."""
    is_leader = F.col("doc_id") == F.col(leader_col)
    tiles = F.when(is_leader, F.expr("sequence(0, blocks - 1)")).otherwise(
        F.array(_hash_to_block("blocks"))
    )
    return members.withColumns({"leads": is_leader, "tiles": tiles})


def _assign_pairwise_tiles(
    members: DataFrame, skip_flags: Sequence[Column]
) -> DataFrame:
    """Assign tiles covering every pair in a group, except pairs that share one of ``skip_flags``.

    A member's ``kind`` is a bitmask of its flags. Each block holds members of a single kind, equal
    to the block number modulo the number of kinds.
    """
    num_kinds = 1 << len(skip_flags)
    bits = (flag.cast("int") * (1 << bit) for bit, flag in enumerate(skip_flags))
    members = members.select("doc_id", "pivot", "load", sum(bits).alias("kind"))
    blocks_per_kind = (
        F.expr(f"ceil(sum(if(kind = {kind}, load, 0)))") for kind in range(num_kinds)
    )
    block_counts = members.groupBy("pivot").agg(
        F.array(*blocks_per_kind).alias("blocks")
    )
    paired_blocks_sql = f"""flatten(transform(blocks, (n, other) ->
        if(n > 0 AND (kind & other) = 0, sequence(other, {num_kinds} * n - 1, {num_kinds}L), array())))"""
    tile_id_sql = "other -> shiftleft(least(block, other), 32) + greatest(block, other)"
    return (
        lookup_join(members, block_counts, ["pivot"], "doc_id")
        .withColumn("block", F.col("kind") + num_kinds * _hash_to_block("blocks[kind]"))
        .withColumns(
            {
                "leads": F.lit(False),
                "tiles": F.expr(f"transform({paired_blocks_sql}, {tile_id_sql})"),
            }
        )
    )
