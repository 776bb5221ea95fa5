"""Approximate nearest neighbours by cosine similarity, using stable projections (Sun et al., 2014).

Vectors are normalised, projected to a low-dimensional space and indexed by a kd-tree. Its upper
levels partition the space into *cells*, which Spark distributes; the lower levels are built in the
task that searches a cell. Each query searches its own cell first. The k-th best score found there
sets a search radius, and a second pass searches only the other cells within that radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcurve.llm.arrays import list_array
from playcurve.llm.corpus import (
    MaterializeFn,
    in_hash_sample,
    deduplicate_by_id,
    get_partition_count,
    steps,
)
from playcurve.llm.projected_search import (
    KdTree,
    Projection,
    chi_square_quantile,
    search_shard,
)
from playcurve.operators.balance import lookup_join
from playcurve.sources.workspace import materialize

_SAMPLE_POINTS_PER_CELL = 16
_ROUTING_BATCH_SIZE = 256
_TASK_KEY = ["cell", "shard", "block"]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    deduplicated = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    return deduplicated.filter(f"{all_finite} AND exists(embedding, x -> x <> 0)")


def _with_cells(vectors: DataFrame, projection: Projection, tree: KdTree) -> DataFrame:
    @F.arrow_udf("int")
    def assign_cell(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaf_of(projection.read(ids, embeddings).points), pa.int32()
        )

    return vectors.withColumn("cell", assign_cell("vec_id", "embedding"))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(nearest_first).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class ProjectionIndex:
    """Index of valid vectors, stored in ``rows`` with their ``cell``. Built by ``build_index``."""

    rows: DataFrame
    projection: Projection
    tree: KdTree
    task_rows: int

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the top ``k`` found per ``query_id``: ``rank``, ``vec_id`` and cosine ``score``.

        Scores are exact, computed in double precision on the original vectors, with ties broken by
        the smaller id. A query never matches the row with its own ``vec_id``, and returns all other
        rows if there are fewer than ``k``. Queries are filtered and deduplicated like indexed rows.
        """
        with steps(queries.sparkSession) as save:
            queries = save(
                _with_cells(_filter_valid_vectors(queries), self.projection, self.tree)
            )
            neg_inf = F.lit(float("-inf"))
            first_pass = save(
                _rank_top_k(
                    self._visit(queries.withColumn("floor", neg_inf), k, save), k
                )
            )

            min_scores = first_pass.filter(F.col("rank") == k).selectExpr(
                "query_id vec_id", "score floor"
            )
            with_min_score = queries.join(min_scores, "vec_id", "left")
            routed = save(
                self._other_cells(
                    with_min_score.withColumn("floor", F.nvl("floor", neg_inf))
                )
            )
            second_pass = self._visit(
                routed.withColumn("cell", F.explode("cells")), k, save
            )
            return materialize(
                _rank_top_k(first_pass.drop("rank").union(second_pass), k)
            )

    def _other_cells(self, queries: DataFrame) -> DataFrame:
        projection, tree = self.projection, self.tree

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for input_batch in batches:
                for start in range(0, len(input_batch), _ROUTING_BATCH_SIZE):
                    batch = input_batch.slice(start, _ROUTING_BATCH_SIZE)
                    points = projection.read(batch["vec_id"], batch["embedding"]).points
                    squared_radii = projection.squared_radius(batch["floor"].to_numpy())
                    routes = zip(
                        map(tree.leaves_within, points, squared_radii),
                        batch["cell"].to_numpy(),
                    )
                    cells = [
                        leaves[leaves != own_cell].astype(np.int32)
                        for leaves, own_cell in routes
                    ]
                    cell_lists = list_array(
                        np.concatenate(cells), [len(ids) for ids in cells]
                    )
                    yield batch.append_column("cells", cell_lists)

        return queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, cells array<int>"
        )

    def _visit(self, probes: DataFrame, k: int, save: MaterializeFn) -> DataFrame:
        """Search each query's ``cell``, splitting skewed cells into shards and query blocks."""
        projection = self.projection

        def search_group(queries: pa.Table, shard: pa.Table) -> pa.Table:
            results = {
                "query_id": np.empty(0, int),
                "vec_id": np.empty(0, int),
                "score": np.empty(0),
            }
            if len(queries) and len(shard):
                tables = [
                    table.sort_by("vec_id").combine_chunks()
                    for table in (queries, shard)
                ]
                width = max(
                    pc.max(pc.list_value_length(t["embedding"])).as_py() for t in tables
                )
                query_vectors, shard_vectors = (
                    projection.read(
                        table["vec_id"].chunk(0), table["embedding"].chunk(0), width
                    )
                    for table in tables
                )
                min_scores = tables[0]["floor"].to_numpy()
                scores, ids = search_shard(
                    projection, query_vectors, min_scores, shard_vectors, k
                )
                hits = np.nonzero(scores > -np.inf)
                results = dict(
                    zip(results, (query_vectors.ids[hits[0]], ids[hits], scores[hits]))
                )
            return pa.table(results)

        def count_splits(df: DataFrame, count_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                F.ceil(F.count("*") / self.task_rows).alias(count_col)
            )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salted = lookup_join(df, split_counts, ["cell"], "vec_id").selectExpr(
                *df.columns,
                f"pmod(xxhash64(vec_id), {salt_col}s) AS {salt_col}",
                f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
            )
            return salted.repartition(get_partition_count(df.sparkSession), *_TASK_KEY)

        split_counts = save(
            count_splits(self.rows, "shards").join(
                count_splits(probes, "blocks"), "cell"
            )
        )
        query_blocks = salt_and_replicate(
            probes.select("cell", "vec_id", "embedding", "floor"), "block", "shard"
        )
        index_shards = salt_and_replicate(self.rows, "shard", "block")
        cogrouped = query_blocks.groupBy(*_TASK_KEY).cogroup(
            index_shards.groupBy(*_TASK_KEY)
        )
        return cogrouped.applyInArrow(
            search_group, "query_id long, vec_id long, score double"
        )


def build_index(
    vectors: DataFrame,
    dimensions: int = 12,
    confidence: float = 0.98,
    task_rows: int = 8192,
    sample_rows: int = 200_000,
    seed: int = 0,
) -> ProjectionIndex:
    """Index every ``embedding`` by its ``vec_id``.

    A search stops when the chi-square test indicates that a nearer vector would already have been
    found with probability ``confidence``. This is the expected recall on any data; the number of
    vectors verified depends on how well separated the nearest neighbours are from the rest. Cells
    are fitted on a projected sample of at most ``sample_rows`` rows. A task processes at most about
    ``task_rows`` vectors and as many queries, even if many vectors are identical.

    Null vectors, zero vectors and vectors with a null or non-finite component are dropped. Shorter
    vectors are treated as zero-padded. Rows with a null id are dropped; for duplicate ids, the
    greatest vector is kept. An empty index returns no results. Other columns are ignored.
    """
    projection = Projection(
        dimensions, chi_square_quantile(confidence, dimensions), seed
    )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = projection.read(batch["vec_id"], batch["embedding"]).points
            point_lists = list_array(points.ravel(), np.full(len(batch), dimensions))
            yield pa.record_batch({"vec_id": batch["vec_id"], "point": point_lists})

    stride = 2 * vectors.count() // sample_rows + 1
    vectors = _filter_valid_vectors(vectors)
    sampled_vectors = vectors.filter(in_hash_sample(stride, "vec_id"))
    sample = sampled_vectors.mapInArrow(
        project_batches, "vec_id long, point array<double>"
    ).limit(sample_rows)
    points = pc.list_flatten(sample.toArrow().sort_by("vec_id")["point"]).to_numpy()
    # Target half of task_rows per cell, so sampling error rarely forces a cell to be sharded.
    points_per_cell = max(task_rows / 2 / stride, _SAMPLE_POINTS_PER_CELL)
    tree, _ = KdTree.fit(points.reshape(-1, dimensions), points_per_cell)
    rows = materialize(_with_cells(vectors, projection, tree))
    return ProjectionIndex(rows, projection, tree, task_rows)
