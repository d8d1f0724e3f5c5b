"""Exact top-k inner-product search using blockwise dual cover trees.

Queries and data are indexed together: a shared set of well-separated centers forms the top level
of both trees and partitions the space into cells. Each cell's data is split into blocks of bounded
size. A query first probes one block of its own cell to get a lower bound on its kth score. It then
probes only the blocks of cells whose covering radius allows a score that reaches this bound. Each
pair of query and data blocks runs a dual-tree search over the lower levels.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from airledger.functions.constants import numeric_array_literal
from airledger.llm.batches import (
    expand_counts,
    flatten_lists,
    list_array,
    sizes_to_offsets,
)
from airledger.llm.cover_tree import (
    NO_SCORE,
    DualTreeSearch,
    l2_norms,
    score_upper_bound,
)
from airledger.operators.joins import join_stored_dimension
from airledger.operators.keys import top_per_group
from airledger.workspace import ScratchSpace, materialize

BLOCK_ROWS = 8192
# Centers are chosen from a sample of at most MAX_CELLS * SAMPLE_PER_CELL vectors. They only affect
# partitioning: every vector is assigned to a cell, and results do not depend on the sample.
MAX_CELLS = 1024
SAMPLE_PER_CELL = 16

_PROBE_COLUMNS = ("id", "vector", "floor")
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each x in ``embedding``.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[expand_counts(np.diff(offsets))] = values
    return matrix


def _sample_centers(data: DataFrame, num_cells: int, dimensions: int) -> np.ndarray:
    """Select cell centers from a sample of the data by farthest-first traversal."""
    sample = data.orderBy(xxhash64("id")).limit(num_cells * SAMPLE_PER_CELL).toArrow()
    sample = _to_matrix(sample["vector"], dimensions).astype(np.float64)
    centers = []
    distance = np.full(len(sample), np.inf)
    while len(centers) < num_cells and distance.max() > 0:
        centers.append(sample[distance.argmax()])
        distance = np.minimum(distance, l2_norms(sample - centers[-1]))
    return np.array(centers)


def _with_cell(vectors: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add the ``cell`` of each vector's nearest center and the ``distance`` to that center."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], centers.shape[1])
            cell = (l2_norms(centers) ** 2 - 2 * (matrix @ centers.T)).argmin(axis=1)
            assigned = batch.append_column("cell", pa.array(cell, pa.int32()))
            yield assigned.append_column(
                "distance", pa.array(l2_norms(matrix - centers[cell]))
            )

    return vectors.mapInArrow(
        assign_cells, "id long, vector array<long>, cell int, distance double"
    )


@dataclass(frozen=True)
class _CellIndex:
    """The top level of the data's tree: each cell's center, radius and number of blocks."""

    centers: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray

    def first_block(self, cell: Column) -> Column:
        return get(numeric_array_literal(sizes_to_offsets(self.blocks), "long"), cell)

    def own_block(self) -> Column:
        """Pick a block in the vector's cell, hashing by id to avoid skew from duplicate vectors."""
        start, end = (self.first_block(col("cell") + step) for step in (0, 1))
        return start + pmod(xxhash64("id"), greatest(end - start, lit(1)))

    def promising_blocks(self, queries: DataFrame) -> DataFrame:
        """Pair each query with every ``block``, except its own, that could reach its ``floor``."""
        centers = self.centers
        radii = self.radii
        is_nonempty = self.blocks > 0

        @arrow_udf("array<int>")
        def find_candidate_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            matrix = _to_matrix(vectors, centers.shape[1])
            query_norms = l2_norms(matrix)[:, None]
            bounds = score_upper_bound(
                matrix @ centers.T, query_norms, 0.0, l2_norms(centers), radii
            )
            is_candidate = is_nonempty & (bounds >= thresholds.to_numpy()[:, None])
            return list_array(
                is_candidate.nonzero()[1].astype(np.int32),
                sizes_to_offsets(is_candidate.sum(axis=1)),
            )

        start, end = (self.first_block(col("other") + step) for step in (0, 1))
        return (
            queries.withColumn(
                "other", explode(find_candidate_cells("vector", "floor"))
            )
            .withColumn("block", explode(sequence(start, end - 1)))
            .filter(col("block") != self.own_block())
        )


def _build_cell_index(
    data: DataFrame, centers: np.ndarray, block_rows: int
) -> _CellIndex:
    radii = np.zeros(len(centers))
    block_counts = np.zeros(len(centers), np.int64)
    for cell, num_rows, radius in (
        data.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        radii[cell], block_counts[cell] = radius, math.ceil(num_rows / block_rows)
    return _CellIndex(centers, radii, block_counts)


def _search_blocks(
    probes: DataFrame, data: DataFrame, k: int, dimensions: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` per probed block, salting blocks to limit queries per group."""

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        matches = [np.empty(0, np.int64)] * 3
        if len(queries) and len(block):
            matches = DualTreeSearch(
                queries["id"].to_numpy(),
                _to_matrix(queries["vector"], dimensions),
                queries["floor"].to_numpy(),
                block["id"].to_numpy(),
                _to_matrix(block["vector"], dimensions),
                k,
            ).run()
        return pa.table(list(matches), names=["query_id", "vec_id", "score"])

    salt_counts = probes.groupBy("block").agg(
        ceil(count("*") / block_rows).alias("turns")
    )
    salt_counts = materialize(salt_counts)
    salt = pmod(xxhash64("block", "id"), "turns").alias("turn")
    all_salts = explode(sequence(lit(0), col("turns") - 1)).alias("turn")
    salted_probes = join_stored_dimension(probes, salt_counts, ["block"]).select(
        "block", salt, *_PROBE_COLUMNS
    )
    replicated_data = data.join(salt_counts, "block").select(
        "block", all_salts, "id", "vector"
    )
    cogrouped = salted_probes.groupBy("block", "turn").cogroup(
        replicated_data.groupBy("block", "turn")
    )
    return cogrouped.applyInArrow(search, _MATCH_SCHEMA)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], k, rank_as="rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", "cast(vector AS array<long>) AS vector"
    )
    valid_rows = rows.filter(isnotnull("id") & forall("vector", isnotnull))
    return top_per_group(valid_rows, ["id"], ["vector"])


def top_k_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id, rank, vec_id, score``.

    Both tables have a ``vec_id`` and an integer ``vector``, whose inner products must fit a long.
    A query never matches its own id, and ties go to the smaller id. Shorter vectors are
    zero-padded. Rows with a null id, vector or component are ignored, and duplicate ids keep only
    the smallest vector. Each task holds about ``block_rows`` rows from each side.
    """
    spark = data.sparkSession
    queries, data = _deduplicate_vectors(queries), _deduplicate_vectors(data)
    all_vectors = data.withColumn("rows", lit(1)).union(
        queries.withColumn("rows", lit(0))
    )
    num_rows, dimensions = all_vectors.agg(
        F.sum("rows"), F.max(array_size("vector"))
    ).first()
    if not num_rows or k < 1:
        return _select_top_k(spark.createDataFrame([], _MATCH_SCHEMA), k)
    centers = _sample_centers(
        data, min(MAX_CELLS, math.ceil(num_rows / block_rows)), dimensions
    )
    with ScratchSpace(spark) as scratch:
        queries, data = (
            scratch.save(_with_cell(df, centers)) for df in (queries, data)
        )
        cell_index = _build_cell_index(data, centers, block_rows)
        data = data.withColumn("block", cell_index.own_block())
        initial_probes = queries.withColumns(
            {"block": cell_index.own_block(), "floor": lit(NO_SCORE)}
        )
        initial_matches = scratch.save(
            _search_blocks(initial_probes, data, k, dimensions, block_rows)
        )
        thresholds = initial_matches.groupBy(col("query_id").alias("id")).agg(
            when(count("*") == k, F.min("score")).alias("kth")
        )
        queries_with_threshold = queries.join(thresholds, "id", "left")
        remaining_probes = cell_index.promising_blocks(
            queries_with_threshold.withColumn("floor", coalesce("kth", lit(NO_SCORE)))
        )
        remaining_matches = _search_blocks(
            remaining_probes, data, k, dimensions, block_rows
        )
        return materialize(_select_top_k(initial_matches.union(remaining_matches), k))
