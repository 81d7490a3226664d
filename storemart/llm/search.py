"""Exact top-k inner product search using the threshold algorithm.

The algorithm is from Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001).
Each dimension has a list of the vectors sorted by that component. The lists are scanned from both
ends, and every vector encountered is scored in full. The components at the current depth bound the
score of all unseen vectors, so a query terminates once that bound cannot beat its k-th result.

Vectors are hash-partitioned into shards and queries into blocks. Each task searches one shard for
one block, so memory is bounded on both sides and nothing is broadcast. The per-shard results are
then merged.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.llm.workers import configure_executors
from storemart.operators.ranking import top_n_per_group
from storemart.session import materialized

BLOCK_ROWS = 16_384

_QUERY_BATCH_SIZE = 256
_NO_SCORE = np.iinfo(np.int64).min


def quantize_vectors(
    df: DataFrame, scale: int, id_column: str, vector_column: str
) -> DataFrame:
    """Return `id` and `vector`, with each component quantized to `floor(scale * x)`.

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors
    whose inner products could overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    # Null components make this null and Spark orders NaN above every number: both fail the filter.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_rows = df.filter(
        F.col(id_column).isNotNull() & (squared_norm_bound < 2.0**63)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_rows.select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    )


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` best matches per query as `query_id`, `rank` (one-based), `id` and `score`.

    Both inputs use the output format of `quantize_vectors`. A query never matches its own id, and
    ties go to the smaller id. Every row of `vectors` is a candidate, so duplicates can occupy
    multiple ranks. Queries are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    configure_executors(vectors.sparkSession)
    vectors = materialized(vectors.select("id", "vector"))
    queries = materialized(queries.groupBy("id").agg(F.max("vector").alias("vector")))
    n_shards, n_blocks = (
        max(ceil(df.count() / block_rows), 1) for df in (vectors, queries)
    )

    def assign_bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash("id", "vector"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k)

    vector_shards = vectors.withColumn("shard", assign_bucket(n_shards)).withColumn(
        "block", explode_buckets(n_blocks)
    )
    query_blocks = queries.withColumn("block", assign_bucket(n_blocks)).withColumn(
        "shard", explode_buckets(n_shards)
    )
    cogrouped = vector_shards.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(search, "query_id long, id long, score long")
    top_matches = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), F.asc("id")], k
    )
    return top_matches.select(
        "query_id", F.col("sort_order").alias("rank"), "id", "score"
    )


class SortedLists:
    """Per-dimension sorted lists for one shard.

    `ids` must be in ascending order. `scored` counts the query-vector pairs scored so far.

    A negative query component favours the low end of a list and a positive one the high end.
    Scanning both ends lets many queries share the sorted access and be scored as one matrix.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._steps = list(self._sorted_access())
        self.scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, vector ids and scores of each query's top `k` matches."""
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros_like(scores)
        active = np.arange(len(queries))
        for new_rows, lower, upper in self._steps:
            new_scores = _inner_products(queries[active], self._vectors[new_rows])
            new_scores[query_ids[active, None] == self._ids[new_rows]] = _NO_SCORE
            self.scored += new_scores.size
            scores[active], ids[active] = _merge_top_k(
                scores[active], ids[active], new_scores, self._ids[new_rows]
            )
            terms = np.maximum(queries[active] * lower, queries[active] * upper)
            score_bound = terms.sum(axis=1) + 1e-9 * np.abs(terms).sum(
                axis=1
            )  # Rounding margin.
            # An equal score with a smaller id would rank higher, so a tie keeps the query active.
            active = active[score_bound >= scores[active, -1]]
            if not active.size:
                break
        has_score = scores != _NO_SCORE
        return (
            np.repeat(query_ids, has_score.sum(axis=1)),
            ids[has_score],
            scores[has_score],
        )

    def _sorted_access(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's newly seen rows and the per-dimension bounds on the unseen rows."""
        sorted_rows = np.argsort(self._vectors, axis=0, kind="stable")
        dimensions = np.arange(sorted_rows.shape[1])
        unseen, depth = np.ones(len(sorted_rows), bool), 0
        while unseen.any():
            next_depth = min(depth + 1 + depth // 2, len(sorted_rows))
            low_end, high_end = (
                sorted_rows[depth:next_depth],
                sorted_rows[::-1][depth:next_depth],
            )
            new_rows = np.union1d(low_end, high_end)
            new_rows = new_rows[unseen[new_rows]]
            depth = next_depth
            unseen[new_rows] = False
            lower, upper = (
                self._vectors[end[-1], dimensions] for end in (low_end, high_end)
            )
            yield new_rows, lower.astype(float), upper.astype(float)


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("id")
    lengths_by_table = (
        pc.list_value_length(table["vector"]) for table in (shard, block)
    )
    n_dims = max(pc.max(lengths).as_py() or 1 for lengths in lengths_by_table)
    index = SortedLists(shard["id"].to_numpy(), _to_matrix(shard["vector"], n_dims))
    query_ids = block["id"].to_numpy()
    queries = _to_matrix(block["vector"], n_dims)
    batches = np.array_split(np.arange(len(block)), len(block) // _QUERY_BATCH_SIZE + 1)
    results = zip(
        *(index.search(query_ids[batch], queries[batch], k) for batch in batches),
        strict=True,
    )
    return pa.table(
        [np.concatenate(column) for column in results], ["query_id", "id", "score"]
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    has_value = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 arithmetic when it is lossless."""
    max_product = float(np.abs(queries).max(initial=0)) * float(
        np.abs(vectors).max(initial=0)
    )
    if max_product * queries.shape[1] < 2**53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `new_scores` into each query's running top k. `new_ids` must be in ascending order."""
    k, rows = scores.shape[1], np.arange(len(scores))
    all_scores, all_ids = [scores], [ids]
    for _ in range(min(k, len(new_ids))):
        best_indices = new_scores.argmax(axis=1)
        all_scores.append(new_scores[rows, best_indices])
        all_ids.append(new_ids[best_indices])
        new_scores[rows, best_indices] = _NO_SCORE
    scores = np.column_stack(all_scores)
    ids = np.column_stack(all_ids)
    order = np.lexsort((ids, ~scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
