"""Exact search for the largest inner products between query vectors and all vectors.

Vectors are sorted by length, longest first, and packed into blocks.  Every query is first
scored against the longest vectors, which gives it a score that its results must reach.  After
that a block, or the rest of one, is skipped once the product of lengths (Cauchy-Schwarz) falls
below that score.  For the others, vectors are rotated to the axes of largest variance (the
right singular vectors), so that a partial sum over the first axes plus the product of the
remaining lengths bounds the score closely; only candidates above the bound are scored in full,
in whole numbers.

Defined results: vectors that are null or hold a null or non-finite component take no part;
missing components of shorter vectors count as zero; ties go to the smaller id; rows with the
query's own id are no candidates.  Scores are exact while they stay below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.session import work_dir

TOP_K = 20
SCALE = 64
QUERY_STEP = 20
BLOCK_ROWS = 4096
STEP_ROWS = 512
# Share of the variance that the partial sums cover.
PARTIAL_VARIANCE = 0.7

_BLOCK = "block long, longest double, ids array<long>, vectors binary"


def whole_vector(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; null if the vector can take no part."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(
        vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _packed(width: int, rows: int):
    """Pack sorted rows (id, vector) of a partition into blocks of a bounded number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0), batch.column(1)
            for at in range(0, len(ids), rows):
                part = lists.slice(at, rows)
                sizes = np.diff(part.offsets.to_numpy())
                matrix = np.zeros((len(part), width))
                matrix[np.arange(width) < sizes[:, None]] = part.flatten().to_numpy()
                longest = float(np.sqrt((matrix ** 2).sum(1).max()))
                first = ids[at].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first], pa.int64()), pa.array([longest]), pa.array([ids.slice(at, rows).to_pylist()],
                                                                               pa.list_(pa.int64())),
                     pa.array([matrix.tobytes()], pa.binary())], ["block", "longest", "ids", "vectors"])

    return run


def _blocks(vectors: DataFrame, width: int, rows: int, parts: int) -> DataFrame:
    """Blocks of vectors (id, v, length) in order of falling length, ids breaking ties."""
    order = [F.col("length").desc(), F.col("id")]
    return vectors.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("id", "v") \
        .mapInArrow(_packed(width, rows), _BLOCK)


def _rotation(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Axes of largest second moment, and how many of them the partial sums use."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = batch.column(0)
            matrix = np.zeros((len(part), width))
            matrix[np.arange(width) < np.diff(part.offsets.to_numpy())[:, None]] = part.flatten().to_numpy()
            total += matrix.T @ matrix
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "x"])

    cells = vectors.select("v").mapInArrow(moments, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x"))
    total = np.zeros(width * width)
    for cell, x in cells.collect():  # width squared numbers, whatever the number of vectors
        total[cell] = x
    values, axes = np.linalg.eigh(total.reshape(width, width))
    share = np.cumsum(values[::-1]) / max(values.sum(), 1e-300)
    return np.ascontiguousarray(axes[:, ::-1]), min(width, int(np.searchsorted(share, PARTIAL_VARIANCE)) + 1)


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Rows of the k largest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    starts = np.flatnonzero(np.diff(query, prepend=-1))
    rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
    return tuple(x[rank < k] for x in (query, ids, score))


def search_block(q: np.ndarray, q_ids: np.ndarray, floor: np.ndarray, c: np.ndarray, c_ids: np.ndarray,
                 axes: np.ndarray, partial: int, k: int) -> tuple[np.ndarray, ...]:
    """Query row, id and score of the best candidates of one block, sorted longest first.

    ``floor`` holds a score that at least k candidates of each query reach.
    """
    floor = floor.copy()
    q_turned, c_turned = q @ axes, c @ axes
    q_long, c_long = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    q_rest, c_rest = (np.linalg.norm(x[:, partial:], axis=1) for x in (q_turned, c_turned))
    found = tuple(np.zeros(0, t) for t in (np.int64, np.int64, float))
    for at in range(0, len(c), STEP_ROWS):
        part = slice(at, at + STEP_ROWS)
        slack = 1e-6 * (1 + q_long * c_long[at])  # rounding of the rotation
        live = np.flatnonzero(q_long * c_long[at] + slack >= floor)
        if not len(live):
            break
        bound = q_turned[live, :partial] @ c_turned[part, :partial].T + np.outer(q_rest[live], c_rest[part])
        row, column = np.nonzero((bound + slack[live, None] >= floor[live, None])
                                 & (q_ids[live, None] != c_ids[None, part]))
        if len(row) * 8 > bound.size:
            score = (q[live] @ c[part].T)[row, column]
        else:
            score = np.einsum("ij,ij->i", q[live[row]], c[at + column])
        new = live[row], c_ids[at + column], score
        keep = score >= floor[new[0]]
        found = _best(*(np.concatenate([a, b[keep]]) for a, b in zip(found, new, strict=True)), k)
        rows, counts = np.unique(found[0], return_counts=True)
        last = np.cumsum(counts) - 1
        full = counts == k
        floor[rows[full]] = np.maximum(floor[rows[full]], found[2][last[full]])
    return found


def _searched(width: int, axes: np.ndarray, partial: int, k: int):
    """Search blocks of candidates for blocks of queries, one pair of blocks per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q, floor, c_ids, c = (batch.column(i)[row] for i in range(5))
                q_ids, c_ids = q_ids.values.to_numpy(), c_ids.values.to_numpy()
                q, c = (np.frombuffer(x.as_buffer(), float).reshape(-1, width) for x in (q, c))
                at, ids, score = search_block(q, q_ids, floor.values.to_numpy(), c, c_ids, axes, partial, k)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[at]), pa.array(ids), pa.array(score.astype(np.int64))],
                                                 ["query_id", "id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                       k: int = TOP_K, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k candidates of largest inner product for every query row: query_id, rank, id, score."""
    spark = vectors.sparkSession
    work_dir(spark)
    ready = (vectors.select(F.col(key).alias("id"), is_query.alias("is_query"), whole_vector(F.col(vector), scale).alias("v"))
             .where("v is not null and id is not null")
             .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).checkpoint())
    rows, width = ready.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, 1)
    parts = max(1, -(-rows // block_rows))
    axes, partial = _rotation(ready, width)
    candidates = _blocks(ready, width, block_rows, parts).checkpoint()
    queries = _blocks(ready.where("is_query").dropDuplicates(["id"]), width, block_rows // 4,
                      max(1, parts // 16)).checkpoint()
    search = _searched(width, axes, partial, k)

    def run(pairs: DataFrame) -> DataFrame:
        return pairs.select("q.ids", "q.vectors", "floors", "c.ids", "c.vectors") \
            .toDF("q_ids", "q", "floors", "c_ids", "c").mapInArrow(search, "query_id long, id long, score long")

    # One block, the longest vectors, gives every query its first floor.
    longest = candidates.orderBy(F.col("longest").desc(), "block").limit(1)
    no_floor = F.transform("q.ids", lambda _: F.lit(float("-inf")))
    first = run(queries.alias("q").join(F.broadcast(longest).alias("c"), F.lit(True)).withColumn("floors", no_floor))
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    floors = (queries.select("block", F.posexplode("ids").alias("at", "query_id")).join(reached, "query_id", "left")
              .groupBy("block").agg(F.transform(F.array_sort(F.collect_list(F.struct(
                  "at", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")))), lambda x: x["floor"]).alias("floors")))
    aimed = queries.join(floors, "block").withColumn("least", F.array_min("floors"))
    reachable = F.col("q.longest") * F.col("c.longest") * (1 + 1e-9) + 1e-6 >= F.col("q.least")
    found = run(aimed.alias("q").join(candidates.alias("c"), reachable).repartition(parts)
                .withColumn("floors", F.col("q.floors")))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 largest inner products with all ``embeddings`` for every twentieth of them."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_inner_products(vectors, F.col("vec_id") % QUERY_STEP == 0)
