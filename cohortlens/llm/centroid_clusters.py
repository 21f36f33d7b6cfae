"""K-means over vectors, with distance bounds that outlive many rounds.

Every vector keeps its exact distances to all centroids from the round in which they
were last computed. As the centroids' whole history is kept, a later round loosens such
a distance by how far the centroid is from where it was then: the norm of the total
displacement, which is never more than the sum of the single steps. Only vectors that
another centroid might have come nearest to, or as near, are compared with all of them again.

Vectors become whole numbers first, and all distances, sums and centroids are computed
exactly, so the result depends neither on partitions nor on lost tasks. Each round is one
pass over packed blocks of vectors that writes their new state to the shared folder and
then deletes the state before it. A block adds the sums of the vectors that changed
their cluster; the driver only gets one row for each centroid component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import new_folder, remove_folder

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3
#: Scaled components must be below this, so that squared distances fit in 64 bits.
LIMIT = 1 << 27

#: Relative room for rounding in the square roots that bounds are made of.
_ROOM = 1e-9

_STATE = "points binary, cluster binary, seen binary, squares binary, own binary, sums array<long>"


def usable(vector: Column, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """Whether a vector has the right number of components, all of them finite numbers in range."""
    return F.coalesce((F.size(vector) == dimensions) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LIMIT, F.lit(False))), F.lit(False))


def _whole_numbers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64)


def _all_squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centroids; the terms may overflow, the result can't."""
    return (points ** 2).sum(1)[:, None] - 2 * (points @ centroids.T) + (centroids ** 2).sum(1)


def reassign(points: np.ndarray, history: np.ndarray, cluster: np.ndarray, seen: np.ndarray,
             squares: np.ndarray) -> tuple[np.ndarray, int]:
    """Bring ``cluster`` up to date with the last centroids in ``history``. Vectors whose bounds fail
    get new ``squares``, seen in this round. Returns the squared distances to the own centroids and
    the number of vectors that were compared with all centroids."""
    now, rows = len(history) - 1, np.arange(len(points))
    own = ((points - history[now][cluster]) ** 2).sum(1)
    moved = np.sqrt(((history - history[now]) ** 2).sum(2, dtype=np.float64))
    lower = np.sqrt(squares.astype(np.float64)) * (1 - _ROOM) - moved[seen] * (1 + _ROOM)
    lower[rows, cluster] = np.inf
    failed = np.flatnonzero((seen < 0) | (np.sqrt(own.astype(np.float64)) * (1 + _ROOM) >= lower.min(1)))
    squares[failed] = _all_squares(points[failed], history[now])
    cluster[failed] = squares[failed].argmin(1)
    seen[failed] = now
    own[failed] = squares[failed, cluster[failed]]
    return own, len(failed)


def _changes(points: np.ndarray, before: np.ndarray | None, after: np.ndarray, own: np.ndarray, clusters: int) -> np.ndarray:
    """By cluster: the change of its component sums and its size, and its summed distances."""
    sums = np.zeros((clusters, points.shape[1] + 2), np.int64)
    changed = np.ones(len(points), bool) if before is None else before != after
    for c in range(clusters):
        new = points[changed & (after == c)]
        sums[c, :-2], sums[c, -2] = new.sum(0), len(new)
        if before is not None:
            old = points[changed & (before == c)]
            sums[c, :-2] -= old.sum(0)
            sums[c, -2] -= len(old)
        sums[c, -1] = own[after == c].sum()
    return sums.ravel()


def _block(ids: pa.Array, points: np.ndarray, cluster: np.ndarray, seen: np.ndarray, squares: np.ndarray,
           own: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    packed = [pa.array([x.tobytes()]) for x in (points.astype(np.int32), cluster.astype(np.int32), seen.astype(np.int16), squares, own)]
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *packed, pa.array([sums], pa.list_(pa.int64()))],
        ["ids", "points", "cluster", "seen", "squares", "own", "sums"])


def _first_blocks(batches: Iterator[pa.RecordBatch], history: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    clusters, dimensions = history.shape[1:]
    for batch in batches:
        n = batch.num_rows
        if n:
            points = _whole_numbers(batch.column(1), scale).reshape(n, dimensions)
            cluster, seen, squares = np.zeros(n, np.int64), np.full(n, -1), np.zeros((n, clusters), np.int64)
            own, _ = reassign(points, history, cluster, seen, squares)
            yield _block(batch.column(0), points, cluster, seen, squares, own, _changes(points, None, cluster, own, clusters))


def _next_blocks(batches: Iterator[pa.RecordBatch], history: np.ndarray) -> Iterator[pa.RecordBatch]:
    clusters, dimensions = history.shape[1:]
    for batch in batches:
        for row in range(batch.num_rows):
            points, before, seen, squares = (
                np.frombuffer(batch.column(name)[row].as_buffer(), kind).astype(np.int64)
                for name, kind in (("points", np.int32), ("cluster", np.int32), ("seen", np.int16), ("squares", np.int64)))
            points, squares, cluster = points.reshape(-1, dimensions), squares.reshape(-1, clusters), before.copy()
            own, _ = reassign(points, history, cluster, seen, squares)
            yield _block(batch.column("ids")[row].values, points, cluster, seen, squares, own,
                         _changes(points, before, cluster, own, clusters))


def _assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            cluster, own = (np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in (("cluster", np.int32), ("own", np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("ids")[row].values, pa.array(cluster), pa.array(own)], ["id", "cluster", "distance"])


def _first_centroids(vectors: DataFrame, clusters: int, scale: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([np.floor(np.array(r.vector, np.float64) * scale) for r in rows]).astype(np.int64)


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Assign every usable vector to one of ``clusters`` centroids: the id (as ``vec_id`` names it),
    ``cluster``, ``distance`` (squared, of the vectors times ``scale``, rounded down), the distances
    summed over the cluster (``cluster_inertia``) and over all (``inertia``), and ``centroid``.

    A vector at equal distance goes to the smaller number; a centroid without vectors stays where it is.
    Null vectors, those of another length and those with a null, non-finite or
    out-of-range component are left out. Repeated rows count each. With fewer vectors than
    clusters there are fewer centroids, and no rows without vectors.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[vec_id].dataType.simpleString()
    state_type = f"ids array<{id_type}>, {_STATE}"
    points = vectors.where(usable(F.col(vector), dimensions, scale)).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    result = f"`{vec_id}` {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    centroids = _first_centroids(points, clusters, scale, seed)
    if not len(centroids):
        return spark.createDataFrame([], result)
    history, sums, state, folder = centroids[None], np.zeros((len(centroids), dimensions + 2), np.int64), None, None
    while True:
        blocks = (points.mapInArrow(lambda b, h=history: _first_blocks(b, h, scale), state_type) if state is None
                  else state.mapInArrow(lambda b, h=history: _next_blocks(b, h), state_type))
        written = new_folder(vectors, "clusters")
        blocks.write.parquet(written)
        if folder:
            remove_folder(spark, folder)
        folder, state = written, spark.read.schema(state_type).parquet(written)
        changes = np.zeros(sums.size, np.int64)
        for at, total in state.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
            changes[at] = total
        changes = changes.reshape(sums.shape)
        sums[:, :-1] += changes[:, :-1]
        sums[:, -1] = changes[:, -1]
        if len(history) > rounds:
            break
        size = sums[:, -2:-1]
        following = np.where(size > 0, sums[:, :-2] // np.maximum(size, 1), history[-1])
        if (following == history[-1]).all():
            break
        history = np.concatenate([history, following[None]])
    found = spark.createDataFrame(
        [(c, int(sums[c, -1]), int(sums[:, -1].sum()), history[-1][c].tolist()) for c in range(len(centroids))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (state.select("ids", "cluster", "own").mapInArrow(_assigned, f"id {id_type}, cluster int, distance long")
            .join(F.broadcast(found), "cluster")
            .select(F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the whole embedding table; centroids are given by the hash of their components."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
