"""Clusters of vectors around their means, exact in whole numbers.

Most vectors stay in their cluster from one round to the next, and their distances
need not be computed to know it. For every vector the gap between the distances to
the nearest and to the second nearest centroid is stored once. It shrinks by at most
what the centroids have moved since. Each cluster of a block of vectors keeps its gaps
in a heap, as the movement at which they expire. So a round takes the expired vectors
from the top of every heap, compares only these with all centroids and looks at no
other.

Blocks of vectors are written once. The much smaller heaps are written every round, in
the same buckets, so that Spark joins both without moving the vectors.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from canvass.llm.fixed_point import finite, whole_numbers
from canvass.session import work_path

#: Vectors to a bucket of the stored tables, and the most buckets.
BUCKET_ROWS, MOST_BUCKETS = 65_536, 20_000

#: Gaps are floating-point numbers. They expire this much (relatively) too early
#: rather than too late, and what has expired is compared exactly.
SLACK = 1e-9

_STATE = "block bigint, gaps binary, rows binary, ends binary, totals array<bigint>"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)


@dataclass
class Heaps:
    """The state of one block: for each cluster a heap of (movement at which the gap
    expires, row), and the sums and number of the cluster's vectors."""

    heaps: list[list[tuple[float, int]]]
    totals: np.ndarray

    @classmethod
    def start(cls, vectors: np.ndarray, clusters: int) -> Heaps:
        """All vectors in the first cluster, with gaps that have expired."""
        totals = np.zeros((clusters, vectors.shape[1] + 1), np.int64)
        totals[0] = [*vectors.sum(0), len(vectors)]
        return cls([[(-1.0, row) for row in range(len(vectors))], *([] for _ in range(clusters - 1))], totals)

    @classmethod
    def unpack(cls, row: dict) -> Heaps:
        gaps, rows = np.frombuffer(row["gaps"]).tolist(), np.frombuffer(row["rows"], np.int32).tolist()
        ends = np.frombuffer(row["ends"], np.int64)
        heaps = [list(zip(gaps[a:b], rows[a:b])) for a, b in zip([0, *ends], ends)]
        return cls(heaps, np.array(row["totals"], np.int64).reshape(len(heaps), -1))

    def pack(self) -> dict:
        gaps, rows = zip(*(item for heap in self.heaps for item in heap))
        return {
            "gaps": np.array(gaps).tobytes(),
            "rows": np.array(rows, np.int32).tobytes(),
            "ends": np.cumsum([len(heap) for heap in self.heaps]).tobytes(),
            "totals": self.totals.ravel(),
        }

    def expired(self, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Takes the rows from the heaps whose gaps expire at what their cluster's
        bounds have moved, and returns them with their clusters."""
        rows, clusters = [], []
        for cluster, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= moved[cluster]:
                rows.append(heappop(heap)[1])
                clusters.append(cluster)
        return np.array(rows, int), np.array(clusters, int)

    def assign(self, vectors: np.ndarray, centroids: np.ndarray, moved: np.ndarray) -> None:
        """Brings every vector to its nearest centroid, ties to the smaller number."""
        rows, before = self.expired(moved)
        if not len(rows):
            return
        distances = squared_distances(vectors[rows], centroids)
        nearest = distances.argmin(1)
        lengths = np.sqrt(np.sort(distances, 1)[:, :2])
        further = lengths[:, 1] if len(centroids) > 1 else np.inf
        expiry = further - lengths[:, 0] + moved[nearest] - SLACK * (1 + lengths.sum(1) + moved[nearest])
        for cluster, heap in enumerate(self.heaps):
            new = np.flatnonzero(nearest == cluster)
            items = zip(expiry[new].tolist(), rows[new].tolist())
            if len(new) > len(heap):
                heap.extend(items)
                heapify(heap)
            else:
                for item in items:
                    heappush(heap, item)
        changed = before != nearest
        counted = np.column_stack([vectors[rows[changed]], np.ones(changed.sum(), np.int64)])
        np.subtract.at(self.totals, before[changed], counted)
        np.add.at(self.totals, nearest[changed], counted)

    def clusters(self) -> np.ndarray:
        """Each row's cluster."""
        made = np.zeros(sum(map(len, self.heaps)), np.int32)
        for cluster, heap in enumerate(self.heaps):
            made[[row for _, row in heap]] = cluster
        return made


class _Buckets:
    """Tables of one run, all in the same buckets of blocks. Their files lie in the
    session's checkpoint folder, and their names go from the catalog in the end."""

    def __init__(self, spark: SparkSession, buckets: int):
        self._spark, self._buckets, self._run, self._names = spark, buckets, uuid.uuid4().hex, []

    def write(self, rows: DataFrame) -> DataFrame:
        name = f"clusters_{self._run}_{len(self._names)}"
        self._names.append(name)
        folder = work_path(self._spark, name)
        rows.write.bucketBy(self._buckets, "block").option("path", folder).saveAsTable(name)
        return self._spark.table(name)

    def forget(self) -> None:
        for name in self._names:
            self._spark.sql(f"DROP TABLE {name}")


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, length: int = 64) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` (squared) to its centroid for every
    vector, with ``cluster_inertia`` and ``inertia``, the distances summed over the
    cluster and over all, and ``centroid_sha256``, a digest of the final centroid.

    Vectors (``vec_id``, ``embedding``) that are null, hold a null or non-finite
    component or have another ``length`` are left out. Components count as whole
    1024ths, rounded down, and means are rounded down too. The first centroids are the
    vectors whose ids and ``seed`` have the smallest digests; rows without an id come
    last. Rows that repeat an id are vectors of their own. Fewer vectors than
    ``clusters`` give as many clusters as there are vectors.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    kept = vectors.select("vec_id", "embedding").filter(finite(F.col("embedding")) & (F.size("embedding") == length))
    by_digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = kept.orderBy(by_digest, "embedding").limit(clusters).toArrow()
    schema = f"vec_id {id_type}, cluster int, distance bigint"
    if not len(first):
        return spark.createDataFrame([], f"{schema}, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    centroids = whole_numbers(first["embedding"], length)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids = pa.ListArray.from_arrays([0, len(batch)], batch["vec_id"])
                numbers = whole_numbers(batch["embedding"], length).astype(np.int32)
                yield pa.RecordBatch.from_arrays([ids, pa.array([numbers.tobytes()])], ["ids", "vectors"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, Heaps]]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names if name != "ids"}
                numbers = np.frombuffer(row["vectors"], np.int32).reshape(-1, length).astype(np.int64)
                heaps = Heaps.unpack(row) if "gaps" in row else Heaps.start(numbers, len(centroids))
                yield row | {"ids": batch["ids"][i].values if "ids" in batch.schema.names else None}, numbers, heaps

    def assign(centroids: np.ndarray, moved: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, numbers, heaps in read(batches):
                heaps.assign(numbers, centroids, moved)
                yield pa.RecordBatch.from_pylist([{"block": row["block"], **heaps.pack()}])

        return run

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, numbers, heaps in read(batches):
            cluster = heaps.clusters()
            distance = ((numbers - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([row["ids"], pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    buckets = min(MOST_BUCKETS, 1 + kept.count() // BUCKET_ROWS)
    tables = _Buckets(spark, buckets)
    packed = kept.mapInArrow(pack, f"ids array<{id_type}>, vectors binary").withColumn("block", F.monotonically_increasing_id())
    blocks = tables.write(packed.repartition(buckets, "block"))
    state, moved = None, np.zeros(len(centroids))
    for turn in range(rounds + 1):
        known = blocks.select("block", "vectors")
        known = known if state is None else known.join(state, "block")
        state = tables.write(known.mapInArrow(assign(centroids, moved), _STATE))
        # One number for each cluster and component.
        sums = state.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
        totals = np.array([total for _, total in sums], np.int64).reshape(len(centroids), -1)
        number = totals[:, -1:]
        means = np.where(number > 0, totals[:, :-1] // np.maximum(number, 1), centroids)
        if turn == rounds or (means == centroids).all():
            break
        steps = np.sqrt(((means - centroids) ** 2).sum(1))
        others = [np.delete(steps, cluster).max(initial=0) for cluster in range(len(steps))]
        centroids, moved = means, moved + steps + others

    found = blocks.join(state, "block").mapInArrow(describe, schema).checkpoint()
    tables.forget()
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(cluster, inertia.get(cluster, 0), sum(inertia.values()), digest) for cluster, digest in enumerate(digests)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all stored embeddings."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
