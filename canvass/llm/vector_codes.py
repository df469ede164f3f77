"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Parts and entries are compared after an integer Walsh-Hadamard transform. It keeps
distances (the sum of squared differences grows by the transform's size, exactly) and
orders what makes them up by sequency: the coarse shape of a part comes first. Squared
differences are added in that order, and an entry whose sum already exceeds the whole
distance of another one is given up. All numbers are whole, so the nearest entry, ties
included, is the one that a full comparison finds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from canvass.llm.fixed_point import finite, whole_numbers

#: Parts of a vector, entries in the codebook of a part, and rounds of fitting.
PARTS, ENTRIES, ROUNDS = 4, 256, 4

#: Vectors compared at once, percentage of coefficients that are added for all entries,
#: and number of further ones added between two looks at which entries are left.
BATCH_ROWS, COARSE, STEP = 256, 75, 2


def sequency_transform(size: int) -> np.ndarray:
    """Walsh-Hadamard matrix of ``size`` (a power of two), its rows ordered by how
    often their sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest row of ``entries``, ties to the first, and
    the squared distance to it."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    transform = sequency_transform(size)[:, : parts.shape[1]]  # the missing columns meet zeros
    x, c = transform @ parts.T, transform @ entries.T  # a row for each coefficient
    if ((np.abs(x).max(1) + np.abs(c).max(1)) ** 2).sum() < 1 << 31:
        x, c = x.astype(np.int32), c.astype(np.int32)  # no sum can be larger than this one
    coarse = -(-size * COARSE // 100)
    scores = np.zeros((len(parts), len(entries)), x.dtype)
    for k in range(coarse):
        difference = x[k][:, None] - c[k]
        difference *= difference
        scores += difference
    # The whole distance to any entry bounds that to the nearest one.
    everyone, likely = np.arange(len(parts)), scores.argmin(1)
    bound = scores[everyone, likely] + ((x[coarse:] - c[coarse:, likely]) ** 2).sum(0)
    left = np.flatnonzero(scores <= bound[:, None])
    score, (part, entry) = scores.ravel()[left], np.divmod(left, len(entries))
    for k in range(coarse, size):
        score += (x[k][part] - c[k][entry]) ** 2
        if k % STEP == 0 or k == size - 1:
            near = score <= bound[part]
            part, entry, score = part[near], entry[near], score[near]
    # Parts come in order, and the entries left for each of them as well.
    least = np.minimum.reduceat(score, np.searchsorted(part, everyone)).astype(np.int64)
    best = np.flatnonzero(score == least[part])
    return entry[best[np.searchsorted(part[best], everyone)]], least // size


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _coded(numbers: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry of each part (rows by parts) and squared distance of each vector."""
    parts = numbers.reshape(len(numbers), *codebooks.shape[::2])
    found = [nearest_entries(parts[:, p], codebook) for p, codebook in enumerate(codebooks)]
    return np.stack([entry for entry, _ in found], 1), sum(distance for _, distance in found)


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits for each part), ``error``
    (the squared distance to what the code stands for) and ``codebooks_sha256``, a
    digest of all codebooks, for every vector.

    Vectors (``vec_id``, ``embedding``, ``label``) that are null or hold a null or
    non-finite component are left out. Components count as whole 1024ths, rounded down.
    Shorter vectors than the longest, and lengths that ``parts`` does not divide, are
    filled up with zeros. The codebooks start as the parts of the vectors with the
    smallest ids (rows without an id last, ties by their components). Each round brings
    every part to its nearest entry and every used entry to the mean of its parts,
    rounded down.
    """
    spark = vectors.sparkSession
    kept = vectors.select("vec_id", "embedding", "label").filter(finite(F.col("embedding")))
    length = parts * -(-(kept.agg(F.max(F.size("embedding"))).first()[0] or 1) // parts)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    types = [vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")]
    schema = f"vec_id {types[0]}, label {types[1]}, code string, error bigint"
    if not len(first):
        return spark.createDataFrame([], f"{schema}, codebooks_sha256 string")
    start = whole_numbers(first["embedding"], length).reshape(len(first), parts, -1)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))

    def sums(codebooks: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
            for rows in _slices(batches):
                numbers = whole_numbers(rows["embedding"], length)
                codes, _ = _coded(numbers, codebooks)
                ones = np.ones((len(numbers), 1), np.int64)
                for p, part in enumerate(np.split(numbers, parts, 1)):
                    np.add.at(totals[p], codes[:, p], np.hstack([part, ones]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"])

        return run

    for _ in range(rounds):
        # One number for each entry and component, whatever the number of vectors.
        totals = (
            kept.select("embedding")
            .mapInArrow(sums(codebooks), "place bigint, total bigint")
            .groupBy("place")
            .agg(F.sum("total").alias("total"))
            .orderBy("place")
            .toArrow()["total"]
            .to_numpy()
            .reshape(*codebooks.shape[:2], -1)
        )
        number = totals[..., -1:]
        codebooks = np.where(number > 0, totals[..., :-1] // np.maximum(number, 1), codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            codes, errors = _coded(whole_numbers(rows["embedding"], length), codebooks)
            code = pa.array(["".join(f"{entry:02x}" for entry in row) for row in codes.tolist()])
            yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], code, pa.array(errors)], ["vec_id", "label", "code", "error"])

    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return kept.mapInArrow(encode, schema).withColumn("codebooks_sha256", F.lit(digest))


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the ``error`` summed over rows of equal label.
    Rows without a label are a group of their own."""
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all stored embeddings, and how much each label's vectors lose by them."""
    codes = with_label_errors(encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")).checkpoint())
    return codes.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
