"""Groups of documents that share most of their word shingles, found exactly.

Two sets whose Jaccard similarity reaches the threshold differ in at most H
elements, a bound that their sizes give. Documents are split into size bands, and
in a band the universe of shingles is cut into m > H segments. At most H segments
of such a pair can differ, so the pair agrees in m - H segments or more. Segments
that are empty or that many documents share tell nothing and are left out of the
count; a document for which too few others remain is looked up by its rarest
shingles instead, each a segment of its own. What may be similar is then compared
shingle by shingle.

A set is known by a 64-bit fingerprint, so equal sets are one from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from canvass.llm.graph import components
from canvass.llm.tables import documents
from canvass.llm.texts import BATCH_BYTES, map_texts
from canvass.llm.words import chunks, mix, pack, text_bytes, unpack, words

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE_WORDS, MIN_PERCENT = 5, 80

#: Upper ends of the size bands grow by this factor. A band has this share of
#: segments more than the least number that finds every pair.
BAND_GROWTH, SPARE_SEGMENTS = 1.6, 0.25

#: A segment that more sets share is common. Up to here every two of them are a
#: candidate pair; common segments only count against their sets.
COMMON = 16

#: Segment keys handled together, sets compared in one piece, and shingles of all sets
#: to a task that handles their names, links and candidates.
BUCKET_KEYS, BLOCK_SETS, TASK_SHINGLES = 500_000, 512, 1_000_000

#: In clusters of more than a block, sets are parted by size. Similar ones are in the
#: same span or in the next, as spans grow by more than 100 / MIN_PERCENT.
SPAN_GROWTH, WHOLE_CLUSTER = 1.3, -1

_ORDER = [np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in range(3, 3 + SHINGLE_WORDS)]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Every text's distinct shingles, as sorted hashes. A text of fewer words is
    one shingle, one without words has none."""
    for part in words(texts):
        ends = np.cumsum(part.counts())
        n = max(0, len(part.hash) - SHINGLE_WORDS + 1)
        hashes = mix(sum(part.hash[k : k + n] * _ORDER[k] for k in range(SHINGLE_WORDS)))
        for first, last in zip(np.r_[0, ends[:-1]], ends):
            if last - first >= SHINGLE_WORDS:
                own = np.sort(hashes[first : last - SHINGLE_WORDS + 1])
                yield own[np.r_[True, own[1:] != own[:-1]]]
            elif last > first:
                total = (part.hash[first:last] * np.array(_ORDER[: last - first])).sum(keepdims=True)
                yield mix(total, int(last - first))
            else:
                yield hashes[:0]


def fingerprint(own: np.ndarray) -> int:
    return int(mix(mix(own, 1).sum(keepdims=True), len(own)).view(np.int64)[0])


def band_ends(size: int) -> list[int]:
    """Upper ends (exclusive) of the size bands up to the one that holds ``size``."""
    ends = [5]
    while ends[-1] <= size:
        ends.append(int(np.ceil(ends[-1] * BAND_GROWTH)))
    return ends


def segment_keys(own: np.ndarray, band: int, end: int) -> tuple[np.ndarray, int]:
    """Keys of a set's segments in a band, the band in their lowest six bits, and
    in how many of them, at least, it agrees with any similar set."""
    most = 2 * (end - 1) * (100 - MIN_PERCENT) // (100 + MIN_PERCENT)  # elements that may differ
    n = most + 1 + int(np.ceil(SPARE_SEGMENTS * (most + 1)))
    segment = ((own >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
    keys = mix(np.add.reduceat(mix(own, 2), first) + segment[first] * _ORDER[0], band)
    return keys & ~np.uint64(63) | np.uint64(band), len(first) - most


def band_keys(own: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """``segment_keys`` in a set's own band and, near that band's end, in the next
    one, where similar larger sets may be."""
    ends = band_ends(len(own))
    yield segment_keys(own, len(ends) - 1, ends[-1])
    if len(own) * 100 >= MIN_PERCENT * ends[-1]:
        yield segment_keys(own, len(ends), int(np.ceil(ends[-1] * BAND_GROWTH)))


def _packed(keys: np.ndarray, names: np.ndarray, agree: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row of each bucket's keys with the sets that have them."""
    order = np.argsort(keys)
    keys, names, agree = keys[order], names[order], agree[order]
    low = np.arange(buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets % (1 << 64))
    cuts = np.r_[np.searchsorted(keys, low), len(keys)]
    rows = [(b, slice(i, j)) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
    return pa.RecordBatch.from_pydict({
        "bucket": [b for b, _ in rows],
        "keys": [pack(keys[r], ascending=True) for _, r in rows],
        "names": [pack(names[r]) for _, r in rows],
        "agree": [pack(agree[r]) for _, r in rows],
    })


def _segments(docs: DataFrame, buckets: int) -> DataFrame:
    """Segment keys of all sets, packed by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            texts = batch["text"]
            for first, last in chunks(text_bytes(texts)[1], BATCH_BYTES):
                parts = []
                for own in shingle_sets(texts.slice(first, last - first)):
                    if len(own) and (name := fingerprint(own)) not in seen:
                        seen.add(name)
                        parts += [(keys, np.full(len(keys), name), np.full(len(keys), agree, np.int32)) for keys, agree in band_keys(own)]
                if parts:
                    yield _packed(*map(np.concatenate, zip(*parts)), buckets)

    return docs.select("text").mapInArrow(run, "bucket bigint, keys binary, names binary, agree binary")


def _agreements(table: pa.Table) -> pa.Table:
    """Of one bucket: pairs of sets (``a`` < ``b``) that share a segment, and sets
    with a common segment or too few segments (``b`` null)."""
    keys, names, agree = (
        np.concatenate([unpack(packed.as_py(), kind, ascending=column == "keys") for packed in table[column]])
        for column, kind in (("keys", np.uint64), ("names", np.int64), ("agree", np.int32))
    )
    order = np.lexsort((names, keys))
    keys, names, agree = keys[order], names[order], agree[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])]
    keys, names, agree = keys[new], names[new], agree[new]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.repeat(np.diff(np.r_[first, len(keys)]), np.diff(np.r_[first, len(keys)]))
    place = np.arange(len(keys)) - np.repeat(first, np.diff(np.r_[first, len(keys)]))
    band = (keys & np.uint64(63)).astype(np.int64)
    made = []
    for step in range(1, COMMON):  # each with the one ``step`` places further on in its group
        a = np.flatnonzero((size <= COMMON) & (place + step < size))
        made.append((names[a], names[a + step], band[a], agree[a], agree[a + step]))
    a, b, bands, agree_a, agree_b = map(np.concatenate, zip(*made))
    marked = np.flatnonzero((size > COMMON) | (agree <= 0))
    return pa.table({
        "a": np.r_[a, names[marked]],
        "b": pa.array(np.r_[b, names[marked]], mask=np.r_[np.zeros(len(a), bool), np.ones(len(marked), bool)]),
        "band": np.r_[bands, band[marked]],
        "agree_a": np.r_[agree_a, agree[marked]].astype(np.int64),
        "agree_b": np.r_[agree_b, agree[marked]].astype(np.int64),
    })


def _linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that links connect it to."""
    sizes = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = count[token] > 1
    token, owner = np.unique(token[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    for low in range(0, int(token.max()) + 1 if len(token) else 0, 4096):
        part = slice(*np.searchsorted(token, (low, low + 4096)))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[part], token[part] - low] = 1
        common += held @ held.T
    linked = 100 * common >= MIN_PERCENT * (sizes[:, None] + sizes[None] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None], len(sets)).min(1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def _compare(table: pa.Table) -> pa.Table:
    """Links that connect the similar sets of every cluster in the table."""
    cluster, names = table["cluster"].to_numpy(), table["name"].to_numpy()
    order = np.argsort(cluster, kind="stable")
    packed, a, b = table["shingles"], [], []
    for own in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        label = _linked([np.frombuffer(packed[int(i)].as_py(), np.uint64) for i in own])
        joined = np.flatnonzero(label != np.arange(len(own)))
        a.append(names[own[label[joined]]])
        b.append(names[own[joined]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _rarest_in_common(sets: DataFrame) -> DataFrame:
    """Links from every set to the first one that also has one of its rarest
    shingles among its own rarest; similar sets always have one in common."""
    shingles = sets.select("name", "size", F.explode("tokens").alias("token"))
    held = shingles.groupBy("token").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("name").orderBy("n", "token"))
    probes = F.col("size") - F.ceil(F.col("size") * MIN_PERCENT / 100) + 1
    rare = shingles.join(held, "token").withColumn("rank", rank).filter((F.col("rank") <= probes) & (F.col("n") > 1))
    first = rare.groupBy("token").agg(F.min("name").alias("a"))
    return rare.join(first, "token").filter("a < name").select("a", F.col("name").alias("b")).distinct()


def _candidates(docs: DataFrame, classes: DataFrame, total: int, tasks: int) -> tuple[DataFrame, DataFrame]:
    """Links between sets that may be similar, and the shingles of those sets. All
    sets together have ``total`` shingles."""
    found = (
        _segments(docs, max(1, int(total * 0.55 / BUCKET_KEYS)))
        .groupBy("bucket")
        .applyInArrow(_agreements, "a bigint, b bigint, band bigint, agree_a bigint, agree_b bigint")
        .groupBy("a", "b", "band")
        .agg(F.count("*").alias("n"), F.max("agree_a").alias("agree_a"), F.max("agree_b").alias("agree_b"))
        .coalesce(tasks)
        .checkpoint()
    )
    common = found.filter("b is null").select(F.col("a").alias("name"), "band", F.col("n").alias("common"), F.col("agree_a").alias("agree"))
    hard = common.filter("common >= agree").select("name").distinct()
    pairs = found.filter("b is not null")
    for side in ("a", "b"):
        own = common.select(F.col("name").alias(side), "band", F.col("common").alias(f"common_{side}"))
        pairs = pairs.join(own, [side, "band"], "left")
    enough = [F.col("n") >= F.col(f"agree_{s}") - F.coalesce(f"common_{s}", F.lit(0)) for s in "ab"]
    pairs = pairs.filter(enough[0] & enough[1]).select("a", "b").distinct().coalesce(tasks).checkpoint()

    wanted = pairs.select(F.col("a").alias("name")).union(pairs.select("b")).union(hard).distinct()
    chosen = classes.join(wanted, "name").select(F.col("first").alias("doc_id"))

    def read(texts: pa.Array) -> list[pa.Array]:
        sets = list(shingle_sets(texts))
        return [pa.array(map(fingerprint, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]

    texts = docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi")
    sets = map_texts(texts, read, "name bigint, shingles binary").select("name", "shingles").coalesce(tasks).checkpoint()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch["name"], batch["shingles"]):
                tokens = np.frombuffer(packed.as_py(), np.int64)
                yield pa.RecordBatch.from_pydict({"name": [name], "size": [len(tokens)], "tokens": [tokens]})

    lists = sets.join(hard, "name", "left_semi").mapInArrow(listed, "name bigint, size bigint, tokens array<bigint>")
    return pairs.union(_rarest_in_common(lists)), sets


def _compared(placed: DataFrame, sets: DataFrame, chosen: Column, tasks: int) -> DataFrame:
    """Links between similar sets of ``placed`` (``name``, ``cluster``, ``span``,
    ``apart``). Sets alike in all but their name form blocks, and those pairs of
    blocks are compared for which ``chosen`` holds."""
    kind = ["cluster", "span", "apart"]
    pieces = placed.groupBy(kind).agg(F.ceil(F.count("*") / BLOCK_SETS).alias("pieces"))
    blocks = pieces.select("cluster", F.explode(F.expr("sequence(0, pieces - 1)")).alias("piece"), "span", "apart")
    low, high = (blocks.select("cluster", F.struct("span", "apart", "piece").alias(side)) for side in ("low", "high"))
    near = (F.col("low") <= F.col("high")) & (F.col("high.span") - F.col("low.span") <= 1)
    # A block's sets go to each of its pairs; small clusters share a task.
    alone = (F.col("low") == F.col("high")) & (F.col("low.span") == WHOLE_CLUSTER)
    task = F.when(alone, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(F.xxhash64("cluster", "low", "high"))
    members = (
        low.join(high, "cluster")
        .filter(near & chosen)
        .select("cluster", task.alias("task"), F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
        .select("cluster", "task", "block.*")
    )
    return (
        placed.join(pieces, kind)
        .select("name", *kind, F.pmod(F.xxhash64("name"), "pieces").alias("piece"))
        .join(members, [*kind, "piece"])
        .join(sets, "name")
        .select("task", "cluster", "name", "shingles")
        .groupBy("task")
        .applyInArrow(_compare, "a bigint, b bigint")
    )


def _verified(candidates: DataFrame, sets: DataFrame, tasks: int) -> DataFrame:
    """Links that connect exactly the similar sets.

    Clusters of up to BLOCK_SETS candidates are compared as a whole. In larger ones,
    every block is first compared with itself and with the first block of like size.
    That connects most sets of a large group of near copies. What is then still apart
    from the largest connected part is compared with everything, so the work grows
    with the square of a cluster only if its sets are not similar.
    """
    clusters = components(candidates).select(F.col("node").alias("name"), F.col("component").alias("cluster"))
    large = clusters.groupBy("cluster").count().filter(F.col("count") > BLOCK_SETS).select("cluster", F.lit(True).alias("large"))
    span = F.floor(F.log(F.length("shingles") / 8) / math.log(SPAN_GROWTH))
    placed = (
        clusters.join(large, "cluster", "left")
        .join(sets, "name")
        .select("name", "cluster", F.when(F.col("large"), span).otherwise(WHOLE_CLUSTER).alias("span"), F.lit(False).alias("apart"))
        .coalesce(tasks)
        .checkpoint()
    )
    first = (F.col("low") == F.col("high")) | (F.least("low.piece", "high.piece") == 0)
    links = _compared(placed, sets, first, tasks).coalesce(tasks).checkpoint()

    parts = (
        placed.filter(F.col("span") != WHOLE_CLUSTER)
        .join(components(links), F.col("name") == F.col("node"), "left")
        .select("name", "cluster", "span", F.coalesce("component", "name").alias("part"))
    )
    largest = parts.groupBy("cluster", "part").count().groupBy("cluster").agg(F.max_by("part", "count").alias("largest"))
    apart = parts.join(largest, "cluster").select("name", "cluster", "span", (F.col("part") != F.col("largest")).alias("apart"))
    return links.union(_compared(apart, sets, F.col("low.apart") | F.col("high.apart"), tasks).coalesce(tasks).checkpoint())


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct) and ``component_id``, the smallest id
    that links reach, for every document.

    Documents link if they share at least MIN_PERCENT of the shingles of both.
    Null texts and texts without words have no shingle and stay alone.
    """
    def describe(texts: pa.Array) -> list[pa.Array]:
        sets = list(shingle_sets(texts))
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(map(fingerprint, sets), pa.int64())]

    described = map_texts(docs, describe, "n_shingles bigint, name bigint").checkpoint()
    classes = described.filter("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("size"))
    total = classes.agg(F.sum("size")).first()[0] or 0
    tasks = 1 + total // TASK_SHINGLES
    groups = components(_verified(*_candidates(docs, classes, total, tasks), tasks))
    first = (
        classes.join(groups, F.col("node") == F.col("name"), "left")
        .select("name", "first", F.coalesce("component", "name").alias("group"))
    )
    lowest = first.groupBy("group").agg(F.min("first").alias("component_id"))
    return described.join(first.join(lowest, "group").select("name", "component_id"), "name", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id.

    Rows with one id stay or go together. Rows without an id stay, as nothing
    tells them apart.
    """
    kept = similar_documents(docs).filter("doc_id is null or doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all stored documents."""
    return similar_documents(documents(spark, data_dir))
