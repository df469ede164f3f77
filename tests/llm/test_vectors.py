"""Clusters and codes of vectors against plain calculations in whole numbers."""

import hashlib
import math

import numpy as np

from canvass.llm import centroid_clusters, vector_codes


def _rows(n, length, seed):
    """Rows with vectors near a few centres, coarse enough that distances tie."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(9, length))
    made = np.round(centres[random.integers(0, 9, n)] + random.normal(scale=0.4, size=(n, length)), 1)
    rows = [(int(i), v.tolist(), int(i) % 3 or None, "x") for i, v in zip(random.permutation(n), made)]
    copies = [(n + i, rows[0][1], None, "x") for i in range(n // 3)]
    nothing = [None, [], [1.0] * (length - 1) + [None], [float("nan")] * length, [math.inf] + [0.0] * (length - 1)]
    return rows + copies, [(2 * n + i, v, 1, "x") for i, v in enumerate(nothing)]


def _table(spark, rows, extra="cluster"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<double>, label int, {extra} string")


def _squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def _whole(vector):
    return [math.floor(1024 * x) for x in vector]


def _clusters(rows, k, rounds, seed):
    vectors = {i: _whole(v) for i, v, *_ in rows}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def nearest(v):
        return min(range(len(centroids)), key=lambda c: (_squared(v, centroids[c]), c))

    for _ in range(rounds):
        own = {i: nearest(v) for i, v in vectors.items()}
        for c in range(len(centroids)):
            members = [vectors[i] for i in vectors if own[i] == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    own = {i: nearest(v) for i, v in vectors.items()}
    distance = {i: _squared(v, centroids[own[i]]) for i, v in vectors.items()}
    inertia = [sum(distance[i] for i in own if own[i] == c) for c in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, own[i], distance[i], inertia[own[i]], sum(inertia), digest[own[i]]) for i in vectors)


def test_clusters_equal_a_plain_calculation(spark):
    rows, unusable = _rows(400, 6, 1)
    for k, rounds in ((5, 7), (1, 2), (4, 0)):
        found = centroid_clusters.cluster_vectors(_table(spark, rows + unusable), k, rounds, 3, 6)
        assert sorted(map(tuple, found.collect())) == _clusters(rows, k, rounds, 3)


def test_clusters_of_few_and_of_no_vectors(spark):
    rows, unusable = _rows(3, 4, 2)
    found = centroid_clusters.cluster_vectors(_table(spark, rows[:3]), 8, 10, 3, 4)
    assert sorted(map(tuple, found.collect())) == _clusters(rows[:3], 8, 10, 3)
    none = centroid_clusters.cluster_vectors(_table(spark, unusable), 8, 10, 3, 4)
    assert none.isEmpty() and none.columns == found.columns
    without_ids = [(None, [float(i % 2)] * 4, None, "x") for i in range(6)]
    found = centroid_clusters.cluster_vectors(_table(spark, without_ids), 2, 3, 3, 4)
    assert [r.distance for r in found.collect()] == [0] * 6
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("clusters_")]


def test_only_expired_vectors_are_compared(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-2000, 2000, (500, 8))
    centroids = vectors[:6].copy()
    heaps, moved = centroid_clusters.Heaps.start(vectors, 6), np.zeros(6)
    heaps.assign(vectors, centroids, moved)
    before = sum(map(len, heaps.heaps))
    centroids[0] += 3
    moved = np.full(6, 8.5)
    copied = centroid_clusters.Heaps.unpack({"block": 0, **heaps.pack()})
    rows, _ = copied.expired(moved)
    assert before == 500 and 0 < len(rows) < 100
    heaps.assign(vectors, centroids, moved)
    assert (heaps.clusters() == centroid_clusters.squared_distances(vectors, centroids).argmin(1)).all()


def _codes(rows, parts, entries, rounds):
    length = -(-max(len(v) for _, v, *_ in rows) // parts)
    cut = {}
    for i, v, *_ in rows:
        whole = _whole(v) + [0] * (parts * length - len(v))
        cut[i] = [whole[p * length : (p + 1) * length] for p in range(parts)]
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min(range(len(book)), key=lambda e: (_squared(part, book[e]), e))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {i: nearest(cut[i][p], book) for i in cut}
            for e in range(len(book)):
                members = [cut[i][p] for i in cut if own[i] == e]
                if members:
                    book[e] = [sum(column) // len(members) for column in zip(*members)]
    code = {i: [nearest(part, book) for part, book in zip(cut[i], books)] for i in cut}
    error = {i: sum(_squared(part, book[e]) for part, book, e in zip(cut[i], books, code[i])) for i in cut}
    label = {i: label for i, _, label, _ in rows}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(
        (i, "".join(f"{e:02x}" for e in code[i]), error[i], sum(error[j] for j in error if label[j] == label[i]), digest)
        for i in cut
    )


def _found_codes(table, *arguments):
    codes = vector_codes.with_label_errors(vector_codes.encode_vectors(table, *arguments))
    return sorted(map(tuple, codes.select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()))


def test_codes_equal_a_plain_calculation(spark):
    for length, parts in ((12, 4), (10, 4), (8, 1)):
        rows, unusable = _rows(300, length, length)
        unusable = [row for row in unusable if row[1] != []]
        assert _found_codes(_table(spark, rows + unusable, "code"), parts, 20, 3) == _codes(rows, parts, 20, 3)


def test_codes_of_few_short_and_no_vectors(spark):
    rows = [(1, [0.5, -0.5, 2.0], None, "x"), (2, [0.25], 1, "x"), (3, [], None, "x")]
    assert _found_codes(_table(spark, rows, "code"), 2, 256, 4) == _codes(rows, 2, 256, 4)
    assert _found_codes(_table(spark, [(1, None, 1, "x")], "code")) == []
    assert len(_found_codes(_table(spark, [(None, [1.0], 1, "x")] * 3, "code"))) == 3


def test_nearest_entries_equal_a_full_comparison():
    random = np.random.default_rng(7)
    for length in (1, 3, 16, 21):
        parts, entries = random.integers(-3, 4, (500, length)), random.integers(-3, 4, (70, length))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(2)
        entry, distance = vector_codes.nearest_entries(parts, entries)
        assert (entry == distances.argmin(1)).all() and (distance == distances.min(1)).all()
