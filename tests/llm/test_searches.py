"""Searches against brute force over small rows that the tests make."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from canvass.llm import decontamination, jaccard_join, license_scan
from canvass.llm.graph import components
from canvass.llm.nearest import VantagePointTree, nearest_neighbours


def _groups(rows):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_jaccard_groups_equal_brute_force(documents):
    random.seed(3)
    common = [f"c{k}" for k in range(60)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "two words"), (904, "Two  WORDS"), (905, "one")]
    for family in range(12):
        base = [f"w{random.randrange(500)}" for _ in range(random.choice((5, 9, 30, 200, 700)))]
        for _ in range(random.choice((1, 3, 30))):
            own = list(base)
            for _ in range(random.randrange(1 + len(base) // 25)):
                own[random.randrange(len(own))] = f"e{random.randrange(999)}"
            rows.append((len(rows), " ".join(own + (common if family % 3 == 0 else []))))
    found = jaccard_join.similar_documents(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows)
    kept = jaccard_join.keep_one_of_each(documents(rows))
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {c for _, c in _groups(rows).values()}


def test_jaccard_join_of_an_empty_table(documents):
    assert jaccard_join.similar_documents(documents([])).isEmpty()


def test_large_clusters_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 5_000)
    random.seed(8)
    shared = [f"s{k}" for k in range(40)]
    rows = []
    for family in range(4):  # parts of one cluster of candidates, as all hold the shared words
        base = [f"w{family}.{k}" for k in range(70 + 25 * family)]
        for copy in range(45):
            own = base[: len(base) - copy // 3]
            for _ in range(random.randrange(3)):
                own[random.randrange(len(own))] = f"e{random.randrange(9999)}"
            rows.append((len(rows), " ".join(own + shared)))
    found = jaccard_join.similar_documents(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows)


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    for links_a_task in (1000, 50):
        assert {r.component for r in components(links, links_a_task).collect()} == {0}


def test_components_of_random_links(spark):
    random.seed(6)
    links = [(random.randrange(400), random.randrange(400)) for _ in range(230)]
    lowest = {node: node for link in links for node in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    table = spark.createDataFrame(links, "a long, b long").repartition(6)
    for links_a_task in (1000, 40):
        found = components(table, links_a_task).collect()
        assert len(found) == len(lowest) and {r.node: r.component for r in found} == lowest
    assert components(table.limit(0)).isEmpty()


def test_nearest_neighbours_equal_brute_force(spark):
    random_ = np.random.default_rng(5)
    vectors = [random_.normal(size=4).tolist() for _ in range(700)] + [[1.0, 2.0, 3.0, 4.0]] * 60
    rows = list(enumerate(vectors)) + [(2000, None), (2001, [0.0] * 4), (2002, [1.0, None, 1.0, 1.0]), (2003, [float("nan")] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, len(vectors), 20):
        score = {i: sum(a * b for a, b in zip(vectors[q], v)) for i, v in enumerate(vectors) if i != q}
        assert found[q] == sorted(score, key=lambda i: (-score[i], i))[:7]
    assert set(found) == set(range(0, len(vectors), 20))
    assert nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()


def test_many_tied_neighbours_go_by_id():
    random_ = np.random.default_rng(2)
    vectors = np.unique(random_.integers(0, 2, (3000, 14)), axis=0)[1:].astype(float)
    ids = random_.permutation(len(vectors))
    tree = VantagePointTree(ids, vectors, 8)
    query, found, _ = tree.nearest(ids[:300], vectors[:300], 7, 1.0)
    for i, v in zip(ids[:300], vectors[:300]):
        scores = vectors @ v
        order = [x for x in np.lexsort((ids, -scores)) if ids[x] != i]
        assert found[query == i].tolist() == ids[order[:7]].tolist()


def test_benchmark_items_with_edits_are_found(spark, documents):
    item = "The quick brown fox jumps over the lazy dog while the band plays on in the town square."
    edited = item.replace("quick", "quik").replace("lazy", "lasy").replace("\n", " ")
    docs = documents([(1, f"x {item.upper()} y"), (2, f"before {edited} after"), (3, item[:40]), (4, None), (5, "x " * 50_000)])
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.find_items(docs, items).collect()
    assert sorted(tuple(r) for r in found) == [(1, 7, 0), (2, 7, 2)]
    assert decontamination.drop_contaminated(docs, items).count() == 3
    assert decontamination.find_items(docs, items.limit(0)).isEmpty()


def test_short_benchmark_items_are_found_word_for_word(spark, documents):
    docs = documents([
        (1, "Q: Who wrote\nHamlet? A:"), (2, "who wrote hamlets"), (3, "who wrote hamlet"), (4, "who wrote hamlet?"),
        (5, "so who wrote omlet? 他问法国的首都是哪里呢"), (6, "awho wrote hamlet?"),
    ])
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "who wrote Hamlet"), (3, "法国的首都是哪里"), (4, " ")], "item_id long, text string")
    found = sorted(tuple(r) for r in decontamination.find_items(docs, items).collect())
    assert found == [(1, 1, 0), (1, 2, 0), (3, 2, 0), (4, 1, 0), (4, 2, 0), (5, 3, 0)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 6}


def test_licences_are_found_inside_texts(documents):
    mit = next(text for name, text in license_scan.TEMPLATES if name == "MIT" and text.startswith("Permission"))
    docs = documents([
        (1, "Words. Released under the MIT license! More."), (2, mit.replace("free of charge", "at no charge")), (3, None),
        (4, "of the to the in the " * 2000), (5, "Licensed under the\nApache License, Version 2.0."), (6, ""),
    ])
    found = {(r.doc_id, r.license) for r in license_scan.find_licenses(docs).collect()}
    assert found == {(1, "MIT"), (2, "MIT"), (5, "Apache-2.0")}


def test_similar_licences_are_told_apart():
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = next(text for name, text in reversed(license_scan.TEMPLATES) if name == "BSD-3-Clause")
    texts = {
        gnu.format("program", "General Public", "2"): "GPL-2.0-or-later",
        gnu.format("program", "General Public", "3"): "GPL-3.0-or-later",
        gnu.format("program", "Affero General Public", "3"): "AGPL-3.0-or-later",
        gnu.format("library", "Lesser General Public", "2.1"): "LGPL-2.1-or-later",
        bsd.replace("the copyright holder nor", "Example Company nor"): "BSD-3-Clause",
        bsd[: bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE") :]: "BSD-2-Clause",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/": "EPL-2.0",
    }
    texts |= {text: name for name, text in license_scan.TEMPLATES}
    found = license_scan.LicenseFinder(license_scan.TEMPLATES).find(pa.array([f"Some words. {text} More words." for text in texts]))
    assert [[f["license"] for f in each] for each in found] == [[name] for name in texts.values()]
