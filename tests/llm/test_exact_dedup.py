"""Groups of equal texts against a plain comparison of whole texts."""

import hashlib
import random
import string

from pyspark.sql import functions as F

from canvass.llm import exact_dedup

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(_LOWER), []).append(i)
    return sorted(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )


def _rows():
    random.seed(4)
    sentences = ["".join(random.choices("abcÀß日 é\n", k=random.randrange(1, 900))) + "." for _ in range(12)]
    texts = ["".join(random.choices(sentences, k=random.randrange(1, 6))) for _ in range(150)]
    long = "x y" * 200_000  # without any mark that ends a chunk
    texts += [None, "", "", " ", "A", "a", "À", "à", long, long.upper(), long + "!", long + "?", "one.two", "one.tw", "o"]
    return list(enumerate(texts + random.sample(texts, 60)))


def test_groups_equal_a_comparison_of_whole_texts(documents):
    rows = _rows()
    found = exact_dedup.equal_texts(documents(rows))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_chunks_that_share_an_identifier_get_new_ones(documents):
    def weak(chunk, attempt):
        return F.array(F.length(chunk).cast("long")) if attempt < 2 else exact_dedup.identifier(chunk, attempt)

    rows = _rows()
    assert sorted(map(tuple, exact_dedup.equal_texts(documents(rows), weak).collect())) == _expected(rows)


def test_one_row_of_each_text_stays(documents):
    rows = [(1, "a"), (2, "A"), (2, "b"), (3, None), (4, ""), (None, "b"), (None, "c"), (5, "d"), (5, "d")]
    kept = exact_dedup.keep_one_of_equal(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == [(0, "b"), (0, "c"), (2, "A"), (2, "b"), (4, ""), (5, "d"), (5, "d")]


def test_rows_without_an_id_and_an_empty_table(documents):
    found = exact_dedup.equal_texts(documents([(None, "a"), (None, "b"), (7, "B")])).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == {(None, None, 1, True), (None, 7, 2, False), (7, 7, 2, True)}
    assert exact_dedup.equal_texts(documents([])).isEmpty()
