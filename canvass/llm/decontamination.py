"""Passages of benchmark items inside documents, up to a few edits.

An item of m characters may differ in k of them. Cut into k + 1 pieces, at
least one piece of any such copy is intact, so exact hits of pieces (found by one
automaton for all items) point to every copy. Myers' bit-parallel edit distance
then verifies the text around a hit. Short items count only word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from canvass.llm.tables import documents
from canvass.llm.texts import map_rows, map_texts

#: Edits that a copy may hold, as a share of the item's characters.
ERROR_SHARE = 0.05

#: Shorter items may hold no edits and must begin and end where words do, as
#: something like them turns up by chance.
MIN_EDITED_CHARS = 40

#: Characters of words that are parted by spaces or punctuation.
_WORD = regex.compile(r"[[\p{L}\p{M}\p{N}]--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]", regex.V1)

#: Items are searched for in blocks of so many characters, each in a pass of its own.
BLOCK_CHARS = 4 << 20

Items = tuple[tuple[int, str], ...]


def normalized(text: str) -> str:
    """Lower case, with one space for any white space."""
    return " ".join(text.lower().split())


def inside_word(text: str, at: int) -> bool:
    """Whether a word goes on from the character before a place to the one after."""
    return 0 < at < len(text) and bool(_WORD.match(text[at - 1]) and _WORD.match(text[at]))


def edit_distance(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any part of ``text`` and the end
    of the first such part."""
    m = len(pattern)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best, end = m, 0
    for i, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(diagonal | more)), more & diagonal
        if score < best:
            best, end = score, i
    return best, end


class ItemFinder:
    """Finds copies of items in normalised texts."""

    def __init__(self, items: Items):
        self._items = items
        self._pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(items):
            pieces = self.budget(text) + 1
            cuts = [len(text) * k // pieces for k in range(pieces + 1)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((number, end))
        for piece, found in places.items():
            self._pieces.add_word(piece, found)
        self._pieces.make_automaton()

    @staticmethod
    def budget(text: str) -> int:
        return int(len(text) * ERROR_SHARE) if len(text) >= MIN_EDITED_CHARS else 0

    def find(self, text: str) -> list[tuple[int, int]]:
        """Item id and least distance of every item that the text holds."""
        text = normalized(text)
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for at, places in self._pieces.iter(text):
            for number, end in places:
                item, pattern = self._items[number]
                if found.get(item) == 0:
                    continue
                k, start = self.budget(pattern), at + 1 - end  # where an unshifted copy begins
                if len(pattern) < MIN_EDITED_CHARS:
                    if not inside_word(text, start) and not inside_word(text, at + 1):
                        found[item] = 0
                    continue
                if (number, start) in tried:
                    continue
                tried.add((number, start))
                distance, _ = edit_distance(pattern, text[max(0, start - k) : max(0, start) + len(pattern) + k])
                if distance <= k:
                    found[item] = min(distance, found.get(item, distance))
        return sorted(found.items())


@lru_cache(maxsize=1)
def _finder(items: Items) -> ItemFinder:
    return ItemFinder(items)


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").dropna().distinct().toLocalIterator():
        text = normalized(text)
        if text:
            block.append((item, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
    yield tuple(block)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``distance`` (edits), a row for every benchmark
    item that a document holds. Clean documents have no row, and neither have
    null texts or items without a character."""
    result = None
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(texts: pa.Array, shared=shared) -> list[pa.Array]:
            found = [_finder(shared.value).find(text) if shared.value else [] for text in texts.to_pylist()]
            hits = [[{"item_id": i, "distance": d} for i, d in f] for f in found]
            return [pa.array(hits, pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])))]

        hits = map_texts(docs, run, "hits array<struct<item_id:bigint,distance:int>>").select("doc_id", F.inline("hits"))
        result = hits if result is None else result.union(hits)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged; null texts stay."""
    at = docs.columns.index("text")
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(rows: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            if not shared.value:
                return rows
            find = _finder(shared.value).find
            return rows.filter(pa.array([not find(text.as_py() or "") for text in rows.column(at)], pa.bool_()))

        docs = map_rows(docs, clean)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by the stored documents."""
    return find_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
