"""Log-probabilities of texts under a smoothed n-gram model of the corpus.

The model is a weighted backoff automaton. Its states are the contexts that training
texts hold: two words, one word, or none at the root. A state has an arc for each word
that followed its context, and a failure arc to the state of the context without its
first word. A text is scored in one pass from left to right. At every word the failure
arcs are followed down to the root, each with its weight, and what the states on the way
know of the word adds up to its probability. The state after a word depends on the last
two words alone, so numpy takes this step for all words of a block of texts at once.

The automaton grows with the corpus and is never held in one place. Texts are
dealt into blocks; a block counts its own n-grams, and what other blocks counted
of the same n-grams is sent back to it. So every block gets just the arcs that its
texts can take, with weights from all training texts.

Words are told apart by 60 bits. Longer n-grams are far more numerous and are sent with
only as many bytes as make a chance match rare, at most one in some thousands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from canvass.llm.language_id import held_out
from canvass.llm.tables import documents
from canvass.llm.words import mix, pack, unpack, words

#: UTF-8 bytes of text in a block. A longer text makes a larger block.
BLOCK_BYTES = 6 << 20

#: How many words' worth of evidence a failure arc has against what followed the
#: context: for contexts of one word and of two. Held-out documents chose them.
BACKOFF_WEIGHTS = 200.0, 20.0

#: Bits of an n-gram's key beyond those that number the bytes of all texts, at least.
SPARE_BITS = 10

#: Stands for the end of a text, and for the start of the next.
END = np.uint64(0x5555555555555555)

_PAIR = np.uint64(0x9E3779B97F4A7C15)
_AFTER_WORDS = np.uint64(1 << 61)


def _squeezed(numbers: np.ndarray, ascending: bool = False) -> bytes:
    return zstandard.compress(pack(numbers, ascending), 1)


def _unsqueezed(packed: pa.Scalar, kind: type, ascending: bool = False) -> np.ndarray:
    return unpack(zstandard.decompress(packed.as_py()), kind, ascending)


def _word_keys(token: np.ndarray) -> np.ndarray:
    """Keys in the first eighth of all numbers."""
    return mix(token) >> np.uint64(3)


@dataclass
class Ngrams:
    """N-grams of up to three words in a block of texts."""

    text: np.ndarray  # of every token
    starts: np.ndarray  # whether a token is the first of its text
    keys: np.ndarray  # distinct, sorted
    places: list[np.ndarray]  # in ``keys``, of the 1-, 2- and 3-gram that ends with each token
    counts: np.ndarray  # of the keys in this block's training texts

    @classmethod
    def of(cls, texts: pa.ChunkedArray, training: np.ndarray, bits: int) -> Ngrams:
        tokens, owners = [], []
        for part in words(texts):
            own = np.full(len(part.hash) + part.n_texts, END)
            own[np.arange(len(part.hash)) + part.text] = part.hash
            tokens.append(own)
            owners.append(part.first + np.repeat(np.arange(part.n_texts), part.counts() + 1))
        token, text = np.concatenate(tokens), np.concatenate(owners)
        before = np.r_[END, token[:-1]]
        starts = before == END

        def short(ngram: np.ndarray) -> np.ndarray:
            """Keys after those of words, with only their leading bits."""
            return (ngram - (ngram >> np.uint64(3)) + _AFTER_WORDS) & ~np.uint64((1 << (64 - bits)) - 1)

        pairs = before * _PAIR + token
        # The first word of a text has one word before it, the end of another text.
        triples = np.where(starts, pairs, np.r_[END, before[:-1]] * _PAIR * _PAIR + pairs)
        keys, places, counts = [], [], []
        for found in (_word_keys(token), short(mix(pairs)), short(mix(triples, 1))):
            distinct, place = np.unique(found, return_inverse=True)
            keys.append(distinct)
            places.append(place)
            counts.append(np.bincount(place[training[text]], minlength=len(distinct)))
        order = np.argsort(np.concatenate(keys), kind="stable")
        moved = np.empty_like(order)
        moved[order] = np.arange(len(order))
        firsts = np.cumsum([0, *map(len, keys)])
        return cls(
            text,
            starts,
            np.concatenate(keys)[order],
            [moved[first:][place] for first, place in zip(firsts, places)],
            np.concatenate(counts)[order],
        )


def _count(buckets: int, bits: int):
    def run(table: pa.Table) -> pa.Table:
        """A block's n-grams and their counts, packed by bucket."""
        own = Ngrams.of(table["text"], table["training"].to_numpy(), bits)
        low = np.arange(buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets % (1 << 64))
        cuts = np.r_[np.searchsorted(own.keys, low), len(own.keys)]
        rows = [(b, slice(i, j)) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
        return pa.table({
            "bucket": [b for b, _ in rows],
            "block": [table["block"][0].as_py()] * len(rows),
            "keys": pa.array([_squeezed(own.keys[r], ascending=True) for _, r in rows], pa.binary()),
            "counts": pa.array([_squeezed(own.counts[r]) for _, r in rows], pa.binary()),
        })

    return run


def _total(table: pa.Table) -> pa.Table:
    """Total counts of a bucket's n-grams, for every block in the order of its keys, and
    in a row with block -1 the bucket's numbers of training tokens, distinct words and
    words seen once."""
    keys = [_unsqueezed(k, np.uint64, ascending=True) for k in table["keys"]]
    ends = np.cumsum([len(k) for k in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    counts = np.concatenate([_unsqueezed(c, np.int64) for c in table["counts"]])
    sums = np.add.reduceat(counts[order], first)
    total = np.empty_like(counts)
    total[order] = np.repeat(sums, np.diff(np.r_[first, len(keys)]))
    single = sums[keys[order][first] < _AFTER_WORDS]
    n = table.num_rows
    return pa.table({
        "block": [*table["block"].to_pylist(), -1],
        "bucket": [*table["bucket"].to_pylist(), None],
        "counts": pa.array([*map(_squeezed, np.split(total, ends[:-1])), None], pa.binary()),
        "tokens": pa.array([None] * n + [int(single.sum())], pa.int64()),
        "types": pa.array([None] * n + [int((single > 0).sum())], pa.int64()),
        "once": pa.array([None] * n + [int((single == 1).sum())], pa.int64()),
    })


def _walk(counts: list[np.ndarray], starts: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Every token's probability. ``counts`` are those of the 1-, 2- and 3-grams that end
    with it, ``root`` is its probability at the root."""
    chance = root
    for arcs, contexts, weight in zip(counts[1:], counts, BACKOFF_WEIGHTS):
        state = np.r_[0.0, contexts[:-1]]
        if contexts is not counts[0]:
            arcs, state = np.where(starts, 0, arcs), np.where(starts, 0, state)
        failure = weight / (state + weight)
        chance = arcs / (state + weight) + failure * chance
    return chance


def _score(bits: int):
    def run(docs: pa.Table, totals: pa.Table) -> pa.Table:
        own = Ngrams.of(docs["text"], docs["training"].to_numpy(), bits)
        in_order = totals["counts"].take(pc.sort_indices(totals["bucket"]))
        counts = np.concatenate([_unsqueezed(c, np.int64) for c in in_order]).astype(np.float64)
        tokens, types, once = (docs[c][0].as_py() or 0 for c in ("tokens", "types", "once"))

        word = counts[own.places[0]]
        base = np.log10((word + 1) / (tokens + 1 * (types + 1)))
        # The root: as likely a new word as words seen once were among all tokens.
        new = (once + 1) / (tokens + 2)
        root = np.where(word > 0, (1 - new) * word / max(tokens, 1), new)
        # The state before the first text is that after an end, too.
        end = counts[np.searchsorted(own.keys, _word_keys(np.array([END])))]
        held = [np.r_[end, word], *(np.r_[0.0, counts[place]] for place in own.places[1:])]
        score = np.log10(_walk(held, np.r_[True, own.starts], np.r_[1.0, root])[1:])

        n = docs.num_rows
        return pa.table({
            "doc_id": docs["doc_id"],
            "held_out": pa.array(~docs["training"].to_numpy()),
            "n_tokens": np.bincount(own.text, minlength=n),
            "n_known": np.bincount(own.text[word > 0], minlength=n),
            "train_tokens": np.full(n, tokens),
            "base_score": np.bincount(own.text, base, n),
            "score": np.bincount(own.text, score, n),
        })

    return run


def score_texts(docs: DataFrame, held: Column) -> DataFrame:
    """Scores of all texts under a model of those that ``held`` is false for.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (seen in training), ``train_tokens``, ``base_score`` (log10, add-one unigrams)
    and ``score`` (log10, the automaton). Null counts as empty: an end alone. Rows
    for which ``held`` is null, as without an id, are learned from.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    bits = min(56, -(-(size.bit_length() + SPARE_BITS) // 8) * 8)  # whole bytes take less room
    dealt = docs.select(
        "doc_id", "text", (~F.coalesce(held, F.lit(False))).alias("training"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    ).repartition("block")
    counts = (
        dealt.groupBy("block")
        .applyInArrow(_count(2 * blocks, bits), "bucket bigint, block bigint, keys binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(_total, "block bigint, bucket bigint, counts binary, tokens bigint, types bigint, once bigint")
    )
    sums = counts.filter("block < 0").agg(*(F.sum(c).alias(c) for c in ("tokens", "types", "once")))
    totals = counts.filter("block >= 0").select("block", "bucket", "counts")
    return (
        dealt.join(F.broadcast(sums))  # one row
        .groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(
            _score(bits),
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
            "base_score double, score double",
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored documents under a model of six sevenths of them."""
    return score_texts(documents(spark, data_dir), held_out(7, 2))
