"""Toxicity of texts, also where toxic words are written in disguise.

Writers hide words by digits and signs for letters, by spaces or dots between
letters and by repeated letters. Such a word is read as the output of a noisy
channel: its possible letters form a lattice, and a Viterbi search finds the
reading that a character trigram model of the corpus finds likeliest. A noisy-OR
over words learned from labelled documents then scores the restored text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from canvass.llm.language_id import held_out
from canvass.llm.tables import documents
from canvass.llm.texts import map_texts
from canvass.llm.words import chunks, text_bytes

#: The word scores are fitted on at most so many labelled documents, those with
#: the smallest hash of their id, each with its whole text.
LABELLED_DOCUMENTS = 5_000

#: A word is learned if it explains at least so many toxic documents of the
#: sample, and at least this share of them.
MIN_EXPLAINED, MIN_SHARE = 2, 0.01

#: Beside those, every word counts that so large a share of the toxic documents
#: hold and that makes a document toxic with at least this chance.
COMMON_SHARE, COMMON_CHANCE = 0.05, 0.9

#: Toxic stems with other endings count too: the first letters of words, written
#: with a star, are learned like words. A text holds a stem if at least this
#: share of its words begin so, for any stem turns up by chance in a long text.
STEM_LENGTHS, STEM_SHARE = range(4, 9), 0.012

#: Distinct written words whose reading a task remembers before it starts anew.
REMEMBERED_WORDS = 400_000

#: Letters that a sign may stand for.
LEET = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: Signs that may stand between the letters of a word.
FILLERS = ".-_*'~,/\\"

_EDGE = ".,;:?!\"'()[]{}<>#%&*$@+-_=|/\\~`^…“”„‘’«»"
_LEET_WORD = regex.compile(r"(?=.*\p{L}.)[\p{L}0-9@$!|+(€.\-_*'~,/\\]{3,}")
_REPEATED = re.compile(r"(.)\1\1")
_SPACED = re.compile(r"(?<!\S)\S(?:[^\S\n]\S){2,}(?!\S)")

_LETTERS = 28  # a word's edge, a to z, any other letter


def _symbol(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 27


def _byte_symbols() -> np.ndarray:
    symbols = np.zeros(256, np.int64)
    symbols[128:] = 27
    for letter in range(26):
        symbols[[65 + letter, 97 + letter]] = letter + 1
    return symbols


_SYMBOLS = _byte_symbols()


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each letter follows each two letters, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LETTERS**3, np.int64)
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            for first, last in chunks(offsets):
                data = raw[offsets[first] : offsets[last]]
                s = np.pad(_SYMBOLS[data[data & 0xC0 != 0x80]], 2)  # one symbol for each character
                total += np.bincount((s[:-2] * _LETTERS + s[1:-1]) * _LETTERS + s[2:], minlength=_LETTERS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"trigram": seen, "n": total[seen]})

    rows = docs.select("text").mapInArrow(count, "trigram bigint, n bigint").groupBy("trigram").agg(F.sum("n").alias("n"))
    counts = np.zeros(_LETTERS**3)
    for trigram, n in rows.collect():  # at most _LETTERS ** 3 rows
        counts[trigram] = n
    return counts.reshape(_LETTERS, _LETTERS, _LETTERS)


@dataclass
class Restorer:
    """Reads disguised words under a character model."""

    logp: np.ndarray  # of a symbol after two others

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Restorer:
        """Trigram shares, smoothed by the shares without the first symbol."""
        pairs = counts.sum(0) + 0.1
        pairs /= pairs.sum(1, keepdims=True)
        return cls(np.log((counts + 5 * pairs[None]) / (counts.sum(2, keepdims=True) + 5)))

    def read(self, written: str) -> str:
        """The likeliest word behind ``written`` (lower case)."""
        beams: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for run in re.finditer(r"(.)\1*", written):
            c, n = run[1], len(run[0])
            if c.isalpha():
                options = [(c, 0.0 if n == 1 else -1.0)] + ([(c * 2, 0.0 if n == 2 else -1.0)] if n > 1 else [])
            elif c in LEET:
                options = [(x * k, -1.0 * k) for x in LEET[c] for k in ((1, 2) if n > 1 else (1,))]
            else:
                options = [("", 0.0)]
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, word) in beams.items():
                for letters, cost in options:
                    state, total = (a, b), score + cost
                    for x in letters:
                        s = _symbol(x)
                        total += self.logp[state[0], state[1], s]
                        state = state[1], s
                    if state not in after or after[state][0] < total:
                        after[state] = total, word + letters
            beams = after
        return max((score + self.logp[a, b, 0], word) for (a, b), (score, word) in beams.items())[1]

    def word(self, written: str) -> str:
        """A written word without signs at its edges; restored if it looks disguised."""
        bare = written.strip(_EDGE)
        # A single sign before a word may be its first letter, as in "!diot".
        before = written[: len(written) - len(written.lstrip(_EDGE))]
        if before[-1:] in LEET and before[-2:-1] != before[-1:] and len(bare) > 2:
            return self.read(before[-1] + bare)
        if _REPEATED.search(bare) or not bare.isalpha() and _LEET_WORD.fullmatch(bare):
            return self.read(bare)
        return bare

    def spaced(self, text: str) -> Iterator[str]:
        """Readings of single characters that stand in a row, as in "i d i o t"."""
        for m in _SPACED.finditer(text):
            yield self.read("".join(m[0].split()))


def forms(word: str) -> list[str]:
    """A word and its stems."""
    return [word, *(word[:k] + "*" for k in STEM_LENGTHS if k < len(word))]


def held_forms(counts: Counter[str], n_words: int) -> set[str]:
    """Of the forms of a text's words, those that it holds."""
    return {form for form, n in counts.items() if form[-1:] != "*" or n >= STEM_SHARE * n_words}


@dataclass
class ToxicityModel:
    """Words that tell toxic documents, each with the chance that it makes one."""

    restorer: Restorer
    words: dict[str, float]
    base: float  # the chance of a document without any of them
    _known: dict[str, tuple[str, ...] | None] = field(default_factory=dict)

    def found(self, text: str) -> set[str]:
        """Learned words and stems in the restored text."""
        text = text.lower()
        written = text.split()
        new = set(written).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known.clear()
            new = set(written)
        for w in new:
            self._known[w] = tuple(f for f in forms(self.restorer.word(w)) if f in self.words) or None
        hits = Counter(form for hit in map(self._known.__getitem__, written) if hit for form in hit)
        found = held_forms(hits, len(written))
        for run in self.restorer.spaced(text):
            found.update(w for w in self.words if len(w) > 2 and w in run)
        return found

    def chance(self, found: Iterable[str]) -> float:
        """That a document holding these words is toxic."""
        clean = 1 - self.base
        for word in found:
            clean *= 1 - self.words[word]
        return 1 - clean


def explaining_words(rows: list[tuple[str, int, list[int]]], n_toxic: int, n_clean: int) -> tuple[dict[str, float], float]:
    """Pick words one by one, always the one that explains most toxic documents
    not explained so far, less the clean ones that hold it.

    ``rows`` has each word's number of clean documents and its toxic documents.
    Returns the words' chances and that of documents without them.
    """
    toxic = {word: set(ids) for word, _, ids in rows}
    clean = {word: n for word, n, _ in rows}
    chance = {word: (len(ids) + 0.5) / (len(ids) + clean[word] + 1) for word, ids in toxic.items()}
    common = max(MIN_EXPLAINED + 1, COMMON_SHARE * n_toxic)
    picked = {w: chance[w] for w, ids in toxic.items() if len(ids) >= common and chance[w] >= COMMON_CHANCE}
    open_ = set().union(*toxic.values())
    least = max(MIN_EXPLAINED, MIN_SHARE * n_toxic)
    explained: set[int] = set()
    while toxic:
        gain = {w: len(ids & open_) - clean[w] for w, ids in toxic.items()}
        best = max(gain, key=lambda w: (gain[w], len(toxic[w]), w))
        if gain[best] < least:
            break
        picked[best] = chance[best]
        explained |= toxic[best]
        open_ -= toxic[best]
        toxic = {w: ids for w, ids in toxic.items() if w != best and len(ids & open_) >= least}
    return picked, min((n_toxic - len(explained) + 0.5) / (n_toxic + n_clean - len(explained) + 1), 0.49)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """A model from the texts of ``docs`` (characters) and ``labels.toxic`` of at
    most ``sample`` of them (words). Null labels are left out."""
    restorer = Restorer.from_counts(character_counts(docs))
    picked = (
        labels.filter("toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    sizes = dict(picked.groupBy("toxic").count().collect())
    shared = docs.sparkSession.sparkContext.broadcast(restorer)

    def read(texts: pa.Array) -> list[pa.Array]:
        made = []
        for text in texts.to_pylist():
            text = text.lower()
            counts: Counter[str] = Counter()
            written = text.split()
            for word, n in Counter(written).items():
                counts.update(dict.fromkeys(forms(shared.value.word(word)), n))
            made.append({*held_forms(counts, len(written)), *shared.value.spaced(text)} - {""})
        return [pa.array(map(list, made), pa.list_(pa.string()))]

    # ``sample`` bounds the broadcast ids and the rows that reach this process.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi")
    held = map_texts(texts, read, "words array<string>").join(F.broadcast(picked), "doc_id")
    rows = (
        held.select("doc_id", "toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.collect_list(F.when(F.col("toxic") != 0, F.col("doc_id"))).alias("ids"))
        .filter(F.size("ids") - F.col("clean") >= MIN_EXPLAINED)
        .collect()
    )
    toxic = sum(n for label, n in sizes.items() if label)
    return ToxicityModel(restorer, *explaining_words([tuple(r) for r in rows], toxic, sizes.get(0, 0)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the learned ``words`` found in every
    document. Null and empty texts get the base chance."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list[pa.Array]:
        found = [sorted(shared.value.found(text)) for text in texts.to_pylist()]
        return [pa.array(map(shared.value.chance, found), pa.float64()), pa.array(found, pa.list_(pa.string()))]

    return map_texts(docs, run, "score double, words array<string>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    found = score_toxicity(docs, fit_toxicity(docs.filter(~held_out(5, 0)), labels))
    return found.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "words"
    )
