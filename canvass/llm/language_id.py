"""Language of texts by error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
character trigrams tells the languages with a one there from those with a zero.
A text goes to the language whose codeword costs the least, where every bit
weighs by how well its classifier separates, and is flagged as ambiguous when
another codeword costs nearly as little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from canvass.llm.tables import documents
from canvass.llm.texts import map_rows, map_texts
from canvass.llm.words import chunks, text_bytes

#: The model is fitted on at most so many labelled documents of each language,
#: those with the smallest hash of their id, each with its whole text.
LABELLED_PER_LANGUAGE = 1000

#: Trigrams are hashed to so many features.
FEATURES = 1 << 16

#: Below this lead of the best language's probability over the next one's, a
#: prediction counts as ambiguous.
CLEAR_LEAD = 0.2

#: Trigrams beyond this number add no more certainty: those of one text repeat.
EVIDENCE = 200

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def _letter_codes() -> np.ndarray:
    """ASCII letters and bytes of other characters stand for themselves, all else for 0."""
    codes = np.arange(256, dtype=np.uint32)
    codes[:128][~np.array([chr(b).isalpha() for b in range(128)])] = 0
    return codes


_CODES = _letter_codes()


def trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, features and where each text's features begin (n + 1 places),
    a bounded number of bytes at a time. A trigram is centred on a letter."""
    raw, offsets = text_bytes(pc.utf8_lower(texts))
    for first, last in chunks(offsets):
        data = _CODES[raw[offsets[first] : offsets[last]]]
        at = offsets[first : last + 1] - offsets[first]
        before, after = np.zeros_like(data), np.zeros_like(data)
        before[1:], after[:-1] = data[:-1], data[1:]
        inner = at[(at > 0) & (at < len(data))]
        before[inner], after[inner - 1] = 0, 0
        centred = np.flatnonzero(data)
        grams = (before[centred] << 16) | (data[centred] << 8) | after[centred]
        features = (grams * np.uint32(2654435761)) >> np.uint32(16)
        yield first, features, np.searchsorted(centred, at)


def codewords(n: int) -> np.ndarray:
    """A codeword of -1 and 1 for each of n classes: every way to split up to six
    classes in two, random splits beyond, at least one between any two classes."""
    if n <= 6:
        bits = [[1 if k >> c & 1 else -1 for c in range(n)] for k in range(1, 2**n // 2)]
        return np.array(bits, float).reshape(len(bits), n).T
    random = np.random.default_rng(n)
    width = 10 * int(np.ceil(np.log2(n)))
    while True:
        code = random.choice([-1.0, 1.0], (n, width))
        apart = (width - code @ code.T) / 2 + width * np.eye(n)
        if apart.min() >= width / 5 and (np.abs(code.sum(0)) < n).all():
            return code


@dataclass
class LanguageModel:
    """Weights of every bit's classifier and the languages' codewords."""

    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x features
    trust: np.ndarray  # of each bit, 1 on average
    surprise: np.ndarray  # languages x features, minus the logarithm of each one's share

    @classmethod
    def fit(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """From each language's feature counts (languages x features)."""
        code = codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)  # a language weighs 1
        ones, zeros = (code > 0).astype(float).T, (code < 0).astype(float).T
        one = ones @ shares / np.maximum(ones.sum(1, keepdims=True), 1)
        zero = zeros @ shares / np.maximum(zeros.sum(1, keepdims=True), 1)
        weights = np.log(one) - np.log(zero)
        apart = ((one - zero) * weights).sum(1)  # mean evidence that a trigram gives
        trust = apart / apart.mean() if len(apart) and apart.mean() > 0 else np.ones(len(apart))
        return cls(languages, code, weights.astype(np.float32), trust, -np.log(shares).astype(np.float32))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its probability and whether it is ambiguous, for each text."""
        best, score = np.zeros(len(texts), int), np.zeros(len(texts))
        ambiguous = np.ones(len(texts), bool)
        for first, features, at in trigrams(texts) if self.languages else ():
            n = np.diff(at)
            sums = np.zeros((len(n), len(self.weights)))
            for bit, weights in enumerate(self.weights):
                total = np.zeros(len(features) + 1)
                np.cumsum(weights[features], out=total[1:])
                sums[:, bit] = total[at[1:]] - total[at[:-1]]
            margins = sums * (np.minimum(n, EVIDENCE) / np.maximum(n, 1))[:, None]
            # Logistic loss of every bit against every codeword.
            loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
            chance = np.exp(loss.min(1, keepdims=True) - loss)
            chance /= chance.sum(1, keepdims=True)
            part = slice(first, first + len(n))
            best[part], score[part] = chance.argmax(1), chance.max(1)
            second = np.sort(chance, 1)[:, -2] if len(self.languages) > 1 else 0
            ambiguous[part] = score[part] - second < CLEAR_LEAD
        known = [bool(self.languages and _LETTER.search(t)) for t in texts.to_pylist()]
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, np.where(known, score, 0.0), ambiguous | ~np.array(known, bool)

    def foreign(self, texts: pa.Array, names: list[str]) -> np.ndarray:
        """Whether each text is in none of the languages: it has EVIDENCE trigrams, and
        in the predicted language they are rarer than if all trigrams were equally
        frequent. The codewords cannot tell, as chance finds bring any long text near
        one of them. Shorter texts are never foreign."""
        made = np.zeros(len(texts), bool)
        number = {name: k for k, name in enumerate(self.languages)}
        language = np.array([number.get(name, 0) for name in names], int)
        for first, features, at in trigrams(texts) if self.languages else ():
            n = np.diff(at)
            total = np.zeros(len(features) + 1)
            np.cumsum(self.surprise[np.repeat(language[first : first + len(n)], n), features], out=total[1:])
            made[first : first + len(n)] = (n >= EVIDENCE) & (total[at[1:]] - total[at[:-1]] > n * np.log(FEATURES))
        return made


def pick_labelled(labelled: DataFrame, per_language: int) -> DataFrame:
    """``lang`` and ``doc_id`` of the ``per_language`` rows of each language whose ids
    have the smallest hashes. Rows are ranked only below a hash that somewhat more
    than these reach, so a frequent language does not meet in one task."""
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5  # from 0 to 1
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    wanted, by_hash = 1.25 * per_language, Window.partitionBy("lang").orderBy("place", "doc_id")
    while True:
        picked = (
            labelled.select("doc_id", "lang", place.alias("place"))
            .join(F.broadcast(sizes), "lang")
            .filter(F.col("place") * F.col("n") <= wanted)
            .withColumn("rank", F.row_number().over(by_hash))
            .filter(F.col("rank") <= per_language)
            .select("lang", "doc_id")
        )
        found = picked.groupBy("lang").agg(F.count("*").alias("found"))
        if sizes.join(found, "lang", "left").filter(F.coalesce("found", F.lit(0)) < F.least("n", F.lit(per_language))).isEmpty():
            return picked
        wanted *= 4


def fit_languages(labelled: DataFrame, per_language: int = LABELLED_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages in ``lang``, from ``text`` and ``lang`` alone.
    Rows without a language are left out; ``doc_id`` only picks the sample."""
    labelled = labelled.filter("lang is not null")
    picked = pick_labelled(labelled, per_language).select("doc_id").distinct()
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(picked), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                total = np.zeros(FEATURES, np.int64)
                for _, features, _ in trigrams(batch.filter(pc.equal(batch["lang"], lang))["text"]):
                    total += np.bincount(features, minlength=FEATURES)
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "feature": seen, "n": total[seen]})

    counts = (
        sample.select("lang", "text")
        .mapInArrow(count, "lang string, feature bigint, n bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), FEATURES))
    table[np.searchsorted(languages, counts["lang"]), counts["feature"]] = counts["n"]
    return LanguageModel.fit(languages, table)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of every
    document. A text that is null or has no letter gets ``und`` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list[pa.Array]:
        names, score, ambiguous = shared.value.predict(texts)
        return [pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous)]

    return map_texts(docs, run, "lang_pred string, score double, ambiguous boolean")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts that are in no learned language: null, without a
    letter or foreign (see ``LanguageModel.foreign``). Short ambiguous texts stay.
    ``lang`` becomes the predicted language where it was null."""
    text, lang = docs.columns.index("text"), docs.columns.index("lang")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = rows.column(text).fill_null("")
        predicted = shared.value.predict(texts)[0]
        names = pa.array(predicted, pa.string())
        known = pc.and_(pc.not_equal(names, UNKNOWN), pa.array(~shared.value.foreign(texts, predicted)))
        filled = pc.coalesce(rows.column(lang), names.cast(rows.schema.field(lang).type))
        return rows.set_column(lang, rows.schema.field(lang), filled).filter(known)

    return map_rows(docs, keep)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept out of learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them."""
    docs = documents(spark, data_dir)
    found = identify_languages(docs, fit_languages(docs.filter(~held_out(3, 1))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "ambiguous")
