"""Licence notices in texts, by the Dice coefficient of word bigrams.

Texts and templates are compared as lower-case words without punctuation. A
passage matches a template if twice the bigrams they share is at least a given
part of all bigrams of both. That bounds the passage's length by the template's,
and only passages dense in template bigrams are compared at all.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from canvass.llm.license_templates import TEMPLATES
from canvass.llm.tables import documents
from canvass.llm.texts import map_texts
from canvass.llm.words import mix, words

#: Least Dice coefficient of a match.
MIN_DICE = 0.85


def bigrams(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])


class LicenseFinder:
    """Finds the passage most like each template."""

    def __init__(self, templates: list[tuple[str, str]], min_dice: float = MIN_DICE):
        self._min = min_dice
        self._templates = []
        for name, text in templates:
            found = next(iter(words(pa.array([text]), punctuation=False)))
            self._templates.append((name, Counter(bigrams(found.hash).tolist())))
        self._all = np.unique(np.array([b for _, t in self._templates for b in t], np.uint64))
        self._low = np.zeros(1 << 16, bool)
        self._low[self._all & np.uint64(0xFFFF)] = True
        # Every matching passage has a stretch as long as the shortest template
        # in which at least this many bigrams are a template's.
        self._stretch = min(t.total() for _, t in self._templates)
        self._dense = math.ceil(self._stretch * (min_dice / (2 - min_dice)) ** 2)

    def find(self, texts: pa.Array) -> list[list[dict]]:
        made: list[list[dict]] = [[] for _ in range(len(texts))]
        for part in words(texts, punctuation=False):
            if len(part.hash) < 2:
                continue
            grams = bigrams(part.hash)
            hit = self._low[grams & np.uint64(0xFFFF)] & (part.text[:-1] == part.text[1:])
            at = np.flatnonzero(hit)
            at = at[np.isin(grams[at], self._all)]
            if len(at) < self._dense:
                continue
            near = at[self._dense - 1 :] - at[: len(at) - self._dense + 1] < self._stretch
            near &= part.text[at[self._dense - 1 :]] == part.text[at[: len(at) - self._dense + 1]]
            for text in np.unique(part.text[at[: len(near)][near]]).tolist():
                own = at[part.text[at] == text]
                begin = int(np.searchsorted(part.text, text))
                made[part.first + text] = self._compare(own - begin, grams[own])
        return made

    def _compare(self, at: np.ndarray, grams: np.ndarray) -> list[dict]:
        """The best passage for each licence among the template bigrams' places. Of
        templates that claim the same words, the one counts that explains most of
        them: a part that two licences share does not decide between them."""
        best: list[tuple[int, dict]] = []
        places, grams = at.tolist(), grams.tolist()
        for name, template in self._templates:
            top = {"dice": 0.0}
            size = template.total()
            longest = size * (2 - self._min) / self._min
            own = [(p, g) for p, g in zip(places, grams) if g in template]
            least = math.ceil(size * self._min / (2 - self._min) - 1e-9)  # bigrams shared by any match
            for k, (start, _) in enumerate(own[: max(0, len(own) - least + 1)]):
                if own[k + least - 1][0] - start + 1 > longest:
                    continue
                left, shared = dict(template), 0
                for end, gram in own[k:]:
                    length = end - start + 1
                    if length > longest:
                        break
                    if left[gram]:
                        left[gram] -= 1
                        shared += 1
                    dice = 2 * shared / (size + length)
                    if dice >= self._min and dice > top["dice"]:
                        top = {"license": name, "dice": dice, "first_word": start, "n_words": length + 1}
                        explained = 3 * shared - size - length  # shared bigrams less those of one side only
            if top["dice"]:
                best.append((explained, top))
        kept: list[dict] = []
        for _, b in sorted(best, key=lambda b: (-b[0], -b[1]["dice"], b[1]["license"])):
            end = b["first_word"] + b["n_words"]
            if all(end <= k["first_word"] or b["first_word"] >= k["first_word"] + k["n_words"] for k in kept):
                kept.append(b)
        named = {b["license"]: b for b in sorted(kept, key=lambda b: (b["dice"], b["n_words"]))}
        return [named[name] for name in sorted(named)]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """``doc_id``, ``license``, ``dice``, ``first_word`` (from 0) and ``n_words`` of
    the passage most like a licence's templates, a row for each licence that a
    document names. Documents without one, and null texts, have no row."""
    finder = LicenseFinder(templates, min_dice)
    fields = pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
    found = map_texts(
        docs,
        lambda texts: [pa.array(finder.find(texts), pa.list_(fields))],
        "found array<struct<license:string,dice:double,first_word:bigint,n_words:bigint>>",
    )
    return found.select("doc_id", F.inline("found"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in all stored documents."""
    return find_licenses(documents(spark, data_dir))
