"""Token counts of whole texts under a BPE tokenizer file, without encoding every word.

Most words of a text are vocabulary entries. Which entries stay one token when
they stand alone is proved once, before any text is read; such words count as
one. Only the other words are merged by the tokenizer, once for each distinct
word as long as it is remembered.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from canvass.llm.byte_alphabet import CHAR_TO_BYTE, spelled
from canvass.llm.tables import documents, tokenizer_path
from canvass.llm.texts import map_texts

#: Distinct words whose counts a task remembers before it starts anew.
REMEMBERED_WORDS = 400_000

#: Texts of Latin letters and common punctuation alone, which Python and the
#: tokenizer bring to lower case and to composed characters alike.
_LATIN = re.compile(r"[\x00-\u024f\u2010-\u2027\u20ac]*")


def whole_words(tokenizer_json: str) -> list[str]:
    """Vocabulary strings that the tokenizer encodes as exactly one token when
    they stand alone as a word."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    suffix = model.get("end_of_word_suffix") or ""
    found: dict[str, int] = {}
    for piece, token in model["vocab"].items():
        if piece.endswith(suffix):
            raw = bytes(CHAR_TO_BYTE[c] for c in piece.removesuffix(suffix))
            try:
                found[raw.decode()] = token
            except UnicodeDecodeError:
                continue  # part of a character is never a word
    encoded = tokenizer.encode_batch_fast(list(found), add_special_tokens=False)
    return [word for (word, token), e in zip(found.items(), encoded) if e.ids == [token]]


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Takes tokenizers that cut texts into words by a ``Split`` pattern, such as
    those with word ends; others are refused.
    """

    def __init__(self, tokenizer_json: str, whole: list[str]):
        spec = json.loads(tokenizer_json)
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        if steps[0]["type"] != "Split" or not steps[0]["invert"] or steps[0]["behavior"] != "Removed":
            raise ValueError("the tokenizer must keep what a Split pattern matches")
        if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens must match exactly")
        self._words = regex.compile(steps[0]["pattern"]["Regex"])
        added = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self._added = regex.compile("|".join(added)) if added else None
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = tokenizer.model.tokenize
        self._normalizer = tokenizer.normalizer
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        self._lowers = [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        self._whole = dict.fromkeys(whole, 1)
        self._known = dict(self._whole)

    def count(self, text: str) -> int:
        """Tokens of one text; each added token's string in it counts as one."""
        parts = self._added.split(text) if self._added and "<" in text else [text]
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _normalized(self, text: str) -> str:
        if self._lowers and _LATIN.fullmatch(text):
            return unicodedata.normalize("NFC", text).lower()
        return self._normalizer.normalize_str(text) if self._normalizer else text

    def _count_plain(self, text: str) -> int:
        words = self._words.findall(self._normalized(text))
        new = list(set(words).difference(self._known))
        if new:
            if len(self._known) + len(new) > REMEMBERED_WORDS:
                self._known = dict(self._whole)
                new = list(set(words).difference(self._known))
            self._known.update((w, len(self._merge(spelled(w)))) for w in new)
        return sum(map(self._known.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(tokenizer_json, list(whole))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens) of every document. Null and empty texts have none."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, tuple(whole_words(tokenizer_json))))

    def count(texts: pa.Array) -> list[pa.Array]:
        counter = _counter(*shared.value)
        return [
            pc.binary_length(texts).cast(pa.int64()),
            pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64()),
        ]

    return map_texts(docs, count, "n_bytes bigint, n_tokens bigint").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the lower-case word tokenizer."""
    return count_tokens(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
