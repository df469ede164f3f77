"""Byte-level BPE encoding and decoding from a file of token ranks.

The ranks are written as a sentencepiece BPE model: every token becomes a piece
spelled in the byte alphabet and scored by its negative rank, with no text
normalisation, so that merging by best score is merging by lowest rank.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from canvass.llm.byte_alphabet import spelled
from canvass.llm.tables import documents, tokenizer_path
from canvass.llm.texts import map_texts

#: How the byte-level vocabularies cut texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct text pieces whose tokens a task remembers before it starts anew, and bytes
#: of text encoded at once.
REMEMBERED_PIECES, BATCH_BYTES = 200_000, 2 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Lines of a base64 token and its rank, the token's id."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised BPE model whose piece k + 1 is the k-th token by rank."""
    model = model_format.ModelProto()
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(ranks) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unknown>", score=0.0, type=model_format.ModelProto.SentencePiece.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda pair: pair[1]):
        model.pieces.add(piece=spelled(token), score=-float(rank))
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to token ids and decodes ids to the bytes they stand for.

    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], model: bytes | None = None):
        self._split = regex.compile(SPLIT_PATTERN)
        self._merger = SentencePieceProcessor(model_proto=model or sentencepiece_model(ranks))
        by_rank = sorted(ranks.items(), key=lambda pair: pair[1])
        self._ids = np.array([0, *(rank for _, rank in by_rank)], "<u4")
        self._bytes = {rank: token for token, rank in by_rank}
        # A piece that is itself a token is never merged from its bytes.
        self._tokens = {}
        for token, rank in by_rank:
            try:
                self._tokens[token.decode()] = np.array([rank], "<u4").tobytes()
            except UnicodeDecodeError:
                continue
        self._known = dict(self._tokens)

    def encode(self, text: str) -> bytes:
        pieces = self._split.findall(text)
        new = list(set(pieces).difference(self._known))
        if new:
            if len(self._known) + len(new) > REMEMBERED_PIECES:
                self._known = dict(self._tokens)
                new = list(set(pieces).difference(self._known))
            merged = self._merger.encode([spelled(p) for p in new], num_threads=1)
            self._known.update(zip(new, (self._ids[m].tobytes() for m in merged)))
        return b"".join(map(self._known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(ranks: tuple[tuple[bytes, int], ...], model: bytes) -> ByteBpe:
    return ByteBpe(dict(ranks), model)


def encode_and_decode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, the text's token ``ids`` (packed, see ``ByteBpe``) and what
    they decode to, ``decoded`` (UTF-8 bytes), for every document.

    Null and empty texts have no ids. Strings of special tokens are plain text.
    """
    ranks = read_ranks(ranks_file)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(ranks.items()), sentencepiece_model(ranks)))

    def run(texts: pa.Array) -> list[pa.Array]:
        codec = _codec(*shared.value)
        ids = [codec.encode(text) for text in texts.to_pylist()]
        return [pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())]

    return map_texts(docs, run, "ids binary, decoded binary", BATCH_BYTES)


def token_digests(encoded: DataFrame, *more: Column) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded bytes."""
    return encoded.select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens under the byte-level vocabulary."""
    ranks_file = tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return token_digests(encode_and_decode(documents(spark, data_dir), ranks_file))
