"""Token counts and ids against the libraries that the vocabulary files are for."""

import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from canvass.llm import byte_bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "word", "It's DON'T ''s  two  spaces\n\n x", "a" * 20_000, "<|endoftext|>a<|STARTOFTEXT|>", "ΑΣ İ é Å 漢字 😀",
    "tab\tnew\r\nline\x1c\x85　", "12345 3.14 --- !!!", "word",
]


def test_counts_equal_the_library(documents):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts.count_tokens(documents(list(enumerate(TEXTS))), path, limit=3).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].over_limit, found[i].n_bytes) == (n, n > 3, len((text or "").encode()))


def test_ids_equal_the_library_and_decode_to_the_text(documents):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_bpe.encode_and_decode(documents(list(enumerate(TEXTS))), path).collect()}
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded).decode() == (text or "")


def test_an_empty_table_has_no_rows(documents):
    docs = documents([])
    assert token_counts.count_tokens(docs, os.path.join(FOLDER, "word_bpe_49k.json")).isEmpty()
    assert byte_bpe.encode_and_decode(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).isEmpty()
