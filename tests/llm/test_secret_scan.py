"""All credentials here are made up for the tests."""

import base64
import gzip
import io
import random
import string
import tarfile
import tracemalloc
from urllib.parse import quote

import pytest

from canvass.llm import secret_scan
from canvass.llm.secret_scan import find_secrets, redact_secrets, scan, secret_report

SECRET = "password = abcdefghijklmn"
CODED = base64.b64encode(SECRET.encode()).decode()


@pytest.mark.parametrize("hidden", [
    CODED,
    quote(quote(SECRET)),
    "".join(f"\\u{ord(c):04x}" for c in SECRET),
    base64.b64encode(gzip.compress(f"see {CODED}".encode())).decode(),
    base64.b64encode(quote(CODED + "=").encode()).decode(),
])
def test_secrets_under_layers_are_found_where_they_hide(hidden):
    found, _ = scan(f"é {hidden} end")
    kind, start, end, depth = found[-1]
    assert kind == "assign" and depth > 0
    assert 2 <= start < end <= 2 + len(hidden)


def _archive(data: bytes) -> bytes:
    made = io.BytesIO()
    with tarfile.open(fileobj=made, mode="w:gz") as archive:
        entry = tarfile.TarInfo("settings")
        entry.size = len(data)
        archive.addfile(entry, io.BytesIO(data))
    return made.getvalue()


@pytest.mark.parametrize("data", [
    _archive(SECRET.encode()),
    SECRET.encode("utf-16"),
    SECRET.encode("utf-16-be"),
    b"\xff\x00" + SECRET.encode() + b"\x07",
    gzip.compress(b"\x00" + gzip.compress(SECRET.encode())),
])
def test_secrets_in_layers_that_are_not_plain_text(data):
    hidden = base64.b64encode(data).decode()
    (kind, start, end, depth), *_ = scan(f"see {hidden} end")[0]
    assert kind == "assign" and depth > 0 and 4 <= start < end <= 4 + len(hidden)
    assert scan("".join(f"%{b:02x}" for b in data))[0]


@pytest.mark.parametrize("around", ["{}", "key:\n  {}", "/var/data/{}", "a/{}", "ab/{}", "\\n{}", "Hello\n{}\nand more words"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_wrapped_base64_and_what_stands_before_it(around, pack):
    wrapped = base64.encodebytes(pack(b"some words before it, " * 2 + SECRET.encode() + b" and after")).decode().strip()
    for coded in (wrapped, wrapped.replace("\n", "\r\n"), wrapped.replace("\n", "\\n"), wrapped.replace("\n", "")):
        text = around.format(coded)
        found = scan(text)[0]
        assert [f[0] for f in found] == ["assign"]
        (_, start, end, _), at = found[0], text.index(coded)
        assert at - 3 <= start < end <= at + len(coded)
        if pack is bytes:
            digits = text[start:end].replace("\r", "").replace("\\n", "").replace("\n", "")
            assert len(SECRET) * 4 / 3 <= len(digits) <= len(SECRET) * 4 / 3 + 2


def test_large_layers_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", 200_000)
    noise = random.Random(1).randbytes(300_000)
    for inner in (SECRET.encode(), gzip.compress(noise + SECRET.encode())):
        hidden = base64.b64encode(gzip.compress(b"-" * 190_000 + inner + b"-" * 500_000)).decode()
        found, oversized = scan(hidden)
        assert [f[:3] for f in found] == [("assign", 0, len(hidden))] and oversized >= 1


def test_what_shows_follows_the_patterns():
    text = 'Token:"0123456789abcdef" AKIA' + "A" * 14 + " AKIASHORT secret=short api_key = abcdefghijkl"
    assert scan(text)[0] == [("assign", 0, 23, 0), ("hex", 7, 23, 0), ("access", 25, 43, 0), ("assign", 67, 89, 0)]


def test_report_and_redaction(documents):
    docs = documents([(1, None), (2, ""), (3, f"x {SECRET} y"), (4, "plain " * 9999), (4, "plain")])
    report = {r.doc_id: r for r in secret_report(find_secrets(docs)).collect()}
    assert (report[3].n_assign, report[3].n_hex, report[3].spans) == (1, 0, "assign:2:27")
    assert report[1].spans == report[2].spans == "" and report[1].base_sha256 == report[2].base_sha256
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == 5
    assert [r.text for r in clean.filter("doc_id in (1, 3)").orderBy("doc_id").collect()] == [None, "x [secret] y"]
    assert find_secrets(documents([])).isEmpty()


def _plain(text):
    """The findings that show without decoding, by trying every place of the text."""
    found = []
    names = ("password", "passwd", "secret", "token", "apikey", "api_key")
    value = set(string.ascii_letters + string.digits + "+/_.=-")
    for kind in secret_scan.KINDS:
        at = 0
        while at < len(text):
            end = at
            if kind == "hex":
                while end < len(text) and text[end] in "0123456789abcdef":
                    end += 1
                good = end - at >= 16
            elif kind == "access":
                end = at + 4 if text.startswith("AKIA", at) else at
                while end > at and end < len(text) and text[end] in string.ascii_uppercase + string.digits:
                    end += 1
                good = end - at >= 18
            else:
                rest = [n for n in names if text[at : at + len(n)].lower() == n]
                begin = at + len(rest[0]) if rest else at
                for signs in ("\"'", " ", ":=", " ", "\"'") if rest else ():
                    before = begin
                    while begin < len(text) and text[begin] in signs and (signs == " " or begin == before):
                        begin += 1
                    if signs == ":=" and begin == before:
                        rest = []
                        break
                end = begin if rest else at
                while rest and end < len(text) and text[end] in value:
                    end += 1
                good = bool(rest) and end - begin >= 12
                if rest and end == begin:
                    end = at
            if good:
                found.append((kind, at, end))
            at = max(end, at + 1)
    return sorted(found, key=lambda f: (f[1], secret_scan.KINDS.index(f[0])))


def test_findings_of_plain_texts_equal_a_scan_of_every_place():
    """The texts are made up of parts of secrets."""
    random.seed(2)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", "'", '"', " ", " ", "AKIA", "ABCDEFGH1234", "Zz.", "0a1b2c3d", "é", "\n"]
    shown = 0
    for _ in range(6000):
        text = "".join(random.choices(parts, k=random.randrange(4, 24)))
        found = [f[:3] for f in secret_scan.scan(text)[0] if f[3] == 0]
        assert found == _plain(text), text
        shown += len(found)
    assert shown > 1000


def test_memory_for_a_long_text_with_one_escape():
    text = "some plain words here. " * 90_000 + "%20"
    tracemalloc.start()
    secret_scan.scan(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * len(text)
