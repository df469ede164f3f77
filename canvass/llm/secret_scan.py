"""Secrets in texts, also where they are hidden under layers of encoding.

Every text is scanned as it stands. Then a worklist unwraps what it holds: URL
escapes, Unicode escapes, base64, UTF-16 and compressed data. Each layer found is
scanned and unwrapped in turn until nothing new appears. Secrets are plain ASCII,
so a decoded layer has one character for each byte and need not be text as a
whole. Findings in a layer are reported by the span of the original text they
come from.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from canvass.llm.tables import documents
from canvass.llm.texts import map_texts, rewrite_texts

#: In the order in which findings that start together are listed.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2})+")
_DIGITS = "[A-Za-z0-9+/_-]"
_BREAK = r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
#: Base64 with the lines that follow, parted by line breaks or by escapes for them. A
#: line that goes on with other words is not part of it.
_BASE64 = re.compile(rf"""{_DIGITS}{{16,}}+(?:{_BREAK}{_DIGITS}++(?![ \t]*+[^\s"'`=\\<,;)}}\]]))*+={{0,2}}""")
#: A first line that is shorter, as something else stands before it.
_SHORT_LINE = re.compile(rf"{_DIGITS}+{_BREAK}\Z")
_LINE = re.compile(rf"(?:\A|(?<=\n)|(?<=\\n))[ \t]*({_DIGITS}+)")

#: The shortest secret has so many characters, in UTF-16 with a zero byte between them.
_READABLE = re.compile(r"[\t-\r -~]{16}|(?:[\t-\r -~]\x00){15}[\t-\r -~]")
_WIDE = re.compile(r"(?:[\t-\r -~]\x00){15,}[\t-\r -~]")
_PACKED = re.compile(r"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")

#: What a compressed layer unpacks to is read in pieces of about so many bytes; the
#: document's ``n_oversized`` tells how many layers took more than one.
PIECE_BYTES = 64 << 20

#: Bytes at the end of a piece that the next one starts with, at least.
OVERLAP_BYTES = 64 << 10

#: Bytes that a base64 run, also a wrapped one, is made of.
_RUN_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=\\\r\n"

#: Compressed bytes unpacked at once. If the data is damaged, what came before stays.
STEP_BYTES = 1 << 10

SPAN = "struct<kind:string,start:int,end:int,depth:int>"


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind and span of every secret that shows in the text as it stands."""
    if "=" in text or ":" in text:
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 12:
                yield "assign", *m.span()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield "access", *m.span()
    for m in _HEX.finditer(text):
        yield "hex", *m.span()


def _nothing() -> Iterator[bytes]:
    return iter(())


class Stretches:
    """Where the characters of a decoded text come from. Characters that follow each
    other at equal steps share one entry, so a text with few escapes needs few."""

    def __init__(self) -> None:
        self.size = 0
        self._begins, self._sources, self._steps, self._widths = (array("q") for _ in range(4))

    def add(self, count: int, source: int, step: int = 1, width: int | None = None) -> None:
        """The next ``count`` characters come from ``source`` on, one at each step."""
        if count:
            new = self.size, source, step, step if width is None else width
            for column, value in zip((self._begins, self._sources, self._steps, self._widths), new):
                column.append(value)
            self.size += count

    def __call__(self, start: int, end: int) -> tuple[int, int]:
        first, last = (bisect_right(self._begins, place) - 1 for place in (start, min(end, self.size) - 1))
        begin = self._sources[first] + (start - self._begins[first]) * self._steps[first]
        before = (min(end, self.size) - 1 - self._begins[last]) * self._steps[last]
        return begin, self._sources[last] + before + self._widths[last]


@dataclass(frozen=True)
class Layer:
    """A text and, unless it is the original, ``source``, which tells for a span of it
    where that comes from. A span may end one place after the text; it then includes
    what belongs to no character, like padding.

    All of an unpacked layer comes from one span, ``whole``. Its text may be only a
    piece of it, with a number from 0; ``later`` reads what follows the piece."""

    text: str
    source: Callable[[int, int], tuple[int, int]] | None = None
    depth: int = 0
    whole: tuple[int, int] | None = None
    piece: int = 0
    later: Callable[[], Iterator[bytes]] = _nothing

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.whole is not None:
            return self.whole
        return (start, end) if self.source is None else self.source(start, end)

    def part(self, text: str, source: Callable[[int, int], tuple[int, int]]) -> Layer:
        """A layer below this one; ``source`` gives spans in this one."""
        if self.whole is not None:
            return Layer(text, depth=self.depth + 1, whole=self.whole)
        return Layer(text, lambda start, end: self.span(*source(start, end)), self.depth + 1)


def _url_characters(run: str) -> tuple[str, list[tuple[int, int]]]:
    """A character for each byte of an escaped run, and how many escapes of which
    length it holds, in order."""
    text = bytes.fromhex(run.replace("%", "")).decode("latin-1")
    return text, [(len(text), 3)]


def _unicode_characters(run: str) -> tuple[str, list[tuple[int, int]]]:
    escapes = re.findall(r"\\u\w{4}|\\U\w{8}|\\x\w{2}", run)
    text = "".join(chr(min(int(e[2:], 16), 0x10FFFF)) for e in escapes)
    return text, [(len(list(same)), length) for length, same in groupby(map(len, escapes))]


def _unescaped(layer: Layer, escapes: re.Pattern, characters) -> Iterator[Layer]:
    """The whole layer with its escapes decoded."""
    parts, source, done = [], Stretches(), 0
    for m in escapes.finditer(layer.text):
        text, lengths = characters(m[0])
        parts += layer.text[done : m.start()], text
        source.add(m.start() - done, done)
        at, done = m.start(), m.end()
        for count, length in lengths:
            source.add(count, at, length)
            at += count * length
    if parts:
        source.add(len(layer.text) - done, done)
        yield layer.part("".join([*parts, layer.text[done:]]), source)


def _narrowed(layer: Layer) -> Iterator[Layer]:
    """Stretches of UTF-16, of either byte order, without their zero bytes."""
    for m in _WIDE.finditer(layer.text):
        text, source = m[0][::2], Stretches()
        source.add(len(text), m.start(), 2, 1)
        yield layer.part(text, source)


def _from_base64(layer: Layer) -> Iterator[Layer]:
    """What is under each base64 run, if any of it is readable or compressed. Other
    characters may stand right before the run, so it is read from each of its first four."""
    for m in _BASE64.finditer(layer.text):
        short = _SHORT_LINE.search(layer.text, max(0, m.start() - 64), m.start())
        first, run_end = short.start() if short else m.start(), m.end()
        lines, places = [], Stretches()
        for line in _LINE.finditer(layer.text[first:run_end]):
            lines.append(line[1])
            places.add(len(line[1]), first + line.start(1))
        digits = "".join(lines).translate({45: 43, 95: 47})

        for skipped in range(4):
            own = digits[skipped:]
            own = own[: len(own) - (len(own) % 4 == 1)]
            text = binascii.a2b_base64(own + "=" * (-len(own) % 4)).decode("latin-1")

            def source(start: int, end: int, skipped=skipped, n=len(text), places=places, run=(first, run_end)) -> tuple[int, int]:
                begin, last = places(skipped + start * 4 // 3, skipped - (-min(end, n) * 4 // 3)) if start < n else run
                return begin, run[1] if end > n else last

            if _READABLE.search(text) or _PACKED.search(text):
                yield layer.part(text, source)


def unpacked(data: Iterable[bytes]) -> Iterator[bytes]:
    """What zlib, gzip, bzip2 or xz data unpacks to, as far as it is intact."""
    reader = None
    for block in data:
        for at in range(0, len(block), STEP_BYTES):
            step = block[at : at + STEP_BYTES]
            if reader is None:
                kinds = {b"B": bz2.BZ2Decompressor, b"\xfd": lzma.LZMADecompressor}
                reader = kinds.get(step[:1], lambda: zlib.decompressobj(wbits=47))()
            while True:
                try:
                    made = reader.decompress(step, OVERLAP_BYTES)
                except (zlib.error, OSError, lzma.LZMAError):
                    return
                if made:
                    yield made
                if reader.eof:
                    return
                step = getattr(reader, "unconsumed_tail", b"")
                if not step and len(made) < OVERLAP_BYTES:
                    break


def pieces(data: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    """``data`` in overlapping pieces, each with the place where it ends. A base64 run
    that reaches the end of a piece is whole in the next one, up to half a piece."""
    held, end, new = bytearray(), 0, False
    for block in data:
        held += block
        end += len(block)
        new = True
        if len(held) >= PIECE_BYTES:
            yield bytes(held), end
            half = held[-(PIECE_BYTES // 2) :]
            run = len(half) - len(half.rstrip(_RUN_BYTES))
            del held[: len(held) - max(run, min(OVERLAP_BYTES, len(half)))]
            new = False
    if new:
        yield bytes(held), end


def _after(data: Iterable[bytes], place: int) -> Iterator[bytes]:
    """``data`` from a place on."""
    for block in data:
        if place < len(block):
            yield block[max(place, 0) :]
        place -= len(block)


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """What compressed data anywhere in a decoded layer unpacks to, piece by piece."""
    for m in _PACKED.finditer(layer.text):

        def stored(start: int = m.start()) -> Iterator[bytes]:
            for at in range(start, len(layer.text), OVERLAP_BYTES):
                yield layer.text[at : at + OVERLAP_BYTES].encode("latin-1", "replace")
            yield from layer.later()

        whole = layer.span(m.start(), len(layer.text) + 1)
        for number, (data, end) in enumerate(pieces(unpacked(stored()))):

            def later(stored=stored, end=end) -> Iterator[bytes]:
                return _after(unpacked(stored()), end)

            yield Layer(data.decode("latin-1"), None, layer.depth + 1, whole, number, later)


def _below(layer: Layer) -> Iterator[Layer]:
    """The layers that a layer holds."""
    if "%" in layer.text:
        yield from _unescaped(layer, _URL, _url_characters)
    if "\\" in layer.text:
        yield from _unescaped(layer, _UNICODE, _unicode_characters)
    if "\0" in layer.text:
        yield from _narrowed(layer)
    yield from _from_base64(layer)
    if layer.depth:
        yield from _unpacked(layer)


def scan(text: str) -> tuple[list[tuple[str, int, int, int]], int]:
    """Kind, start, end and depth of every finding, by start and kind, and the
    number of layers read in several pieces. Depth 0 is the text itself; a span that
    several layers show is listed once, with the least depth. Positions are code points.
    """
    found: dict[tuple[str, int, int], int] = {}
    seen: dict[tuple, int] = {}
    oversized = 0
    work = [iter([Layer(text)])]  # one layer of each depth at a time, as they may be large
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = hash(layer.text), len(layer.text), layer.span(0, len(layer.text))
        if seen.get(key, layer.depth + 1) <= layer.depth:
            continue
        oversized += layer.piece == 1 and key not in seen
        seen[key] = layer.depth
        for kind, start, end in matches(layer.text):
            span = kind, *layer.span(start, end)
            found[span] = min(found.get(span, layer.depth), layer.depth)
        work.append(_below(layer))
    order = sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))
    return [(*f, found[f]) for f in order], oversized


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` (kind, start, end and depth of each finding) and
    ``n_oversized`` of every document; see ``scan``. Null counts as empty."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())])

    def run(texts: pa.Array) -> list[pa.Array]:
        results = [scan(text) for text in texts.to_pylist()]
        spans = [[dict(zip(("kind", "start", "end", "depth"), f)) for f in found] for found, _ in results]
        return [pa.array(spans, pa.list_(span)), pa.array([n for _, n in results], pa.int32())]

    return map_texts(docs, run, f"spans array<{SPAN}>, n_oversized int")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts by kind of what shows without decoding, the digest of those spans
    and the list of all spans."""
    shown = F.filter("spans", lambda s: s["depth"] == 0)
    kinds = F.transform(shown, lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    return found.select(
        "doc_id",
        *(n.cast("long").alias(f"n_{kind}") for kind, n in zip(KINDS, counts)),
        F.sha2(_listed(shown), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        "n_oversized",
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding's span of ``text`` replaced by ``mark`` and
    ``n_chars`` counted anew. No document goes; overlapping spans become one mark."""

    def clean(texts: pa.Array) -> pa.Array:
        made = []
        for text in texts.to_pylist():
            parts, done = [], 0
            for _, start, end, _ in scan(text)[0]:
                if start >= done:
                    parts += [text[done:start], mark]
                done = max(done, end)
            made.append("".join([*parts, text[done:]]))
        return pa.array(made, pa.string())

    return rewrite_texts(docs, clean)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all stored documents."""
    return secret_report(find_secrets(documents(spark, data_dir)))
