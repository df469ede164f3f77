"""The printable characters that stand for bytes in byte-level vocabularies.

Bytes that print as Latin-1 characters stand for themselves; the others, in
order, take the characters from U+0100 on.
"""

_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER = [b for b in range(256) if b not in _PRINTABLE]

CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE} | {chr(0x100 + k): b for k, b in enumerate(_OTHER)}
_BYTE_TO_CHAR = {b: c for c, b in CHAR_TO_BYTE.items()}


def spelled(token: bytes | str) -> str:
    """A token, or the UTF-8 bytes of a text, in the byte alphabet."""
    raw = token.encode() if isinstance(token, str) else token
    return raw.decode("latin-1").translate(_BYTE_TO_CHAR)
