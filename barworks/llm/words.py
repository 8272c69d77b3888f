"""Words of ASCII letters, digits and any other characters outside ASCII, with A-Z in lower case."""

from __future__ import annotations

import pyarrow as pa

# What each byte of UTF-8 text becomes: a byte of a word in lower case, or a space between words.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def spaced(text: bytes | None) -> bytes:
    """The text with every other character turned into a space; a null text is empty."""
    return (text or b"").translate(_BYTES)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow column as UTF-8, without decoding them."""
    return column.cast(pa.binary()).to_pylist()
