"""Words of long texts as byte strings, a bounded number at a time."""

from __future__ import annotations

from collections.abc import Iterator

#: About this many bytes are split into words at once.
PIECE = 1 << 20
#: Space, and tab to carriage return, all turned into a space.
BLANKS = bytes.maketrans(bytes(range(9, 14)), b" " * 5)


def _term_table() -> bytes:
    """Digits, letters (A-Z in lower case) and bytes of longer characters stay; the rest becomes a space."""
    kept = bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
    return bytes(b if b in kept else 32 for b in range(256)).lower()


TERMS = _term_table()


def words(text: str, table: bytes = BLANKS) -> Iterator[list[bytes]]:
    """The words of a whole text in order, in lists; ``table`` maps each byte and turns those between words into spaces."""
    data, at = text.encode().translate(table), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end
