"""Split texts into words quickly and with bounded memory.

Texts come as UTF-8 bytes.  A table maps every byte that ends a word to a space or
to ``BREAK``; bytes above 127 belong to longer characters and stay as they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa

BREAK = b"\xff"       # never found in UTF-8
SLICE = 1 << 22       # bytes of a text that are split at once
UPPER, LOWER = bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B))


def byte_table(spaces: bytes, breaks: bytes = b"") -> bytes:
    """Table that lower-cases A-Z and turns ``spaces`` and ``breaks`` into separators."""
    return bytes.maketrans(UPPER + spaces + breaks, LOWER + b" " * len(spaces) + BREAK * len(breaks))


WHITE_SPACE = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
NO_LETTERS = byte_table(bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
PIECES = byte_table(b"\x20\x09", b".,;:!?\x0a\x0b\x0c\x0d")


def word_slices(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """Words of a text, slice by slice; with a table of pieces, ``BREAK`` stands between them."""
    text = (text or b"").translate(table)
    pieces = BREAK[0] in table
    start = 0
    while start < len(text):
        end = text.find(BREAK if pieces else b" ", start + SLICE)
        end = len(text) if end < 0 else end
        part = text[start:end]
        # NUL and the like are no white space for split(), and tables leave no other white space than " ".
        yield (part.replace(BREAK, b" \xff ") if pieces else part).split()
        start = end


def numbered_words(batches: Iterator[pa.RecordBatch], words_at_once: int) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """The pieces of the texts in blocks of one ``lang``: the language, its words, and word numbers.

    Number ``i`` stands for word ``i - 1`` of the list; 0 stands before, between and after pieces.
    """
    blocks: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            if lang not in blocks:
                blocks[lang], sizes[lang] = (defaultdict(count(1).__next__, {BREAK: 0}), [np.zeros(1, np.int32)]), 0
            ids, parts = blocks[lang]
            for words in word_slices(text.as_py(), PIECES):
                parts.append(np.fromiter(map(ids.__getitem__, words), np.int32, len(words)))
                sizes[lang] += len(words)
            parts.append(np.zeros(1, np.int32))
            if sizes[lang] >= words_at_once:
                block = lang, list(ids)[1:], np.concatenate(parts)
                del blocks[lang], ids, parts      # a block's table is freed before the block is used
                yield block
    while blocks:
        lang, (ids, parts) = blocks.popitem()
        block = lang, list(ids)[1:], np.concatenate(parts)
        del ids, parts
        yield block
