"""Terms of a text, taken from its UTF-8 bytes, and bounded blocks of the items that texts are searched for.

Terms are runs of ASCII letters, ASCII digits if wanted, and all characters beyond ASCII, with only A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

#: Bytes of a text that are split at once, so that a very long text needs little memory.
PIECE_BYTES = 1 << 20
#: Bytes of item texts that are sent to every task at once. Items beyond it take another pass over the documents.
BLOCK_BYTES = 1 << 25


def _table(digits: bool) -> bytes:
    kept = bytes(range(97, 123)) + bytes(range(128, 256)) + (b"0123456789" if digits else b"")
    return bytes(b if b in kept else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


#: What each byte of a text becomes: a lower-cased letter, itself or a space.
LETTERS, LETTERS_AND_DIGITS = _table(False), _table(True)


def split_terms(text: bytes, table: bytes = LETTERS_AND_DIGITS) -> Iterator[list[bytes]]:
    """The text's terms in order, in lists of bounded size; a term longer than a piece stays whole."""
    text, start = text.translate(table), 0
    while start < len(text):
        end = len(text)
        if end - start > PIECE_BYTES:
            end = text.rfind(b" ", start, start + PIECE_BYTES) + 1 or text.find(b" ", start + PIECE_BYTES) + 1 or end
        yield text[start:end].split()
        start = end


def number_terms(text: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each of the text's terms; -1 for terms without one."""
    parts = [np.fromiter(map(numbers.get, terms, repeat(-1)), np.int32, len(terms)) for terms in split_terms(text)]
    return np.concatenate(parts) if parts else np.empty(0, np.int32)


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[Row]]:
    """The items' ``id`` (as text) and ``text`` (as bytes) in lists of about ``BLOCK_BYTES`` at most.

    All rows of one id are in the same list. Rows without an id or a text are left out.
    """
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text")).dropna()
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        yield rows.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
