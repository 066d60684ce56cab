"""Byte-level BPE encoding and decoding of text columns.

A text is split by a pattern and each piece is encoded on its own. A minimal perfect hash over the vocabulary
resolves pieces that are tokens themselves; any other piece is merged from its bytes, always the pair of the lowest
rank first (ties: the leftmost), with a heap over a linked list. Results of both tiers are remembered per worker.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How texts are split before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _hash_parts(key: bytes) -> tuple[int, int]:
    digest = hashlib.blake2b(key, digest_size=16).digest()
    return int.from_bytes(digest[:8], "little"), int.from_bytes(digest[8:], "little")


def _place(start: int, shift: int, slots: int) -> int:
    return (((start ^ (shift * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF) >> 24) % slots


class PerfectHash:
    """Minimal perfect hash of distinct keys: as many slots as keys, one key in each.

    Keys fall into small buckets. Each bucket stores the first displacement that sends all its keys to free slots;
    a bucket of one key, placed last, stores its slot itself as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.slots = len(keys)
        self.shifts = np.zeros(self.slots // 3 + 1, dtype=np.int64)
        buckets = defaultdict(list)
        for i, key in enumerate(keys):
            bucket, start = _hash_parts(key)
            buckets[bucket % len(self.shifts)].append((i, start))
        self.key_at = [-1] * self.slots
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                break
            shift = 0
            while True:
                places = {_place(start, shift, self.slots) for _, start in members}
                if len(places) == len(members) and all(self.key_at[p] < 0 for p in places):
                    break
                shift += 1
            self.shifts[bucket] = shift
            for i, start in members:
                self.key_at[_place(start, shift, self.slots)] = i
        free = (slot for slot, i in enumerate(self.key_at) if i < 0)
        for (bucket, members), slot in zip([b for b in buckets.items() if len(b[1]) == 1], list(free), strict=True):
            self.shifts[bucket] = -1 - slot
            self.key_at[slot] = members[0][0]

    def slot(self, key: bytes) -> int:
        """The key's slot; any slot for a key that was not among the given ones."""
        bucket, start = _hash_parts(key)
        shift = int(self.shifts[bucket % len(self.shifts)])
        return -1 - shift if shift < 0 else _place(start, shift, self.slots)


class BytePairCodec:
    """Encodes text to token ids and back by a table of byte sequences and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens = list(ranks)
        self.pattern = pattern
        self.index = PerfectHash(tokens)
        self.token_at = [tokens[i] for i in self.index.key_at]
        self.rank_at = [ranks[t] for t in self.token_at]
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        #: The id that two adjacent ids merge to.
        self.merged = {
            (ranks[t[:i]], ranks[t[i:]]): rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._reset()

    def _reset(self) -> None:
        codec = self

        class Pieces(dict):
            def __missing__(self, piece: str) -> bytes:
                self[piece] = packed = array("I", codec.encode_piece(piece.encode())).tobytes()
                return packed

        self.pieces = Pieces()
        self.find_pieces = regex.compile(self.pattern).findall

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("pieces", "find_pieces")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._reset()

    def encode_piece(self, piece: bytes) -> list[int]:
        slot = self.index.slot(piece)
        if self.token_at[slot] == piece:
            return [self.rank_at[slot]]
        return self.merge_bytes(piece)

    def merge_bytes(self, piece: bytes) -> list[int]:
        ids: list[int | None] = [self.byte_ids[b] for b in piece]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merged = self.merged
        heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (rank := merged.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j] = rank, None
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if (new := merged.get((rank, ids[k]))) is not None:
                    heapq.heappush(heap, (new, i, rank, ids[k]))
            if (h := before[i]) >= 0 and (new := merged.get((ids[h], rank))) is not None:
                heapq.heappush(heap, (new, h, ids[h], rank))
        return [x for x in ids if x is not None]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        return b"".join(map(self.pieces.__getitem__, self.find_pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_column(df: DataFrame, codec: BytePairCodec, text: str | Column) -> Column:
    """Binary column: the text's token ids as little-endian unsigned 32-bit integers. A null text counts as empty.

    The codec is sent to every executor once; its size is that of the vocabulary.
    """
    shared = df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_column(df: DataFrame, codec: BytePairCodec, ids: str | Column) -> Column:
    """Binary column: the bytes that packed token ids stand for. Null ids count as none; an unknown id is an error."""
    shared = df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(p.as_py() or b"") for p in packed], pa.binary())

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def round_trip_column(df: DataFrame, codec: BytePairCodec, text: str) -> Column:
    """Struct column of the text's packed token ids (``ids``) and the bytes that they decode to (``decoded``)."""
    shared = df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = [shared.value.encode(t.as_py() or "") for t in texts]
        decoded = [shared.value.decode(i) for i in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return both(F.col(text))
