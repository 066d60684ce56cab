"""Near duplicates by Jaccard similarity of word shingles, joined on parity sketches.

A text's set of shingle hashes is dealt to pieces, and the hashes in each piece are XORed. One shingle more or less
changes one piece, so the number of pieces that differ is a lower bound of the sets' difference. Two similar sets differ
in fewer shingles than there are pieces, so by the pigeonhole principle they agree in some; joining on pieces finds
every similar pair. Pairs are then verified on the sets themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.components import connected_components
from taxilens.llm.storage import cut_lineage, join_totals, stored
from taxilens.llm.words import hash_words, mix, shingle_set

#: 64-bit words of the bit sketch that filters candidate pairs.
BIT_WORDS = 8


def text_set(text: str | None, shingle: int) -> np.ndarray:
    return shingle_set(hash_words(np.frombuffer((text or "").encode(), dtype=np.uint8)), shingle)


def most_different(size: int, percent: int) -> int:
    """Largest symmetric difference of a set of this size to any set at least ``percent`` % similar."""
    return size * (100 - percent) // percent


def join_keys(items: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sorted sets have one in common if they are at least ``percent`` % similar.

    Sets are compared in size bands, each up to twice its smallest size; a set near its band's end also counts in the
    next one. In a band all sets are dealt to as many pieces. A set that can differ in d pieces from a similar one keeps
    its d + 1 pieces that come first in an order which depends on the pieces alone: the fullest ones first.
    """
    size = len(items)
    if not size:
        return np.empty(0, dtype=np.uint64)
    band = size.bit_length() - 1
    keys = []
    for b in (band, band + 1):
        if b > band and size * 100 < (1 << b) * percent:
            continue
        most = most_different(2 << b, percent)
        pieces = most + most // 10 + 3
        # Hashes are sorted, so those of a piece are neighbours.
        piece = ((items >> np.uint64(32)) * np.uint64(pieces)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
        filled = np.diff(np.append(starts, size))
        names = piece[starts] | np.uint64(b << 40)
        parity = np.bitwise_xor.reduceat(items, starts)
        needed = most_different(size, percent) + 1
        if needed > len(starts):
            empty = np.setdiff1d(np.arange(pieces, dtype=np.uint64), piece[starts]) | np.uint64(b << 40)
            names, parity = np.append(names, empty), np.append(parity, np.zeros(len(empty), dtype=np.uint64))
            filled = np.append(filled, np.zeros(len(empty), dtype=np.int64))
        codes = mix(parity ^ mix(names * np.uint64(0x9E3779B97F4A7C15) + filled.astype(np.uint64)))
        keys.append(codes[np.lexsort((codes, -filled))[:needed]])
    return np.concatenate(keys)


def bit_sketch(items: np.ndarray) -> np.ndarray:
    """Parities of the items' bits: two sets' sketches differ in at most as many bits as the sets in items."""
    bits = np.bincount((mix(items) >> np.uint64(40)).astype(np.int64) % (64 * BIT_WORDS), minlength=64 * BIT_WORDS) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.empty(0, np.int64)]).view(np.int64)))


def _sketched(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    @F.arrow_udf("struct<n:bigint,same:bigint,keys:array<bigint>,bits:array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sets = [text_set(t.as_py(), shingle) for t in texts]
        weights = np.uint64(0x9E3779B97F4A7C15)
        same = np.array([mix(np.cumsum(s ^ weights) * weights).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()), pa.array(same), _lists([join_keys(s, percent).view(np.int64) for s in sets]), _lists([bit_sketch(s) for s in sets])],
            ["n", "same", "keys", "bits"],
        )

    return docs.select("id", sketch("text").alias("s")).select("id", "s.*")


def _verified(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are at least ``percent`` % similar; only these texts' sets are built."""

    @F.arrow_udf("array<bigint>")
    def items(texts: pa.Array) -> pa.Array:
        return _lists([text_set(t.as_py(), shingle).view(np.int64) for t in texts])

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    pairs = cut_lineage(pairs)
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates")
    sets = cut_lineage(docs.join(ids, "id", "left_semi").select("id", items("text").alias("items")))
    left, right = (sets.select(F.col("id").alias(c), F.col("items").alias(f"set_{c}")) for c in "ab")
    return cut_lineage(pairs.join(left, "a").join(right, "b").filter(similar("set_a", "set_b")).select("a", "b"))


def _bits_apart(a: str, b: str) -> Column:
    apart = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(BIT_WORDS)]
    return sum(apart[1:], apart[0])


def _may_be_similar(percent: int) -> Column:
    """False if the sizes or bit sketches of the sets ``_a`` and ``_b`` rule out that they are similar enough."""
    most = (F.col("n_a") + F.col("n_b")) * (100 - percent)
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return sizes & (_bits_apart("bits_a", "bits_b") * (100 + percent) <= most)


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents connected by links between texts at least ``percent`` % similar.

    Returns one row per document: the id, ``n_shingles`` (distinct runs of ``shingle`` words; a shorter text is one
    run) and ``component_id``, the smallest id reachable by links. Null texts and texts without words have no shingles
    and link with nothing. Ids must be unique longs; other columns are ignored.

    Documents of equal sets are represented by one. Large groups aren't compared all with all: first every text that
    shares a piece is compared with the piece's most typical text. Then only texts that are still apart are compared
    with each other, and only if their bit sketches allow them to be similar.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = cut_lineage(_sketched(docs, shingle, percent))
    filled = marked.filter("n > 0")
    nodes = filled.groupBy("n", "same").agg(F.min_by("keys", "id").alias("keys"), F.min("id").alias("id"))

    rows = nodes.select("id", F.explode("keys").alias("key")).repartition("key")
    common = rows.groupBy("key").count().filter("count > 1")
    shared = cut_lineage(rows.join(common, "key"))
    typical = shared.groupBy("id").agg(F.sum("count").alias("weight"))
    hubs = shared.join(typical, "id").groupBy("key").agg(F.max(F.struct("weight", "id")).alias("hub")).select("key", "hub.id")
    sketches = filled.select("id", "n", "bits").join(typical.select("id"), "id", "left_semi")
    of = {c: sketches.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab"}
    first = shared.select("key", F.col("id").alias("a")).join(hubs.withColumnRenamed("id", "b"), "key")
    first = first.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    first = first.join(of["a"], "a").join(of["b"], "b").filter(_may_be_similar(percent)).select("a", "b")
    links = _verified(first, docs, shingle, percent)

    groups = connected_components(links)
    apart = shared.select("key", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    members = apart.groupBy("key", "component").count()
    largest = members.groupBy("key").agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("groups"))
    largest = largest.filter("groups > 1").select("key", F.col("most.component").alias("largest"))
    apart = cut_lineage(apart.join(largest, "key").join(sketches, "id"))
    # One text of a pair is always outside the piece's largest group, so that group never meets itself.
    left, right = (apart.select("key", "largest", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "component", "n", "bits")]) for s in "ab")
    second = left.filter("component_a != largest").drop("largest").join(right, "key").filter(
        (F.col("component_a") != F.col("component_b"))
        & ((F.col("id_a") < F.col("id_b")) | (F.col("component_b") == F.col("largest")))
        & _may_be_similar(percent)
    )
    second = second.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
    more = _verified(second, docs, shingle, percent)

    equal = filled.groupBy("n", "same").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    found = connected_components(links.union(more)).select(F.col("id").alias("node"), "component")
    # Groups are found per distinct set, and sets with many copies are sent to these.
    equal = cut_lineage(equal.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    of = join_totals(filled.select("id", "n", "same"), equal, ["n", "same"], "copies").select(F.col("id").alias("_id"), "component")
    return marked.select("id", "n").join(of, F.col("id") == F.col("_id"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id."""
    groups = near_duplicates(docs, shingle, percent, id_col, text_col)
    dropped = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
