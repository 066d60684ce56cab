"""Remove runs of lines that already stand in an earlier document or earlier in the same one.

Of every few neighbouring pairs of lines the one of least hash is a fingerprint, so two texts that share a run as long as
a window choose the same one in it. Each fingerprint is compared with its first place, and the match is extended both ways.
Runs too short for a sure fingerprint, and ends that stand elsewhere, are found among the pairs that no match covers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.decontamination import winnow
from taxilens.llm.storage import cut_lineage, free_names, join_totals
from taxilens.llm.words import mix

#: Words from which a single line counts as a passage of its own.
LONG_LINE = 50
#: Neighbouring pairs of lines of which one is a fingerprint. A match is extended by as many lines each way: where the run
#: goes on, the next fingerprint is no further away.
WINDOW = 4


def line_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the number of words for each line that has any; white space and the case of A-Z don't count."""
    lines = [words for line in text.encode().lower().split(b"\n") if (words := line.split())]
    hashes = b"".join(hashlib.blake2b(b" ".join(words), digest_size=8).digest() for words in lines)
    return np.frombuffer(hashes, dtype=np.uint64), np.array([len(words) for words in lines], dtype=np.int64)


def fingerprints(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the pairs of lines that are the least of some window."""
    pairs = mix(lines[:-1] * np.uint64(0x9E3779B97F4A7C15) + lines[1:])
    at = winnow(pairs, WINDOW)
    return at, pairs[at]


def extend_matches(lines: np.ndarray, at: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line (exclusive) of the runs that ``lines`` share with other places.

    ``around`` has a row for each match: the lines at the other place, from ``WINDOW`` before the pair to ``WINDOW``
    after it, 0 where there is none.
    """
    edge = np.zeros(WINDOW, dtype=lines.dtype)
    own = np.concatenate((edge, lines, edge))[at[:, None] + np.arange(2 * WINDOW + 2)]
    same = (own == around) & (own != 0)
    ends = at + np.logical_and.accumulate(same[:, WINDOW:], axis=1).sum(axis=1)
    starts = at - np.logical_and.accumulate(same[:, :WINDOW][:, ::-1], axis=1).sum(axis=1)
    run = ends >= at + 2  # equal hashes of different pairs are no match
    return starts[run], ends[run]


def _inside(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places whether it lies in one of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def passages(lines: np.ndarray, long: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Pairs of neighbouring lines, and long lines, that no range covers: position, number of lines, and their hashes."""
    long = long[~_inside(starts, ends, len(lines))[long]]
    twos = np.flatnonzero(~_inside(starts, ends - 1, max(0, len(lines) - 1)))
    return {
        "at": np.concatenate((twos, long)).astype(np.int32),
        "n": np.repeat(np.array([2, 1], dtype=np.int32), (len(twos), len(long))),
        "line": np.concatenate((lines[twos], lines[long])),
        "next": np.concatenate((lines[twos + 1], np.zeros(len(long), dtype=np.int64))),
    }


def _lists(arrays: list[np.ndarray], values: pa.Array) -> pa.Array:
    """The ``values`` of all ``arrays`` one after the other as a list for each."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(a) for a in arrays]), pa.int32()), values)


def _numbers(arrays: list[np.ndarray], dtype: type) -> pa.Array:
    return _lists(arrays, pa.array(np.concatenate([np.empty(0, dtype), *[a.astype(dtype) for a in arrays]])))


def _read(texts: pa.Array) -> pa.Array:
    read = [line_hashes(t.as_py() or "") for t in texts]
    marks = [fingerprints(lines) for lines, _ in read]
    return pa.StructArray.from_arrays(
        [
            _numbers([lines.view(np.int64) for lines, _ in read], np.int64),
            _numbers([np.flatnonzero(words >= LONG_LINE) for _, words in read], np.int32),
            _numbers([at for at, _ in marks], np.int32),
            _numbers([mark.view(np.int64) for _, mark in marks], np.int64),
        ],
        ["lines", "long", "at", "mark"],
    )


def _compare(lines: pa.Array, long: pa.Array, matches: pa.Array) -> pa.Array:
    gone, left = [], [passages(*[np.empty(0, np.int64)] * 4)]
    for own, far, found in zip(lines, long, matches):
        own, starts, ends = own.values.to_numpy(), np.empty(0, np.int64), np.empty(0, np.int64)
        if found.is_valid:
            around = found.values.field("around").flatten().to_numpy().reshape(-1, 2 * WINDOW + 2)
            starts, ends = extend_matches(own, found.values.field("at").to_numpy(), around)
        gone.append(np.flatnonzero(_inside(starts, ends, len(own))))
        left.append(passages(own, far.values.to_numpy(), starts, ends))
    values = pa.StructArray.from_arrays([pa.array(np.concatenate([f[name] for f in left])) for name in left[0]], list(left[0]))
    return pa.StructArray.from_arrays([_numbers(gone, np.int32), _lists([f["at"] for f in left[1:]], values)], ["gone", "left"])


def _later_places(rows: DataFrame, key: list[str]) -> DataFrame:
    """The ``rows`` (``id``, ``at`` and the ``key``) whose key stands in an earlier place too, with the ``first`` one."""
    firsts = rows.groupBy(key).agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("places")).filter("places > 1")
    return join_totals(rows, cut_lineage(firsts), key, "places").filter(F.struct("id", "at") != F.col("first"))


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated runs of lines cut out of the text, and ``n_lines``, ``n_removed``.

    Every run of two lines or more that stands in an earlier place (by id, then position) goes, and every such line of
    ``LONG_LINE`` words or more; a shorter line on its own stays. Blank lines never count and stay. Null texts stay null.
    Fingerprints and the pairs left over are compared with their first place only, so a passage in many documents costs
    one match each, and no two texts have to meet. A pair's first place is never covered by a match, as matches only
    cover what stands earlier too; so no run is missed.
    Ids must be unique and not null; input columns ``n_lines`` and ``n_removed`` are replaced.
    """
    read = F.arrow_udf(_read, "struct<lines:array<bigint>,long:array<int>,at:array<int>,mark:array<bigint>>")
    compare = F.arrow_udf(_compare, "struct<gone:array<int>,left:array<struct<at:int,n:int,line:bigint,next:bigint>>>")
    texts = cut_lineage(docs.select(F.col(id_col).alias("id"), read(F.col(text_col)).alias("t")).select("id", "t.*"))
    marks = texts.select("id", F.explode(F.arrays_zip("at", "mark")).alias("m")).select("id", "m.*")
    later = cut_lineage(_later_places(marks, ["mark"]))
    # The lines around a first place are looked up once, however many places are compared with it.
    near = F.transform(F.sequence(F.col("first.at") - WINDOW, F.col("first.at") + WINDOW + 1), lambda i: F.coalesce(F.get("lines", i), F.lit(0)))
    firsts = later.groupBy("mark").agg(F.first("first").alias("first"), F.count("*").alias("places"))
    firsts = firsts.join(texts.select("id", "lines"), F.col("first.id") == F.col("id")).select("mark", "places", near.alias("around"))
    matches = join_totals(later.select("id", "at", "mark"), cut_lineage(firsts), ["mark"], "places")
    matches = matches.groupBy("id").agg(F.collect_list(F.struct("at", "around")).alias("matches"))
    compared = texts.select("id", "lines", "long").join(matches, "id", "left")
    compared = cut_lineage(compared.select("id", compare("lines", "long", "matches").alias("c")).select("id", "c.*"))

    left = compared.select("id", F.explode("left").alias("p")).select("id", "p.*")
    more = _later_places(left, ["line", "next", "n"]).select("id", F.expr("sequence(at, at + n - 1)").alias("gone"))
    own, lines, new = free_names(docs, "_id", "_gone", "_cut")
    gone = compared.filter("size(gone) > 0").select("id", "gone").union(more)
    gone = gone.groupBy(F.col("id").alias(own)).agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias(lines))

    @F.arrow_udf("struct<text:string,n_lines:int,n_removed:int>")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        rows = []
        for text, lines in zip(texts, gone):
            text, lines, at, kept = text.as_py(), set(lines.as_py() or ()), -1, []
            for line in (text or "").split("\n"):
                at += (full := bool(line.strip(" \t\n\x0b\x0c\r")))
                if not full or at not in lines:
                    kept.append(line)
            rows.append({"text": text if not lines else "\n".join(kept), "n_lines": at + 1, "n_removed": len(lines)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int32()), ("n_removed", pa.int32())]))

    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed", text_col)]
    joined = docs.join(gone, F.col(id_col) == F.col(own), "left").withColumn(new, cut(F.col(text_col), F.col(lines)))
    return joined.select(*columns, F.col(f"{new}.text").alias(text_col), f"{new}.n_lines", f"{new}.n_removed")
