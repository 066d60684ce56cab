"""Language identification by rank-order profiles of frequent letter n-grams."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: N-grams of 1 to 3 letters in a profile.
PROFILE_GRAMS = 400
#: Labelled documents per language that profiles are learnt from, about.
LEARN_DOCS = 2_000
#: Characters counted at once, so that a very long text needs no more memory than a short one.
BLOCK_CHARS = 1 << 18

UNKNOWN = "und"
_BITS = np.uint64(21)
_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is none."""
    global _letters
    if _letters is None:
        table = np.zeros(0x110000, dtype=np.uint64)
        for code in range(0x110000):
            letter = chr(code)
            if unicodedata.category(letter)[0] == "L":
                lower = letter.lower()
                table[code] = ord(lower) if len(lower) == 1 else code
        _letters = table
    return _letters


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 letters, as packed code points, and their counts.

    Words count with a blank (0) before and after them, so n-grams also tell how words begin and end.
    """
    found = []
    for start in range(0, len(text), BLOCK_CHARS):
        codes = np.frombuffer(text[start : start + BLOCK_CHARS].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        a = np.zeros(len(codes) + 2, dtype=np.uint64)
        a[1:-1] = _letter_table()[codes]
        letter = a != 0
        two = (a[:-1] << _BITS) | a[1:] | np.uint64(1 << 63)
        three = (a[:-2] << (_BITS + _BITS)) | (a[1:-1] << _BITS) | a[2:]
        # A blank may only stand at an end, next to a letter.
        grams = np.concatenate((a[letter], two[letter[:-1] | letter[1:]], three[letter[1:-1] & (letter[:-2] | letter[2:])]))
        found.append(np.unique(grams, return_counts=True))
    if len(found) == 1:
        return found[0]
    if not found:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by code."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))[:size]]


@dataclass
class LanguageProfiles:
    """Per language its most frequent n-grams in order; a text has the language whose order is nearest its own."""

    profiles: dict[str, np.ndarray]

    def __post_init__(self) -> None:
        self.names = sorted(self.profiles)
        self.grams = np.unique(np.concatenate([*self.profiles.values(), np.empty(0, dtype=np.uint64)]))
        #: Each language's rank of each known n-gram; one that it lacks is as far away as can be.
        self.ranks = np.full((len(self.names), len(self.grams) + 1), -1, dtype=np.int64)
        for i, name in enumerate(self.names):
            self.ranks[i, np.searchsorted(self.grams, self.profiles[name])] = np.arange(len(self.profiles[name]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1: how much nearer it is than the next one."""
        own = ranked(*count_grams(text or ""), PROFILE_GRAMS)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        place = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        place[self.grams[place] != own] = len(self.grams)
        ranks = self.ranks[:, place]
        out_of_place = np.where(ranks < 0, PROFILE_GRAMS, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        order = np.argsort(out_of_place, kind="stable")
        best = out_of_place[order[0]]
        following = out_of_place[order[1]] if len(order) > 1 else PROFILE_GRAMS * len(own)
        return self.names[order[0]], float(1 - best / following) if following else 0.0


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Profiles of all non-null languages in ``docs``, from about ``LEARN_DOCS`` documents of each.

    Documents are chosen by a hash of their text, so the same rows give the same profiles. N-grams are counted in
    parallel; only each language's most frequent ones come to the driver.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    # Copies share their text's chance, so the share to draw depends on distinct texts.
    counts = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("count"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    # One row per language, so small enough for every task.
    chosen = labelled.join(F.broadcast(counts), "lang").filter(chance * F.col("count") < LEARN_DOCS).select("lang", "text")
    chosen = chosen.distinct()  # a text with very many copies counts once

    def count(batches):
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                grams, n = count_grams(text.as_py())
                yield pa.RecordBatch.from_pydict({"lang": [lang.as_py()] * len(grams), "gram": grams.view(np.int64), "n": n})

    totals = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.col("n").desc(), "gram"))
    top = totals.withColumn("place", place).filter(F.col("place") <= PROFILE_GRAMS).orderBy("lang", "place").toPandas()
    return LanguageProfiles({lang: part["gram"].to_numpy().view(np.uint64) for lang, part in top.groupby("lang")})


def identify_language(df: DataFrame, profiles: LanguageProfiles, text_col: str = "text") -> Column:
    """Struct column ``lang``, ``score``; language ``und`` and score 0 for a text that is null or has no letter."""
    shared = df.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    return identify(F.col(text_col))
