"""Find short licence notices in texts, also misspelt ones."""

from __future__ import annotations

from bisect import bisect_left, insort

from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEPT = bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256))
#: Lower-cases A-Z and turns every ASCII character that isn't a letter or digit into a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b in _KEPT else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """Lower-case words of a notice, separated by single spaces, and the character edits it tolerates."""

    label: str
    phrase: str
    edits: int = 0


NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license", 2),
    Notice("reserved", "all rights reserved", 2),
    Notice("apache", "apache license", 1),
    Notice("mit", "mit license", 1),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("permission", "permission is hereby granted free of charge", 4),
)

MATCHES = "struct<n_words:bigint,found:array<struct<label:string,first_word:bigint,last_word:bigint,edits:int>>>"


def tightest(fuzzy: regex.Pattern, line: bytes, start: int, stop: int) -> regex.Match | None:
    """The match with the fewest edits; of equally good ones a short one, which takes no letters of the words around it."""
    best = fuzzy.search(line, start, stop)
    for left, right in ((0, 1), (1, 0)):
        while best and (inner := fuzzy.search(line, best.start() + left, best.end() - right)):
            if sum(inner.fuzzy_counts) > sum(best.fuzzy_counts):
                break
            best = inner
    return best


class NoticeFinder:
    """Looks for all places of the notices in a text.

    A notice with k tolerated edits is cut into k + 1 pieces. Wherever it stands with at most k edits, one piece is
    untouched, so exact search for the pieces finds every place; a bounded-error match then verifies it.
    """

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.searches = []
        for notice in notices:
            phrase = f" {notice.phrase} ".encode()
            cuts = [i * len(phrase) // (notice.edits + 1) for i in range(notice.edits + 2)]
            pieces = [(start, phrase[start:end]) for start, end in zip(cuts, cuts[1:])]
            fuzzy = regex.compile(rb"(?b)(?:%b){e<=%d}" % (regex.escape(phrase.strip(), literal_spaces=True), notice.edits))
            self.searches.append((notice, phrase, pieces, fuzzy))

    def find(self, text: str) -> tuple[int, list[tuple[str, int, int, int]]]:
        """Number of words, and per place the label, first and last word (from 0) and edits, in text order."""
        words = text.encode().translate(_TO_WORDS).split()
        line = b" %b " % b" ".join(words)
        found = []
        for notice, phrase, pieces, fuzzy in self.searches:
            hits = []
            for start, piece in pieces:
                at = line.find(piece)
                while at >= 0:
                    hits.append(at - start)
                    at = line.find(piece, at + 1)
            if not hits:
                continue
            hits = sorted(set(hits))
            spans = [(at + 1, at + len(phrase) - 1, 0) for at in hits if at >= 0 and line.startswith(phrase, at)]
            if notice.edits:
                for at in hits:
                    start, stop = max(0, at - notice.edits), at + len(phrase) + notice.edits
                    # Search between the places already found, so that none counts twice and none hides its neighbour.
                    # Places don't overlap, so those around are neighbours in their order.
                    low = high = bisect_left(spans, (stop,))
                    while low and spans[low - 1][1] > start:
                        low -= 1
                    for s, e, _ in [*spans[low:high], (stop, stop, 0)]:
                        if s - start >= len(notice.phrase) - notice.edits and (m := tightest(fuzzy, line, start, s)):
                            insort(spans, (m.start(), m.end(), sum(m.fuzzy_counts)))
                        start = e
            before = counted = 0
            for start, end, edits in spans:
                begin = start + (line[start] == 32)
                before, counted = before + line.count(b" ", counted, begin), begin
                first = before - 1
                found.append((notice.label, first, first + line[start:end].strip().count(b" "), edits))
        return len(words), sorted(found, key=lambda f: (f[1], f[2], f[0]))


def find_notices(text: str | Column, notices: tuple[Notice, ...] = NOTICES) -> Column:
    """Struct column: ``n_words``, and ``found`` with each notice's label, first and last word and number of edits.

    Words are runs of letters, digits and non-ASCII characters. A null text has no words and no notices.
    """
    finder = NoticeFinder(notices)

    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        rows = [finder.find(t.as_py() or "") for t in texts]
        names = ("label", "first_word", "last_word", "edits")
        return pa.array(
            [{"n_words": n, "found": [dict(zip(names, f)) for f in found]} for n, found in rows],
            pa.struct([("n_words", pa.int64()), ("found", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32())])))]),
        )

    return search(F.col(text) if isinstance(text, str) else text)


def scan_notices(docs: DataFrame, text_col: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``docs`` with the column ``notices`` of :func:`find_notices`; an input column of that name is replaced."""
    return docs.withColumn("notices", find_notices(text_col, notices))
