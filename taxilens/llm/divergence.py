"""How far sources of one language differ in the terms they use.

Each task indexes its documents in memory. When the index is full it is written out as a run of sorted counts and a new
one is begun. Runs are dealt to shards by term, merged there in order, and turned into frequencies of the terms that
enough documents hold. Distances between sources start from what two sources without any term would have and are
corrected term by term, for the sources that hold it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from taxilens.llm.storage import cut_lineage
from taxilens.llm.terms import LETTERS, split_terms

#: Terms, repeats included, after which a task writes its index out.
MOST_WORDS = 1 << 22
#: Terms that are compared, and rows that are written, at once.
BATCH_ROWS = 4096

_RUN = "lang string, term string, source string, n long, docs long"
_FREQUENCY = "lang string, term string, sources array<string>, counts array<long>"


def share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 5) / total)`` by long division, exact for totals up to ``2**63 / 1000``."""
    whole, rest = np.divmod(np.asarray(counts, dtype=np.int64) + 5, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


class TermIndex:
    """The terms of some documents: held as numbers until they are written out as one sorted run."""

    def __init__(self) -> None:
        self.terms: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.groups: defaultdict[tuple[str, str], int] = defaultdict(count().__next__)
        self.words, self.pieces, self.owners, self.lengths = 0, [], [], []

    def add(self, lang: str, source: str, text: bytes) -> None:
        before = self.words
        for terms in split_terms(text, LETTERS):
            self.pieces.append(np.fromiter(map(self.terms.__getitem__, terms), np.int32, len(terms)))
            self.words += len(terms)
        self.owners.append(self.groups[lang, source])
        self.lengths.append(self.words - before)

    def run(self) -> Iterator[pa.RecordBatch]:
        """Occurrences and documents per language, term and source, in this order."""
        if not self.words:
            return
        names = pa.array(list(self.terms), pa.binary()).cast(pa.string())
        order = pc.sort_indices(names).to_numpy()
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        langs, sources = (sorted({g[i] for g in self.groups}) for i in (0, 1))
        lang_of, source_of = (np.array([n.index(g[i]) for g in self.groups]) for i, n in ((0, langs), (1, sources)))
        # One number for each language, term and source, which sorts like them.
        group, doc = (np.repeat(x, self.lengths) for x in (self.owners, np.arange(len(self.lengths))))
        cells = (lang_of[group] * len(order) + rank[np.concatenate(self.pieces)]) * len(sources) + source_of[group]
        by_cell = np.argsort(cells, kind="stable")
        cells, doc = cells[by_cell], doc[by_cell]
        new = np.concatenate(([True], cells[1:] != cells[:-1]))
        starts = np.flatnonzero(new)
        n = np.diff(np.append(starts, len(cells)))
        docs = np.add.reduceat((new | np.concatenate(([True], doc[1:] != doc[:-1]))).astype(np.int64), starts)
        rest, source = np.divmod(cells[starts], len(sources))
        lang, term = np.divmod(rest, len(order))
        for i in range(0, len(starts), BATCH_ROWS * 8):
            part = slice(i, i + BATCH_ROWS * 8)
            columns = [pa.array(langs).take(pa.array(lang[part])), names.take(pa.array(order[term[part]]))]
            columns += [pa.array(sources).take(pa.array(source[part])), pa.array(n[part]), pa.array(docs[part])]
            yield pa.record_batch(columns, ["lang", "term", "source", "n", "docs"])


def index_terms(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of counts, each of an index that held ``most_words`` terms and one document more at most."""
    index = TermIndex()
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            index.add(lang, source, text.as_py())
            if index.words > most_words:
                yield from index.run()
                index = TermIndex()
    yield from index.run()


def _changes(*columns: pa.Array) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.ones(len(columns[0]), dtype=bool)
    if len(new):
        new[1:] = np.any([pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in columns], axis=0)
    return new


def _unite_cells(rows: pa.Table) -> pa.Table:
    """Sorted counts with one row per language, term and source."""
    starts = np.flatnonzero(_changes(*(rows[c].combine_chunks() for c in ("lang", "term", "source"))))
    if not len(starts):
        return rows
    sums = [pa.array(np.add.reduceat(rows[c].to_numpy(), starts)) for c in ("n", "docs")]
    return pa.table([*rows.select(["lang", "term", "source"]).take(pa.array(starts)).columns, *sums], rows.column_names)


def merge_runs(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Frequencies per language and term, of sorted counts; terms in fewer than ``least_docs`` documents go."""

    def frequencies(cells: pa.Table) -> pa.Table:
        cells = cells.combine_chunks()
        starts = np.flatnonzero(_changes(*(cells[c].combine_chunks() for c in ("lang", "term"))))
        ends = np.append(starts[1:], len(cells))
        docs = np.add.reduceat(cells["docs"].to_numpy(), starts) if len(starts) else starts
        starts, ends = starts[docs >= least_docs], ends[docs >= least_docs]
        kept = np.zeros(len(cells) + 1, dtype=np.int64)
        kept[starts] += 1
        kept[ends] -= 1
        inside = cells.filter(pa.array(np.cumsum(kept)[:-1] > 0)).combine_chunks()
        offsets = pa.array(np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.concat_arrays(inside[c].chunks or [pa.array([], inside[c].type)])) for c in ("source", "n")]
        first = cells.select(["lang", "term"]).take(pa.array(starts)).combine_chunks()
        return pa.table([*first.columns, *lists], ["lang", "term", "sources", "counts"])

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = _unite_cells(rows if waiting is None else pa.concat_tables([waiting, rows]).combine_chunks())
        # The last term may go on in the next batch.
        new = np.flatnonzero(_changes(*(rows[c].combine_chunks() for c in ("lang", "term"))))
        last = int(new[-1]) if len(new) else 0
        yield from frequencies(rows.slice(0, last)).to_batches()
        waiting = rows.slice(last)
    if waiting is not None:
        yield from frequencies(waiting).to_batches()


def term_frequencies(docs: DataFrame, least_docs: int) -> DataFrame:
    """Per ``lang`` and ``term`` in enough documents the ``sources`` that hold it and its ``counts`` there."""
    most = MOST_WORDS
    runs = docs.mapInArrow(lambda batches: index_terms(batches, most), _RUN).repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return runs.mapInArrow(lambda batches: merge_runs(batches, least_docs), _FREQUENCY)


class Totals:
    """Per language its sources in order, and what counts are divided by in each source and in the language."""

    def __init__(self, groups: list[tuple[str, str, int, int]]):
        self.sources, divisors, self.all = defaultdict(list), defaultdict(list), {}
        sums = Counter()
        for lang, source, n, terms in sorted(groups):
            self.sources[lang].append(source)
            divisors[lang].append(n + 5 * terms)
            sums[lang] += n
            self.all[lang] = sums[lang] + 5 * terms
        self.divisors = {lang: np.array(d, dtype=np.int64) for lang, d in divisors.items()}
        self.place = {lang: {s: i for i, s in enumerate(names)} for lang, names in self.sources.items()}

    def entries(self, batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per language in the batch: the rows of its terms, and of each count its row among them, source and value."""
        langs = np.array(batch["lang"].to_pylist(), dtype=object)
        for lang in sorted(set(langs.tolist())):
            rows = np.flatnonzero(langs == lang)
            some = batch.take(pa.array(rows))
            lengths = np.array([len(s) for s in some["sources"]], dtype=np.int64)
            sources = np.array([self.place[lang][s] for s in some["sources"].flatten().to_pylist()], dtype=np.int64)
            yield lang, rows, np.repeat(np.arange(len(rows)), lengths), sources, some["counts"].flatten().to_numpy()


def pair_distances(batches: Iterator[pa.RecordBatch], totals: Totals) -> Iterator[pa.RecordBatch]:
    """What the given terms add to the distance of every two sources of a language."""
    sums = {lang: np.zeros((len(s), len(s)), dtype=np.int64) for lang, s in totals.sources.items()}
    for whole in batches:
        for batch in (whole.slice(i, BATCH_ROWS) for i in range(0, len(whole), BATCH_ROWS)):
            for lang, terms, row, source, n in totals.entries(batch):
                absent = share(0, totals.divisors[lang])
                shares, held = np.tile(absent, (len(terms), 1)), np.zeros((len(terms), len(absent)), dtype=bool)
                shares[row, source] = share(n, totals.divisors[lang][source])
                held[row, source] = True
                apart = np.abs(absent[:, None] - absent)
                change = np.zeros_like(apart)
                for s in range(len(absent)):
                    mine = held[:, s]
                    more = np.abs(shares[mine, s][:, None] - shares[mine]) - apart[s]
                    # Two sources that both hold a term are corrected once, from the first one's side.
                    more[:, :s][held[mine, :s]] = 0
                    change[s] = more.sum(axis=0)
                sums[lang] += len(terms) * apart + change + change.T
    for lang, values in sums.items():
        names = np.array(totals.sources[lang], dtype=object)
        for i, source in enumerate(names.tolist()):
            yield pa.record_batch([[lang] * len(names), [source] * len(names), names.tolist(), values[i]], ["lang", "source", "item", "value"])


def typical_terms(batches: Iterator[pa.RecordBatch], totals: Totals) -> Iterator[pa.RecordBatch]:
    """Terms that a source uses more than its language does, and by how much."""
    for batch in batches:
        for lang, terms, row, source, n in totals.entries(batch):
            counts = np.zeros(len(terms), dtype=np.int64)
            np.add.at(counts, row, n)
            overall = share(counts, totals.all[lang])
            more = share(n, totals.divisors[lang][source]) - overall[row]
            high = np.flatnonzero(more > 0)
            names = np.array(totals.sources[lang], dtype=object)[source[high]].tolist()
            items = batch["term"].take(pa.array(terms[row[high]]))
            yield pa.record_batch([pa.array([lang] * len(high), pa.string()), pa.array(names, pa.string()), items, more[high]], ["lang", "source", "item", "value"])


def source_divergence(
    docs: DataFrame, least_docs: int = 30, top_terms: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Rank, for every source of a language, the other sources by distance and the terms that it uses most unusually.

    A term counts if at least ``least_docs`` documents of its language hold it. Shares are ``1 + floor(10**9 *
    (count + 5) / (all counts + 5 * terms))``. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: ``item`` is another source, ``value`` the sum of the differences of all terms' shares;
    - part ``term``: ``item`` is one of the ``top_terms`` terms whose share in the source is furthest above that in the
      whole language, ``value`` the difference.

    Null texts, languages and sources count as ``''``. Sources without terms take part in pairs. Ties go to smaller
    items. Other columns are ignored. The sources of a language must be few enough that every two can be compared.
    """
    known = lambda c: F.coalesce(F.col(c), F.lit(""))
    docs = docs.select(known(lang_col).alias("lang"), known(source_col).alias("source"), known(text_col).cast("binary").alias("text"))
    frequencies = cut_lineage(term_frequencies(docs, least_docs))
    terms = frequencies.groupBy("lang").agg(F.count("*").alias("terms"))
    counts = frequencies.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("c"))
    counts = counts.groupBy("lang", F.col("c.sources").alias("source")).agg(F.sum("c.counts").alias("n"))
    sources = docs.select("lang", "source").distinct()
    groups = sources.join(counts, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0, ["n", "terms"])
    groups = cut_lineage(groups.select("lang", "source", "n", "terms"))
    totals = Totals([tuple(r) for r in groups.collect()])

    result = "lang string, source string, item string, value long"
    added = frequencies.mapInArrow(lambda b: pair_distances(b, totals), result).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
    pairs = pairs.join(added, ["lang", "source", "item"], "left").fillna(0, ["value"])
    unusual = frequencies.mapInArrow(lambda b: typical_terms(b, totals), result)

    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    top = unusual.withColumn("rank", rank).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).select(*columns("pair")).union(top.select(*columns("term")))
