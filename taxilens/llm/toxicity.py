"""Toxicity of texts by a support vector machine over a subsequence string kernel.

The kernel compares words by the three-letter subsequences they share. A subsequence may have gaps, which lower its
weight, so an insult with an inserted, dropped or changed letter stays close to its plain form.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class that are learnt from, about.
LEARN_DOCS = 2_000
LANDMARKS = 96
#: Letters that a subsequence may stretch over, and how much each of them weakens it.
SPAN = 6
DECAY = 0.6
#: Letters of a word that are compared at once; longer words are compared piece by piece.
PIECE = 32
REMEMBERED_WORDS = 400_000

_MASKS = b"*_-'~^|@#$%&+=0123456789"
#: Lower-cases A-Z and turns ASCII characters other than letters into spaces; those used to mask letters are dropped.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 97 and b <= 122 or b >= 128 else 32 for b in range(256))
_SPELT_OUT = re.compile(rb"(?<![^ ])[a-z](?: [a-z]){2,}(?![^ ])")
_SYMBOLS = np.array([b - 96 if 97 <= b <= 122 else 27 + b % 5 for b in range(256)], dtype=np.int32)
_OFFSETS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]


def distinct_words(text: str) -> set[bytes]:
    """Lower-case words of a text. Single letters in a row also count as the word they spell."""
    line = text.encode().translate(_TO_WORDS, _MASKS)
    words = set(line.split())
    words.update(m.replace(b" ", b"") for m in _SPELT_OUT.findall(b" ".join(line.split()) if b"  " in line else line))
    return words


def _by_length(words: list[bytes]):
    """Index arrays and letter codes of the words, in blocks of one length; 0 marks where a word begins and ends."""
    groups = defaultdict(list)
    for i, word in enumerate(words):
        for start in range(0, max(1, len(word) - PIECE // 2), PIECE // 2):
            piece = word[start : start + PIECE]
            groups[len(piece)].append((i, piece))
    for length, members in groups.items():
        codes = np.zeros((len(members), length + 2), dtype=np.int32)
        codes[:, 1:-1] = _SYMBOLS[np.frombuffer(b"".join(p for _, p in members), dtype=np.uint8).reshape(-1, length)]
        # Dividing by what a word of this length shares with itself makes short and long words comparable.
        own = sum(max(0, length + 2 - k) * DECAY ** (2 * k) for _, k in _OFFSETS)
        yield np.array([i for i, _ in members]), codes, 1 / np.sqrt(max(own, 1e-9))


def _subsequences(codes: np.ndarray):
    """Per pair of offsets the numbers of the subsequences that start at each letter, and their weight."""
    for j, k in _OFFSETS:
        if k < codes.shape[1]:
            end = codes.shape[1] - k
            yield (codes[:, :end] << 10) | (codes[:, j : j + end] << 5) | codes[:, k:], DECAY**k


def sum_over_subsequences(words: list[bytes], values: np.ndarray) -> np.ndarray:
    """Weighted sum of ``values`` (a row per subsequence number) over each word's subsequences; the best of its pieces."""
    out = np.full((len(words), *values.shape[1:]), -np.inf)
    for index, codes, scale in _by_length(words):
        total = np.zeros((len(index), *values.shape[1:]))
        for numbers, weight in _subsequences(codes):
            total += weight * values[numbers].sum(axis=1)
        np.maximum.at(out, index, total * scale)
    return out


def _subsequence_table(words: list[bytes]) -> np.ndarray:
    """A column per word with the weights of its subsequences (of its first piece)."""
    table = np.zeros((1 << 15, len(words)))
    for index, codes, scale in _by_length([w[:PIECE] for w in words]):
        for numbers, weight in _subsequences(codes):
            np.add.at(table, (numbers, index[:, None]), weight * scale)
    return table


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton's method; ``y`` holds -1 and 1."""
    x = np.hstack((x, np.ones((len(x), 1))))
    weight = np.where(y > 0, cost / max(1, (y > 0).sum()), cost / max(1, (y < 0).sum())) * len(y) / 2
    w = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ w) < 1
        near = x[inside] * weight[inside, None]
        new = np.linalg.solve(np.eye(len(w)) + near.T @ x[inside], near.T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w[:-1], float(w[-1])


class ToxicityModel:
    """Margins of words, and scores of texts by their most toxic word."""

    def __init__(self, toxic: list[set[bytes]], clean: list[set[bytes]]):
        """Learn from the distinct words of toxic and of clean texts.

        Labels belong to whole texts, so the words to blame are found first: few words, (nearly) absent from clean
        texts, that together occur in the toxic ones. Then the machine is trained to tell them from the words of clean
        texts, twice more with the texts and words it got wrong.
        """
        self.values, self.bias, self.middle = np.zeros(1 << 15), -1.0, 0.0
        self.seen: dict[bytes, float] = {}
        if not toxic or not clean:
            return
        usual = Counter(w for words in clean for w in words)
        blamed = self._words_to_blame(toxic, usual, len(clean))
        if not blamed:
            return
        harmless = sorted(usual.keys() - set(blamed), key=lambda w: (hash_of(w), w))
        negatives = harmless[:4000]
        landmarks = blamed[: LANDMARKS * 2 // 3] + negatives[: LANDMARKS // 3]
        table = _subsequence_table(landmarks)
        values, vectors = np.linalg.eigh(sum_over_subsequences(landmarks, table))
        kept = values > 1e-6 * values.max()
        projection = vectors[:, kept] / np.sqrt(values[kept])
        for _ in range(3):
            words = blamed + negatives
            x = sum_over_subsequences(words, table) @ projection
            w, self.bias = fit_svm(x, np.array([1.0] * len(blamed) + [-1.0] * len(negatives)))
            self.values = table @ (projection @ w)
            self.seen = {}
            margins = dict(zip(harmless, self.margins(harmless)))
            known = set(negatives)
            negatives += sorted((h for h in harmless if margins[h] > -0.7 and h not in known), key=lambda h: -margins[h])[:2000]
            known = set(blamed)
            for words_of in toxic:
                if not known & words_of and (fresh := [t for t in words_of if t not in usual]):
                    best = max(zip(self.margins(fresh), fresh))
                    if best[0] > 0:
                        blamed.append(best[1])
                        known.add(best[1])
        self._set_middle([self.margin(t) for t in toxic], [self.margin(c) for c in clean])

    @staticmethod
    def _words_to_blame(toxic: list[set[bytes]], usual: Counter, n_clean: int) -> list[bytes]:
        texts_with = defaultdict(set)
        for i, words in enumerate(toxic):
            for w in words:
                texts_with[w].add(i)
        # In toxic texts at least 20 times as often as in clean ones, and too often for chance to do that to any word.
        least = np.log(10 * len(texts_with)) / np.log(1 + n_clean / len(toxic))
        candidates = {
            w: t
            for w, t in texts_with.items()
            if len(t) >= least and len(t) * n_clean >= 20 * usual[w] * len(toxic)
        }
        blamed, open_ = [], set(range(len(toxic)))
        while candidates:
            word = max(candidates, key=lambda w: (len(candidates[w] & open_), len(candidates[w]), w))
            blamed.append(word)
            open_ -= candidates.pop(word)
            candidates = {w: t for w, t in candidates.items() if len(t & open_) > 1}
        return blamed

    def _set_middle(self, toxic: list[float], clean: list[float]) -> None:
        """Put the border between the classes where it errs least, halfway to the nearest texts.

        Most texts are clean, so calling a share of them toxic counts three times as much as missing that share.
        """
        margins = np.array(toxic + clean)
        order = np.argsort(margins, kind="stable")
        is_toxic = np.array([1] * len(toxic) + [0] * len(clean))[order]
        missed = np.concatenate(([0], np.cumsum(is_toxic))) / len(toxic)
        alarms = 1 - np.concatenate(([0], np.cumsum(1 - is_toxic))) / len(clean)
        wrong = missed + 3 * alarms
        edges = np.concatenate(([margins.min() - 1], margins[order], [margins.max() + 1]))
        best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
        i = best[np.argmax(edges[best + 1] - edges[best])]
        self.middle = float(edges[i] + edges[i + 1]) / 2

    def margins(self, words: list[bytes]) -> list[float]:
        return (sum_over_subsequences(words, self.values) + self.bias).tolist() if words else []

    def margin(self, words: set[bytes]) -> float:
        """The highest margin among a text's words; low for a text without any."""
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        if fresh := [w for w in words if w not in self.seen]:
            self.seen.update(zip(fresh, self.margins(fresh)))
        return max(map(self.seen.__getitem__, words), default=-2.0)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-4 * (self.margin(distinct_words(text or "")) - self.middle))))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": {}}


def hash_of(word: bytes) -> int:
    """A number that puts words in an order of no meaning, the same in every process."""
    return int.from_bytes(word[::-1], "little") * 0x9E3779B97F4A7C15 % ((1 << 61) - 1)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """A model of the texts that ``labels`` marks 1 (toxic) and 0, learnt from about ``LEARN_DOCS`` of each class.

    Texts are chosen by the hash of their ids, so the same rows give the same model; equal texts count once. Rows
    without a text or label are left out. With no toxic or no clean text, every text scores below one half.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label in (0, 1)")
    n = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, LEARN_DOCS / n.get(1, 1)).otherwise(LEARN_DOCS / n.get(0, 1))
    picked = labels.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003 < share)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    # The picked labels are few whatever the size of the corpus, so its texts stay where they are.
    chosen = texts.join(F.broadcast(picked), "id").select("label", "text").distinct()

    @F.arrow_udf("binary")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([b" ".join(sorted(distinct_words(t.as_py()))) for t in texts], pa.binary())

    rows = sorted((r.label, bytes(r.words)) for r in chosen.select("label", words("text").alias("words")).collect())
    return ToxicityModel([set(w.split()) for label, w in rows if label], [set(w.split()) for label, w in rows if not label])


def toxicity_score(df: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """Column of scores from 0 to 1, higher for likelier toxic texts. Null and empty texts get a low score."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return score(F.col(text_col))
