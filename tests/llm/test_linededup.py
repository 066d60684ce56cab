import random

import numpy as np

from taxilens.llm import linededup
from tests.llm.rows import documents, odd_texts


def lines(*numbers):
    return "\n".join(f"line number {n} of the text" for n in numbers)


def test_later_runs_go_and_first_ones_stay(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [
        lines(1, 2, 3, 4, 5),
        lines(10, 1, 2, 3, 4, 11),
        lines(12, 3, 13),  # a single common line is no run
        lines(20, 21, 22, 23, 20, 21, 22, 24),
        "a\n" + passage + "\nb",
        "c\n\n  " + passage.upper() + " \nd",
        lines(30, 31, 32, 30, 31, 32, 30, 31, 32),
    ]
    rows = {r.doc_id: r for r in linededup.drop_repeated_runs(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(7)] == [
        texts[0], lines(10, 11), texts[2], lines(20, 21, 22, 23, 24), texts[4], "c\n\nd", lines(30, 31, 32),
    ]
    assert [rows[i].n_removed for i in range(7)] == [0, 4, 0, 3, 0, 1, 6]


def test_every_run_is_found(spark):
    """Brute force: of all runs of two lines or more, only those stay that stand in no earlier place."""
    random.seed(2)
    texts = [[random.randrange(12) for _ in range(random.randrange(12))] for _ in range(300)]
    texts[:3] = [[101, 102], [100, 101, 102], [100, 101, 102]]  # the last one's first line only repeats the second text
    rows = {r.doc_id: r for r in linededup.drop_repeated_runs(documents(spark, [lines(*t) for t in texts])).collect()}
    seen = set()
    for n, text in enumerate(texts):
        gone = set()
        for i, pair in enumerate(zip(text, text[1:])):
            gone |= {i, i + 1} if pair in seen else set()
            seen.add(pair)
        assert rows[n].text == lines(*(x for i, x in enumerate(text) if i not in gone))
        assert rows[n].n_removed == len(gone)


def test_shared_runs_share_a_fingerprint():
    """Runs as long as a window have one in common, and from it the match extends to the window's reach both ways."""
    draw = np.random.default_rng(4)
    reach = linededup.WINDOW
    for _ in range(200):
        run = draw.integers(1, 1 << 63, draw.integers(reach + 1, 12), dtype=np.uint64)
        one, two = (np.concatenate((draw.integers(1, 1 << 63, n, dtype=np.uint64), run, draw.integers(1, 1 << 63, 3, dtype=np.uint64))) for n in (2, 7))
        (at, marks), (first_at, firsts) = linededup.fingerprints(one), linededup.fingerprints(two)
        shared = [(a, first_at[list(firsts).index(m)]) for a, m in zip(at, marks) if m in firsts]
        padded = np.concatenate((np.zeros(reach, np.uint64), two, np.zeros(reach + 2, np.uint64)))
        around = np.array([padded[b : b + 2 * reach + 2] for _, b in shared])
        starts, ends = linededup.extend_matches(one, np.array([a for a, _ in shared]), around)
        assert {i for a, b in zip(starts, ends) for i in range(a, b)} == set(range(2, 2 + len(run)))


def test_passages_of_two_lines_go(spark):
    """Whatever their neighbours hash to, and also next to a long line."""
    half = [" ".join(f"{side}{i}" for i in range(30)) for side in "ab"]
    long = " ".join(f"w{i}" for i in range(60))
    texts = ["\n".join([f"before {n}", *half, f"after {n}"]) for n in range(40)]
    texts += ["\n".join([long, "short"]), "\n".join(["x", long, "y"]), "\n".join(["z", long, "short", "end"])]
    rows = {r.doc_id: r.text for r in linededup.drop_repeated_runs(documents(spark, texts)).collect()}
    assert [rows[n] for n in range(1, 40)] == [f"before {n}\nafter {n}" for n in range(1, 40)]
    assert [rows[n] for n in range(40, 43)] == [texts[40], "x\ny", "z\nend"]


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    rows = {r.doc_id: r for r in linededup.drop_repeated_runs(docs).collect()}
    long = [i for i, t in enumerate(odd_texts()) if len(t or "") > 1000]
    assert {i for i, r in rows.items() if r.n_removed} == {long[1]}
    assert all(rows[i].text == t for i, t in enumerate(odd_texts()) if i != long[1])
    assert linededup.drop_repeated_runs(docs.limit(0)).collect() == []
