import os
import re
import time

import pytest

from taxilens.llm import licenses, queries
from tests.llm.rows import documents, odd_texts, stored_documents

BASE = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def expected(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [
        (i, label) for label, phrase in BASE.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p[1] for p in places}))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = {r.doc_id: r for r in queries.license_notices(spark, path).collect()}
    stored = stored_documents(path)
    assert len(rows) == len(stored)
    for doc in stored:
        r = rows[doc["doc_id"]]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(doc["text"])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_exact_places(spark):
    texts = ["CC-BY cc by, CC by by", "cc byte", "General\nPublic--License all rights reserved all rights reserved", "ccby"] + odd_texts()
    for r in licenses.scan_notices(documents(spark, texts)).collect():
        exact = [f for f in r.notices.found if f.edits == 0 and f.label in BASE]
        n, places, first, last, labels = expected(r.text)
        starts = [f.first_word for f in exact]
        assert (r.notices.n_words, len(exact), min(starts, default=None), max(starts, default=None)) == (n, places, first, last)
        assert ",".join(sorted({f.label for f in exact})) == labels


def test_misspelt_notices():
    finder = licenses.NoticeFinder()
    assert finder.find("x the GNU Genral Public Licence v3")[1] == [("gpl", 3, 5, 2)]
    assert finder.find("All right reserved.")[1] == [("reserved", 0, 2, 1)]
    assert finder.find("all rigths reserved all rigths reserved")[1] == [("reserved", 0, 2, 2), ("reserved", 3, 5, 2)]
    assert finder.find("all rights reserv all rights reserv")[1] == [("reserved", 0, 2, 2), ("reserved", 3, 5, 2)]
    assert finder.find("all rights reserved all rigths reserved all rights reserved")[1] == [
        ("reserved", 0, 2, 0), ("reserved", 3, 5, 2), ("reserved", 6, 8, 0),
    ]
    assert finder.find("all writes are served")[1] == []
    assert finder.find("general republic of licensing")[1] == []


def test_many_notices_take_time_in_proportion():
    finder, times = licenses.NoticeFinder(), []
    for n in (2_000, 16_000):
        text = "all rights reserved by all rigths reserved or " * n
        start = time.process_time()
        assert len(finder.find(text)[1]) == 2 * n
        times.append(time.process_time() - start)
    assert times[1] < 24 * times[0]
