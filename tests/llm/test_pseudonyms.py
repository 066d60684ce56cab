import re

from pyspark.sql import functions as F

from taxilens.llm import pseudonyms
from tests.llm.rows import documents, odd_texts

#: Made up for the test; no value belongs to anybody.
VALUES = {
    "email": ["ann.07@mail.example.com", "b@x.example"],
    "phone": ["+1 (206) 555-0123", "206-555-0123"],
    "card": ["4539578763621486", "4539 5787 6362 1486"],
    "ip": ["10.2.30.4", "255.255.0.1"],
    "date": ["1999-02-28", "31/12/2001", "12/31/2001"],
    "ssn": ["123-45-6789"],
}


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub(r"\d", "9", text))


def luhn(number: str) -> bool:
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_change_within_their_format_and_stay_linked(spark):
    values = [v for kind in VALUES.values() for v in kind]
    texts = [f"see {v}, {v} end" for v in values] + [f"({v})" for v in values]
    rows = sorted(pseudonyms.pseudonymise(documents(spark, texts), "k").collect())
    for i, v in enumerate(values):
        first, second = re.fullmatch("see (.*), (.*) end", rows[i].text).groups()
        assert first == second != v and rows[i].n_replaced == 2 and rows[i + len(values)].text == f"({first})"
        if v not in VALUES["ip"]:
            assert shape(first) == shape(v)
    new = dict(zip(values, (re.fullmatch(r"\((.*)\)", r.text)[1] for r in rows[len(values) :])))
    assert all(luhn(new[c]) for c in VALUES["card"])
    assert new["4539 5787 6362 1486"].replace(" ", "") == new["4539578763621486"]
    assert all(int(p) < 256 for ip in VALUES["ip"] for p in new[ip].split("."))
    other = pseudonyms.pseudonymise(documents(spark, values), "another key").collect()
    assert not {r.text for r in other} & set(new.values())


def test_unvalidated_numbers_and_odd_rows_stay(spark):
    texts = odd_texts() + ["1234567890123456", "999.1.1.1", "2023-13-45", "version 1.2.3", "12345"]
    rows = pseudonyms.pseudonymise(documents(spark, texts), "k").collect()
    assert {r.doc_id: (r.text, r.n_replaced) for r in rows} == {i: (t, 0) for i, t in enumerate(texts)}


def test_permutations_are_one_to_one_and_can_be_undone(spark):
    n = spark.range(30 * 70).select(pseudonyms.permute_number(F.col("id"), (30, 70), "k").alias("n"))
    assert {r.n for r in n.collect()} == set(range(30 * 70))
    words = spark.range(1000).select(F.concat(F.lit("aZ-"), F.format_string("%03d", "id")).alias("w"))
    there = words.withColumn("new", pseudonyms.permute_text(F.col("w"), "k"))
    back = there.withColumn("old", pseudonyms.permute_text(F.col("new"), "k", back=True)).collect()
    assert all(r.old == r.w for r in back) and len({r.new for r in back}) == 1000
