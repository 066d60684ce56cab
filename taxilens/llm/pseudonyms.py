"""Format-preserving pseudonyms for personal data in texts, with built-in functions only.

Each value is permuted by a keyed Feistel network within its own format: digits stay digits, letters letters,
separators stay where they are, card numbers keep a valid check digit, dates and addresses stay valid. The same value
gets the same pseudonym everywhere, so it still links documents; without the key it can't be turned back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.storage import free_names

#: What counts as personal data; the first kind that matches a place wins.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "date": r"(?<![\d/-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})(?![\d/-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w])",
}
_ANY = "|".join(PATTERNS.values())
_ROUNDS = 6
#: Days from 1900-01-01 to 2100-01-02, as a product of two numbers for the two halves of the network.
_DATE_HALVES = (319, 229)
_FIRST_DAY = "1900-01-01"


def _hash(key: str, round_: int, value: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}|{round_}|"), value.cast("string")), 256)


def _shift(text: Column, digest: Column, back: bool) -> Column:
    """Move each digit and ASCII letter on within its kind, by the digest's bytes."""

    def move(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(digest, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        by = -by if back else by
        code = F.ascii(c)
        within = lambda first, n: F.char(F.pmod(code - first + by, F.lit(n)) + first)
        return (
            F.when(c.between("0", "9"), within(48, 10))
            .when(c.between("a", "z"), within(97, 26))
            .when(c.between("A", "Z"), within(65, 26))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, ""), move), "")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def permute_text(text: Column, key: str, back: bool = False) -> Column:
    """Keyed permutation of the texts of one format; ``back`` undoes it."""
    half = F.floor(F.length(text) / 2).cast("int")
    state = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def round_(i: int):
        if i % 2:
            return lambda s: F.struct(s["a"].alias("a"), _shift(s["b"], _hash(key, i, s["a"]), back).alias("b"))
        return lambda s: F.struct(_shift(s["a"], _hash(key, i, s["b"]), back).alias("a"), s["b"].alias("b"))

    for i in reversed(range(_ROUNDS)) if back else range(_ROUNDS):
        state = _let(state, round_(i))
    return _let(state, lambda s: F.concat(s["a"], s["b"]))


def permute_number(number: Column, halves: tuple[int, int], key: str) -> Column:
    """Keyed permutation of the numbers from 0 to the product of ``halves``, that excluded."""
    state = F.struct(F.floor(number / halves[1]).alias("a"), F.pmod(number, F.lit(halves[1])).cast("long").alias("b"))

    def round_(i: int):
        one, other = ("b", "a") if i % 2 else ("a", "b")

        def step(s: Column) -> Column:
            by = F.conv(F.substring(_hash(key, i, s[other]), 1, 12), 16, 10).cast("long")
            moved = F.pmod(s[one] + by, F.lit(halves[i % 2])).cast("long")
            return F.struct(*[(moved if c == one else s[c]).alias(c) for c in "ab"])

        return step

    for i in range(_ROUNDS):
        state = _let(state, round_(i))
    return _let(state, lambda s: s["a"] * halves[1] + s["b"])


def _passes_luhn(number: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(number, "[ -]", ""))


def _card(value: Column, key: str) -> Column:
    """Permute all digits but the last, set that to pass the check again, and put separators back in their places."""
    bare = F.regexp_replace(value, "[ -]", "")
    with_check = lambda body: F.filter(
        F.transform(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.concat(body, d)), _passes_luhn
    )[0]
    place = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[ -]", ""))
    spaced = lambda new: F.array_join(
        F.transform(F.split(value, ""), lambda c, i: F.when(c.isin(" ", "-"), c).otherwise(F.substring(new, place(i), F.lit(1)))), ""
    )
    body = permute_text(F.substring(bare, F.lit(1), F.length(bare) - 1), key + "card")
    return F.when(_passes_luhn(value), _let(_let(body, with_check), spaced)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    slashes = value.contains("/")
    form = lambda day, f: F.date_format(day, f)
    # Month first only where the day can't be.
    day = F.coalesce(*[F.try_to_timestamp(value, F.lit(f)).cast("date") for f in ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")])
    number = F.datediff(day, F.lit(_FIRST_DAY).cast("date"))
    known = number.between(0, _DATE_HALVES[0] * _DATE_HALVES[1] - 1)
    new = lambda n: F.date_add(F.lit(_FIRST_DAY).cast("date"), n.cast("int"))
    month_first = F.try_to_timestamp(value, F.lit("dd/MM/yyyy")).isNull()
    moved = _let(
        permute_number(number.cast("long"), _DATE_HALVES, key + "date"),
        lambda n: F.when(~slashes, form(new(n), "yyyy-MM-dd"))
        .when(month_first, form(new(n), "MM/dd/yyyy"))
        .otherwise(form(new(n), "dd/MM/yyyy")),
    )
    return F.when(known, moved).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    octet = lambda n, shift: F.pmod(F.shiftright(n, shift), F.lit(256)).cast("string")
    moved = _let(
        permute_number(number, (65536, 65536), key + "ip"), lambda n: F.concat_ws(".", *[octet(n, s) for s in (24, 16, 8, 0)])
    )
    return F.when(F.forall(parts, lambda p: p < 256), moved).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself if it doesn't pass its kind's validation."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    at = F.instr(value, "@")
    prefix = F.regexp_extract(value, r"^\+\d{1,3}[ .-]?", 0)
    rest = F.substring(value, F.length(prefix) + 1, F.length(value))
    return (
        F.when(at > 0, F.concat(permute_text(F.substring(value, F.lit(1), at - 1), key + "email"), F.substring(value, at, F.length(value))))
        .when(is_a("ip"), _ip(value, key))
        .when(is_a("date"), _date(value, key))
        .when(is_a("phone"), F.concat(prefix, permute_text(rest, key + "phone")))
        .when(is_a("ssn"), permute_text(value, key + "ssn"))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced, and the number of replaced values in ``n_replaced``.

    Null and empty texts stay as they are, with 0. An input column ``n_replaced`` is replaced. E-mail addresses keep
    their domain and phone numbers their country code. Card numbers must pass the Luhn check, dates lie in 1900 to
    2099, and addresses have valid parts; other digits are left alone.
    """
    text = F.col(text_col)
    found, new = free_names(docs, "_found", "_new")
    return (
        # Most texts hold neither a digit nor an @, which is quickly seen.
        docs.withColumn(found, F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))))
        .withColumn(new, F.when(F.size(found) > 0, F.transform(found, lambda v: pseudonym(v, key))))
        .withColumn("n_replaced", F.coalesce(F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x)), F.lit(0)))
        .withColumn(
            text_col,
            F.when(
                F.size(found) > 0,
                F.array_join(F.zip_with(F.split(text, _ANY, -1), new, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), ""),
            ).otherwise(text),
        )
        .withColumn("n_replaced", F.greatest("n_replaced", F.lit(0)))
        .drop(found, new)
    )
