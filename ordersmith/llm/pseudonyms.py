"""Replace personal data by format-preserving pseudonyms.

Card numbers, telephone and social-security numbers, e-mail and IP addresses,
dates and access keys are found and validated. A keyed Feistel network then
permutes each within its own format: digits stay digits, letters stay letters
of the same case, a card number keeps a valid check digit, a date stays a date.
Equal values get equal pseudonyms in every document, and different ones differ.

Everything is built-in SQL functions on the text column: no shuffle, no Python.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
LONG = r"[0-9](?:[ -]?[0-9]){12,18}"
#: What each kind looks like in a text; the first that fits wins.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "address": rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?[0-9])",
    "date": r"(?<![0-9-])[0-9]{4}-[01][0-9]-[0-3][0-9](?![0-9-])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": rf"(?<![0-9+]){LONG}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{3,4}(?![0-9])",
    "key": r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|(?=[a-f]{0,15}[0-9])[0-9a-f]{16,128})(?![A-Za-z0-9])",
}
#: How card numbers are written next to other numbers: in groups of four or more digits, of which the last may be shorter.
GROUPED = r"^[0-9]{4,}(?:[ -][0-9]{4,})*(?:[ -][0-9]{1,3})?$"
CARD_DIGITS = (16, 15, 19, 18, 17, 14, 13)  # the likeliest first
ROUNDS = 4
#: Dates move within their 400 years, 0001-0400 to 9601-9999. These have 189 * 773 days, the last ones 93 * 1567.
CYCLE, LAST_CYCLE = 146_097, 24
CYCLE_SIZES, LAST_SIZES = (189, 773), (93, 1567)


def _noise(key: str, number: int, half: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the round and one half of a value."""
    return F.sha2(F.concat(F.lit(f"{key}/{number}/"), half.cast("string")), 256)


def _shifted(half: Column, noise: Column) -> Column:
    """Move every letter and digit on within its alphabet by what the noise says for its place."""

    def move(letter: Column, place: Column) -> Column:
        step = F.conv(F.substr(noise, place % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(letter)

        def within(low: int, size: int) -> Column:
            return F.char((code - low + step) % size + low)

        return (
            F.when(letter.between("0", "9"), within(48, 10))
            .when(letter.between("a", "z"), within(97, 26))
            .when(letter.between("A", "Z"), within(65, 26))
            .otherwise(letter)
        )

    return F.array_join(F.transform(F.split(half, ""), move), "")


def permuted(value: Column, key: str) -> Column:
    """Feistel network over a text's letters and digits; its length and all other characters stay."""
    middle = F.floor(F.length(value) / 2).cast("int")
    state = F.struct(F.substr(value, F.lit(1), middle).alias("x"), F.substr(value, middle + 1).alias("y"))

    def turn(state: Column, number: Column) -> Column:
        noise = F.sha2(F.concat(F.lit(key), number.cast("string"), F.lit("/"), state["y"]), 256)
        return F.struct(state["y"].alias("x"), _shifted(state["x"], noise).alias("y"))

    turns = F.array(*map(F.lit, range(1, ROUNDS + 1)))
    return F.aggregate(turns, state, turn, lambda s: F.concat(s["x"], s["y"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _written_as(digits: Column, value: Column) -> Column:
    """``digits`` with the blanks, hyphens and brackets that stand between those of ``value``."""

    def fill(known: Column) -> Column:
        def place_digit(letter: Column, place: Column) -> Column:
            number = F.length(_digits(F.substr(value, F.lit(1), place + 1)))
            return F.when(letter.between("0", "9"), F.substr(known, number, F.lit(1))).otherwise(letter)

        return F.array_join(F.transform(F.split(value, ""), place_digit), "")

    return F.transform(F.array(digits), fill)[0]  # so that the digits are computed once, not for each place


def _numbers_permuted(left: Column, right: Column, sizes: tuple[int, int], key: str) -> tuple[Column, Column]:
    """Feistel network over pairs of numbers below the two sizes."""
    for number in range(ROUNDS // 2):
        for side in (0, 1):
            other = right if side == 0 else left
            step = F.conv(F.substr(_noise(key, 2 * number + side, other), F.lit(1), F.lit(12)), 16, 10).cast("long")
            if side == 0:
                left = (left + step) % sizes[0]
            else:
                right = (right + step) % sizes[1]
    return left, right


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a number's digits; a valid card number's is a multiple of ten."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _valid(value: Column) -> Column:
    return _check_sum(F.regexp_replace(value, "[^0-9]", "")) % 10 == 0


def _cards(text: Column) -> Column:
    """The card numbers with a valid check digit in a text, the likeliest first.

    Other digits may stand next to a card number, such as its expiry date, so
    every run of whole groups of digits is tried that has the length of one.
    Runs in unusual groups only count if no other digits stand next to them.
    """
    found = []
    for digits in CARD_DIGITS:
        run = rf"([0-9](?:[ -]?[0-9]){{{digits - 1}}})"
        grouped = F.regexp_extract_all(text, F.lit(rf"(?<![0-9+])(?={run}(?![0-9]))"), F.lit(1))
        found.append(F.filter(grouped, lambda value: value.rlike(GROUPED)))
    alone = rf"(?<![0-9+])(?<![0-9][ -]){LONG}(?![ -]?[0-9])"
    found.append(F.regexp_extract_all(text, F.lit(alone), F.lit(0)))
    return F.filter(F.array_distinct(F.concat(*found)), _valid)


def _any(cards: Column) -> Column:
    """Pattern of all personal data in a text that has these card numbers."""
    before, after = [], []
    for kind, pattern in PATTERNS.items():
        if kind != "card":
            (after if kind in ("phone", "key") else before).append(pattern)
    own = F.concat(F.lit("(?<![0-9+])(?:"), F.array_join(cards, "|"), F.lit(")(?![0-9])|"))
    own = F.when(F.size(cards) > 0, own).otherwise("")
    return F.concat(F.lit("|".join(before) + "|"), own, F.lit("|".join(after)))


def _card(value: Column, key: str) -> Column:
    """A card number with a valid check digit, however it is written; other long numbers stay."""
    digits = _digits(value)
    body = permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    rest = _check_sum(F.concat(body, F.lit("0"))) % 10
    return F.when(_valid(value), _written_as(F.concat(body, ((10 - rest) % 10).cast("string")), value)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """A real date from the year 1 on, moved within its 400 years; other values stay."""
    start = F.lit("0001-01-01").cast("date")
    days = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), start)
    day = F.pmod(days, F.lit(CYCLE))

    def moved(sizes: tuple[int, int]) -> Column:
        left, right = _numbers_permuted(F.floor(day / sizes[1]), day % sizes[1], sizes, key)
        return F.date_format(F.date_add(start, (days - day + left * sizes[1] + right).cast("int")), "yyyy-MM-dd")

    return F.when(days >= LAST_CYCLE * CYCLE, moved(LAST_SIZES)).when(days >= 0, moved(CYCLE_SIZES)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    left, right = _numbers_permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536), key)
    return F.concat_ws(".", F.floor(left / 256), left % 256, F.floor(right / 256), right % 256)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that one of ``PATTERNS`` fits."""
    is_a = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}[ .-]", 0)
    number = F.substr(value, F.length(country) + 1)
    at = F.instr(value, "@")
    return (
        F.when(is_a["email"], F.concat(permuted(F.substr(value, F.lit(1), at - 1), key), F.substr(value, at)))
        .when(is_a["address"], _address(value, key))
        .when(is_a["date"], _date(value, key))
        .when(is_a["social"], permuted(value, key))
        .when(is_a["card"], _card(value, key))
        .when(is_a["phone"], F.concat(country, _written_as(permuted(_digits(number), key), number)))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), permuted(F.substr(value, F.lit(5)), key)))
        .otherwise(permuted(value, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms for the personal data in its whole texts, and ``n_replaced``, their number.

    The same key gives the same pseudonyms. Values that only look like personal
    data, such as long numbers without a valid check digit, stay. A null text
    stays null, with none replaced.
    """
    split = docs.withColumn("__private", F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False)))
    long_number = F.col("__private") & F.col("text").rlike(PATTERNS["card"])
    split = split.withColumn("__cards", F.when(long_number, _cards(F.col("text"))).otherwise(F.array().cast("array<string>")))
    split = split.withColumn("__any", _any(F.col("__cards")))
    found = F.when(F.col("__private"), F.regexp_extract_all("text", F.col("__any"), F.lit(0)))
    split = split.withColumn("__found", found)
    some = F.col("__private") & (F.size("__found") > 0)
    new = F.transform("__found", lambda value: pseudonym(value, key))
    split = split.withColumn("__new", F.when(some, new)).withColumn("__between", F.when(some, F.split("text", F.col("__any"), -1)))
    joined = F.array_join(F.zip_with("__between", "__new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip(F.col("__found").alias("a"), F.col("__new").alias("b")), lambda p: p["a"] != p["b"]))
    columns = [F.when(some, joined).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_replaced"]
    return split.select(*columns, F.when(some, changed).otherwise(0).cast("long").alias("n_replaced"))


def pseudonymous_documents_query(spark, tables_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by linked pseudonyms.

    The key is the setting ``spark.ordersmith.pseudonymKey``; without it, each run draws a key that nobody keeps."""
    key = spark.conf.get("spark.ordersmith.pseudonymKey", None) or secrets.token_hex(16)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pseudonymise(docs.select("doc_id", "text"), key)
