"""Personal data replaced by pseudonyms of the same format, equal values by equal ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROUNDS = 6
#: Days from 1900-01-01 that dates are permuted within: 250 * 292 of them, to the end of 2099.
FIRST_DAY, DAY_ROWS, DAY_COLUMNS = "1900-01-01", 250, 292

#: Possessive (++), and never from within a name on, so that a text without spaces is read only once.
EMAIL = (r"(?<![A-Za-z0-9._%+\-])(?=[._%+\-]*+[A-Za-z0-9])[A-Za-z0-9._%+\-]++"
         r"@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++")
KEY = r"AKIA[A-Z0-9]{16}"
SECRET = r"(?i:password|passwd|token|secret|api_key) ?[=:] ?\"?[A-Za-z0-9+/_\-]{8,}"
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
PHONE = r"(?:\+\d{1,3}[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}"
#: Card numbers as they are written, the longest first: a group of three may belong to the number or follow it.
CARDS = [r"\d{4}(?:[ \-]\d{4}){3}[ \-]\d{3}",
         r"\d{13,19}|\d{4}(?:[ \-]\d{4}){3}|\d{4}[ \-]\d{6}[ \-]\d{4,5}|\d{4}(?:[ \-]\d{3}){3}|\d{6}[ \-]\d{13}"]
BEFORE, AFTER = r"(?<![\w.])", r"(?![\w]|\.\d)"
PATTERN = rf"{EMAIL}|\b{KEY}\b|\b{SECRET}|{BEFORE}(?:{ADDRESS}|{DATE}|{SOCIAL}){AFTER}|(?<!\w){PHONE}(?!\w)"


def _digest(key: str | Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _noise(key: str | Column, *parts: Column) -> Column:
    """A keyed random number (60 bits), as for a round and what the other half holds."""
    return F.conv(F.substring(_digest(key, *parts), 1, 15), 16, 10).cast("long")


def _turned(half: Column, other: Column, number: Column, key: str) -> Column:
    """``half`` with each letter and digit moved on within its own alphabet, by the other half's noise."""
    def moved(char: Column, place: Column, seed: Column) -> Column:
        by, out = _noise(seed, place), char
        for letters in (DIGITS, LOWER, UPPER):
            at = F.instr(F.lit(letters), char) - 1
            to = F.pmod(at + by, F.lit(len(letters))).cast("int")
            out = F.when((at >= 0) & (char != ""), F.substring(F.lit(letters), to + 1, F.lit(1))).otherwise(out)
        return out
    # An array of one digest, so that a long half is hashed once and not for every character.
    seeds = F.array(_digest(key, number, other))
    return F.element_at(F.transform(seeds, lambda seed: F.array_join(
        F.transform(F.split(half, ""), lambda char, place: moved(char, place, seed)), "")), 1)


def _feistel(text: Column, key: str) -> Column:
    """Keyed permutation of all strings with letters and digits in the same places as ``text``."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("l"), F.substring(text, half + 1, F.char_length(text)).alias("r"))

    def step(s: Column, n: Column) -> Column:
        return F.struct(F.when(n % 2 == 0, _turned(s["l"], s["r"], n, key)).otherwise(s["l"]).alias("l"),
                        F.when(n % 2 == 1, _turned(s["r"], s["l"], n, key)).otherwise(s["r"]).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: F.concat(s["l"], s["r"]))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit counts once."""
    def value(char: Column, place: Column) -> Column:
        digit = char.cast("int") * (1 + place % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))


def _pattern(text: Column) -> Column:
    """``PATTERN`` and the valid card numbers of ``text``.

    Numbers are tried from every group of digits on, so that one standing next to a card number
    can't hide it. Only those with a right check digit are looked for in the text.
    """
    tried = F.concat(*[F.regexp_extract_all(text, F.lit(f"{BEFORE}(?=({card}){AFTER})"), F.lit(1)) for card in CARDS])
    valid = F.array_distinct(F.filter(tried, lambda c: _luhn_sum(F.regexp_replace(c, "[^0-9]", "")) % 10 == 0))
    cards = F.concat(F.lit(f"{PATTERN}|{BEFORE}(?=\\d)(?:"), F.array_join(valid, "|"), F.lit(f"){AFTER}"))
    return F.when(F.size(valid) > 0, cards).otherwise(F.lit(PATTERN))


def _refilled(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced by ``digits`` in turn."""
    def put(s: Column, char: Column) -> Column:
        digit = char.rlike("[0-9]")
        return F.struct(F.concat(s["text"], F.when(digit, F.substring(digits, s["at"], F.lit(1))).otherwise(char)).alias("text"),
                        F.when(digit, s["at"] + 1).otherwise(s["at"]).alias("at"))
    return F.aggregate(F.split(pattern, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), put, lambda s: s["text"])


def _numbered(number: Column, rows: int, columns: int, key: str) -> Column:
    """Keyed permutation of the numbers below ``rows * columns``."""
    start = F.struct(F.floor(number / columns).cast("long").alias("l"), F.pmod(number, F.lit(columns)).cast("long").alias("r"))

    def step(s: Column, n: Column) -> Column:
        return F.struct(
            F.when(n % 2 == 0, F.pmod(s["l"] + _noise(key, n, s["r"]), F.lit(rows))).otherwise(s["l"]).cast("long").alias("l"),
            F.when(n % 2 == 1, F.pmod(s["r"] + _noise(key, n, s["l"]), F.lit(columns))).otherwise(s["r"]).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["l"] * columns + s["r"])


def _day(value: Column, key: str) -> Column:
    """Keyed permutation of the days from ``FIRST_DAY`` on."""
    number = F.datediff(value, F.lit(FIRST_DAY).cast("date"))
    return F.date_add(F.lit(FIRST_DAY).cast("date"), _numbered(number, DAY_ROWS, DAY_COLUMNS, key).cast("int"))


def _social(digits: Column, key: str) -> Column:
    """Keyed permutation of the valid social security numbers: areas 001 to 899 without 666, no part all zero."""
    area, group, serial = (F.substring(digits, at, n).cast("long") for at, n in ((1, 3), (4, 2), (6, 4)))
    row = area - F.when(area > 666, 2).otherwise(1)
    mixed = F.array(_numbered((row * 99 + group - 1) * 9999 + serial - 1, 898, 99 * 9999, key))

    def written(number: Column) -> Column:
        row = F.floor(number / (99 * 9999))
        parts = (row + F.when(row >= 665, 2).otherwise(1), F.floor(number / 9999) % 99 + 1, number % 9999 + 1)
        return F.concat(*[F.lpad(p.cast("string"), n, "0") for p, n in zip(parts, (3, 2, 4))])
    return F.element_at(F.transform(mixed, written), 1)


def kind_of(value: Column) -> Column:
    """What a match of ``PATTERN`` is, after validation; null for numbers that only look alike."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    day = F.coalesce(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")), F.try_to_timestamp(value, F.lit("dd/MM/yyyy"))).cast("date")
    in_range = day.between(F.lit(FIRST_DAY).cast("date"), F.date_add(F.lit(FIRST_DAY).cast("date"), DAY_ROWS * DAY_COLUMNS - 1))
    return (F.when(value.contains("@"), "email")
            .when(value.rlike(f"^(?:{KEY}|{SECRET})$"), "secret")
            .when(value.rlike(f"^{ADDRESS}$"), F.when(~F.exists(F.split(value, r"\."), lambda x: x.cast("int") > 255), F.lit("address")))
            .when(value.rlike(f"^(?:{DATE})$"), F.when(in_range, F.lit("date")))
            .when(value.rlike(f"^{SOCIAL}$"), F.when(~value.rlike("^(?:000|666|9)|-00-|-0000$"), F.lit("social")))
            .when(value.rlike(f"^{PHONE}$"), "phone")
            .when(_luhn_sum(digits) % 10 == 0, "card"))


def pseudonym(value: Column, key: str) -> Column:
    """The value's pseudonym, in its own format and valid like it; unvalidated numbers stay."""
    digits, kind = F.regexp_replace(value, "[^0-9]", ""), kind_of(value)
    start = F.char_length(F.regexp_extract(value, r"^[._%+\-]*", 0))
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    name = F.substring(local, start + 1, F.char_length(local))
    head = F.regexp_extract(value, r"^(?:AKIA|[A-Za-z_]+ ?[=:] ?\"?)", 0)
    body = _feistel(F.substring(digits, F.lit(1), F.char_length(digits) - 1), key)
    check = F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda x: F.lpad(F.conv(x, 10, 2), 8, "0")), "")
    mixed = _bits(octets, key)
    iso = value.rlike("^....-")
    day = _day(F.coalesce(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")), F.try_to_timestamp(value, F.lit("dd/MM/yyyy"))).cast("date"), key)
    prefix = F.regexp_extract(value, r"^\+\d{1,3}[ .\-]?", 0)
    number = F.substring(value, F.char_length(prefix) + 1, F.char_length(value))
    return (F.when(kind == "email", F.concat(F.substring(value, F.lit(1), start), _feistel(name, key), F.lit("@"), domain))
            .when(kind == "secret", F.concat(head, _feistel(F.substring(value, F.char_length(head) + 1, F.char_length(value)), key)))
            .when(kind == "address", mixed)
            .when(kind == "date", F.when(iso, F.date_format(day, "yyyy-MM-dd")).otherwise(F.date_format(day, "dd/MM/yyyy")))
            .when(kind == "card", _refilled(value, F.concat(body, check)))
            .when(kind == "phone", F.concat(prefix, _refilled(number, _feistel(F.regexp_replace(number, "[^0-9]", ""), key))))
            .when(kind == "social", _refilled(value, _social(digits, key)))
            .otherwise(value))


def _bits(bits: Column, key: str) -> Column:
    """Keyed permutation of a network address, given as 32 binary digits and returned with dots."""
    start = F.struct(F.conv(F.substring(bits, 1, 16), 2, 10).cast("long").alias("l"),
                     F.conv(F.substring(bits, 17, 16), 2, 10).cast("long").alias("r"))

    def step(s: Column, n: Column) -> Column:
        return F.struct(s["r"].alias("l"), F.pmod(s["l"] + _noise(key, n, s["r"]), F.lit(65536)).cast("long").alias("r"))

    def dotted(s: Column) -> Column:
        return F.concat_ws(".", *[F.floor(s[h] / 256).cast("string") if up else (s[h] % 256).cast("string")
                                  for h in ("l", "r") for up in (True, False)])
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, dotted)


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, text with pseudonyms, n_values and kinds.

    E-mail addresses, network addresses, dates, phone, card and social security numbers and access
    keys are found in whole texts. Numbers and dates must be valid (check digits, octets, calendar).
    Each value is permuted within its format by a Feistel network under ``key``, so equal values get
    equal pseudonyms in every document and different ones stay different. ``kinds`` lists what was
    found, sorted and joined by commas. A null text stays null, with 0 values. An empty table gives
    no rows.
    """
    text = F.col("text")
    found = F.regexp_extract_all(text, F.col("pattern"), F.lit(0))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("pattern", _pattern(text))
            .withColumn("found", F.coalesce(found, F.array().cast("array<string>"))))
    kinds = F.filter(F.transform("found", kind_of), lambda k: k.isNotNull())
    pieces = F.arrays_zip(F.split(text, F.col("pattern"), -1).alias("gap"), F.transform("found", lambda v: pseudonym(v, key)).alias("new"))
    rebuilt = F.array_join(F.transform(pieces, lambda p: F.concat(F.coalesce(p["gap"], F.lit("")), F.coalesce(p["new"], F.lit("")))), "")
    return rows.select(F.col("id").alias(id_col), F.when(F.size("found") > 0, rebuilt).otherwise(text).alias("text"),
                       F.size(kinds).alias("n_values"), F.array_join(F.sort_array(F.array_distinct(kinds)), ",").alias("kinds"))
