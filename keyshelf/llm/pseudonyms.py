"""Format-preserving pseudonyms for personal data in texts, made by keyed Feistel networks.

Card numbers, bank accounts, phone numbers, social security numbers, network addresses, e-mail names, dates
and access secrets are replaced by values of the same format. Each replacement is a keyed permutation of its
format, so equal values get equal pseudonyms in every document, and different values stay different.
Numbers and dates are validated first; what does not validate is left alone. All of it is built from
Spark's own functions.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.corpus import read_table

# Only single characters repeat without bound: Java's matcher would run out of stack on long repeats of groups.
EMAIL = r"[\w.%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
HEX = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = rf"(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}}"
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}|0[1-9](?:(?:[ .-]\d{2}){4}|\d{8})"
CARD = r"\d(?:[ -]?\d){12,18}"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}"
LABEL = r"(?i:password|passwd|token|secret|api[_-]?key) {0,2}[=:] {0,2}[\"']?"
# A time may follow a date, as in 2026-01-31T04:05.
FORMATTED = (
    rf"{EMAIL}|(?:{ACCOUNT}|{LONG_ADDRESS}|{DATE}|{ADDRESS}|{SOCIAL}|{PHONE}|{CARD})(?:(?![\w-]|\.\d)|(?=T\d\d:))|{ACCESS_KEY}"
)
# A short value behind a label can be the start of a card number or an address, which keeps its own format.
SECRET = LABEL + rf"(?:(?=[0-9A-Za-z+/_-]{{8}})|(?!{FORMATTED}))[0-9A-Za-z+/_!@#$%^*~.-]*[0-9A-Za-z+/_-]"
ANY = rf"(?<![\w.%+-])(?:{FORMATTED}|{SECRET})"
HINT = r"[0-9@=:]"

ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX_DIGITS = ("0123456789abcdef",)
FIRST_DAY, DAYS = "1900-01-01", (319, 229)  # 73,051 days from 1900 to 2099, of which 319 * 229 are permuted
DATE_FORMATS = (("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "MM/dd/yyyy"))
LATE_DAYS = (250, 177)  # the 44,250 dates from 1900-01-13 to 2100-01-13 whose day of the month is above 12


def number_from(key: str, *parts: Column) -> Column:
    """A keyed number from 0 to 2^60 - 1 for the given parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def shifted(text: Column, other: Column, turn: Column, key: str, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """Every letter and digit moved within its own alphabet by an amount that `other` and the key give."""

    def move(char: Column, at: Column, other: Column) -> Column:
        by, out = number_from(key, turn, at, other), char
        for alphabet in alphabets:
            place = F.instr(F.lit(alphabet), char)
            moved = F.substring(F.lit(alphabet), F.pmod(place - 1 + by, F.lit(len(alphabet))).cast("int") + 1, F.lit(1))
            out = F.when(place > 0, moved).otherwise(out)
        return out

    # A long half is hashed once and not again for every character.
    short = F.array(F.when(F.length(other) > 64, F.sha2(other, 256)).otherwise(other))
    return F.transform(short, lambda o: F.array_join(F.transform(characters(text), lambda c, at: move(c, at, o)), ""))[0]


def permuted(text: Column, key: str, turns: int = 8, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """A Feistel network over the two halves of a string; letters stay letters and digits digits."""
    half = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    swap = lambda x, turn: F.struct(x["b"].alias("a"), shifted(x["a"], x["b"], turn, key, alphabets).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(turns)), halves, swap, lambda x: F.concat(x["a"], x["b"]))


def permuted_number(number: Column, sizes: tuple[int, int], key: str, turns: int = 8) -> Column:
    """A Feistel network over (quotient, remainder), for numbers from 0 to the product of `sizes` - 1."""
    pair = F.struct(F.floor(number / sizes[1]).cast("long").alias("a"), F.pmod(number, F.lit(sizes[1])).cast("long").alias("b"))

    def turn(x: Column, at: Column) -> Column:
        a = F.when(at % 2 == 0, F.pmod(x["a"] + number_from(key, at, x["b"]), F.lit(sizes[0]))).otherwise(x["a"])
        b = F.when(at % 2 == 1, F.pmod(x["b"] + number_from(key, at, x["a"]), F.lit(sizes[1]))).otherwise(x["b"])
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(turns)), pair, turn, lambda x: x["a"] * sizes[1] + x["b"])


def refilled(value: Column, digits: Column) -> Column:
    """`value` with its digits, and letters if `digits` has any, replaced in turn; separators are kept."""
    seen = lambda at: F.length(F.regexp_replace(F.substring(value, F.lit(1), at + 1), "[^0-9A-Z]", ""))
    put = lambda char, at: F.when(char.rlike("[0-9A-Z]"), F.substring(digits, seen(at), F.lit(1))).otherwise(char)
    return F.array_join(F.transform(characters(value), put), "")


def card_pseudonym(value: Column, key: str) -> Column:
    """First digit kept, the others permuted, and a check digit that makes the number valid again."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.concat(F.substring(digits, 1, 1), permuted(F.substring(digits, F.lit(2), F.length(digits) - 2), key))
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))
    return F.when(F.call_function("luhn_check", digits), refilled(value, F.concat(body, check[0].cast("string")))).otherwise(value)


def remainder(text: Column) -> Column:
    """A number modulo 97 in which letters stand for 10 to 35."""

    def add(total: Column, char: Column) -> Column:
        letter = (total * 100 + F.ascii(char) - 55) % 97
        return F.when(char.between("0", "9"), (total * 10 + F.ascii(char) - 48) % 97).otherwise(letter).cast("long")

    return F.aggregate(characters(text), F.lit(0).cast("long"), add)


def account_pseudonym(value: Column, key: str) -> Column:
    """An international account number of the same country, with check digits that fit."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
    valid = remainder(F.concat(account, F.substring(plain, 1, 4))) == 1

    def checked(new: Column) -> Column:
        check = F.lpad((98 - remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
        return refilled(value, F.concat(country, check, new))

    return F.when(valid, F.transform(F.array(permuted(account, key)), checked)[0]).otherwise(value)


def address_pseudonym(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    new = permuted_number(number, (1 << 16, 1 << 16), key)
    octets = F.concat_ws(".", *(F.shiftright(new, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)))
    return F.when(F.forall(parts, lambda p: p < 256), octets).otherwise(value)


def day_first_pseudonym(value: Column, key: str) -> Column:
    """A dd/MM/yyyy date that no one can read month first, replaced by another such date."""
    first = F.lit(FIRST_DAY).cast("date")
    start = lambda month: F.datediff(F.add_months(first, month), first) - 12 * month  # late days before a month
    day = F.try_to_timestamp(value, F.lit("dd/MM/yyyy")).cast("date")
    month = (F.year(day) - 1900) * 12 + F.month(day) - 1
    rank = start(month) + F.dayofmonth(day) - 13
    late = (F.dayofmonth(day) > 12) & rank.between(0, LATE_DAYS[0] * LATE_DAYS[1] - 1)

    def dated(new: Column) -> Column:
        near = F.floor(new * 2400 / start(F.lit(2400))).cast("int")
        month = F.array_max(F.filter(F.sequence(F.greatest(near - 1, F.lit(0)), near + 1), lambda m: start(m) <= new))
        return F.date_format(F.date_add(F.add_months(first, month), (new - start(month) + 12).cast("int")), "dd/MM/yyyy")

    return F.when(late, F.transform(F.array(permuted_number(rank, LATE_DAYS, key)), dated)[0]).otherwise(value)


def date_pseudonym(value: Column, key: str) -> Column:
    out = F.when(F.contains(value, F.lit("/")), day_first_pseudonym(value, key)).otherwise(value)
    for mark, form in DATE_FORMATS:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(day, DAYS, key).cast("int")), form)
        out = F.when(F.contains(value, F.lit(mark)) & day.between(0, DAYS[0] * DAYS[1] - 1), new).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one matched value."""
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    name = F.substring_index(value, "@", 1)
    digits = F.regexp_replace(value, "[^0-9]", "")
    label = F.regexp_extract(value, f"^{LABEL}", 0)
    kept = (
        F.when(value.startswith("+"), F.length(F.regexp_extract(value, r"^\+(\d{1,3}?)(?=[ .(-])", 1)))
        .when(value.startswith("0"), 1).otherwise(0)
    )
    phone = F.concat(F.substring(digits, F.lit(1), kept), permuted(F.substring(digits, kept + 1, F.length(digits)), key))
    return (
        F.when(is_a(EMAIL), F.concat(permuted(name, key), F.substring(value, F.length(name) + 1, F.length(value))))
        .when(is_a(DATE), date_pseudonym(value, key))
        .when(is_a(ACCOUNT), account_pseudonym(value, key))
        .when(is_a(LONG_ADDRESS), permuted(F.lower(value), key, alphabets=HEX_DIGITS))
        .when(is_a(ADDRESS), address_pseudonym(value, key))
        .when(is_a(SOCIAL), refilled(value, permuted(digits, key)))
        .when(is_a(CARD) & F.call_function("luhn_check", digits), card_pseudonym(value, key))
        .when(is_a(PHONE), refilled(value, phone))
        .when(is_a(CARD), value)
        .when(is_a(ACCESS_KEY), F.concat(F.lit("AKIA"), permuted(F.substring(value, F.lit(5), F.length(value)), key)))
        .otherwise(F.concat(label, permuted(F.substring(value, F.length(label) + 1, F.length(value)), key)))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_pseudonyms") -> DataFrame:
    """`docs` with personal data in `text_col` replaced, and the number of replacements.

    A null text stays null with 0 replacements. The count takes the place of a column with its name. Whoever
    has the key can recompute pseudonyms, so keep it out of logs and shared plans.
    """
    text = F.col(f"`{text_col}`")
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    found = F.coalesce(found, F.array().cast("array<string>"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), found.alias("found"))
    text = F.col("row").getField(text_col)
    rows = rows.withColumn("new", F.transform("found", lambda v: pseudonym(v, key)))
    pieces = F.zip_with(F.split(text, ANY, -1), F.col("new"), lambda gap, v: F.concat(gap, F.coalesce(v, F.lit(""))))
    replaced = F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(text)
    fields = [replaced.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c != count_col]
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return rows.select(*fields, F.when(F.size("found") > 0, changed).otherwise(0).alias(count_col))


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms.

    The key comes from PSEUDONYM_KEY. Without it every run draws its own, so its pseudonyms cannot be reversed.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))
