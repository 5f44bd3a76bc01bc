"""Format-preserving pseudonyms for personal data.

E-mail addresses, phone numbers, card numbers, network addresses and dates are
validated, ranked within their format, permuted there by a keyed Feistel network and
written back in the same layout. A value thus gets the same pseudonym
wherever it occurs, different values get different ones, and text lengths stay.
"""

from __future__ import annotations

import logging
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.llm.matches import replace_matches

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}"
PHONE = r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?:\.(?!$|[^0-9])|(?![0-9]|\.[0-9]))){4}"
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9][./][01][0-9][./](?:19|20)[0-9]{2}|[01][0-9]/[0-3][0-9]/(?:19|20)[0-9]{2})(?![0-9])"
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
INTERNATIONAL = rf"\+[1-9](?:(?:(?: ?\(|\) ?|[ ./-])(?!{PHONE}|{ADDRESS}|{DATE}|{CARD}))?[0-9]){{6,14}}(?![0-9])"
"""Phone numbers of 7 to 15 digits after a +, up to the next number that has a format of its own."""
PATTERN = "|".join((EMAIL, PHONE, INTERNATIONAL, ADDRESS, DATE, CARD))

COUNTRY = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
"""Country codes at the start of international phone numbers; they stay."""

LETTERS, BASE_26 = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdefghijklmnop"
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)
"""Dates move within 1900 to 2099, which has 17 * 4297 days."""


def feistel(rank: Column, low: Column, high: Column, key: str, kind: str) -> Column:
    """Permute ``rank`` within 0 to ``low * high - 1``; all are longs, and each key and kind permutes differently."""

    def keyed(turn: Column, side: str, value: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), low, high, turn, F.lit(side), value), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def turn(state: Column, k: Column) -> Column:
        left = (state["left"] + keyed(k, "l", state["right"], low)) % low
        return F.struct(left.alias("left"), ((state["right"] + keyed(k, "r", left, high)) % high).alias("right"))

    start = F.struct(F.floor(rank / high).cast("long").alias("left"), (rank % high).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(5)), start, turn, lambda s: s["left"] * high + s["right"])


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _run(text: Column, base: int, key: str) -> Column:
    """A pseudonym of the same length for a run of at most 12 letters (base 26) or 18 digits (base 10)."""
    size = F.length(text)
    low, high = (F.pow(F.lit(base), half).cast("long") for half in (F.floor(size / 2), F.ceil(size / 2)))
    digits = F.translate(F.lower(text), LETTERS, BASE_26) if base == 26 else text
    moved = feistel(F.conv(digits, base, 10).cast("long"), low, high, key, f"base {base}")
    padded = F.lpad(F.lower(F.conv(moved.cast("string"), 10, base)), size, F.lit("0"))
    return F.translate(padded, BASE_26, LETTERS) if base == 26 else padded


def _in_layout(original: Column, digits: Column) -> Column:
    """``original`` with its digits replaced, in order, by ``digits``."""

    def at(k: Column) -> Column:
        char = F.substring(original, k, F.lit(1))
        before = F.length(F.regexp_replace(F.substring(original, F.lit(1), k), "[^0-9]", ""))
        return F.when(char.rlike("[0-9]"), F.substring(digits, before, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(original)), at), "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a match of ``PATTERN``; a value that fails its format's check stays."""
    digits = F.regexp_replace(value, "[^0-9]", "")

    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    renamed = replace_matches(name, "[A-Za-z]{1,12}|[0-9]{1,12}", lambda x: F.when(x.rlike("[0-9]"), _run(x, 10, key)).otherwise(_run(x, 26, key)))

    country = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise(F.substring(digits, F.lit(1), F.length(digits) - 10))
    phone = _in_layout(value, F.concat(country, _run(F.substring(digits, F.length(country) + 1, F.length(digits)), 10, key)))

    octets = [F.element_at(F.split(value, r"\."), k) for k in range(1, 5)]
    least = [F.element_at(F.array(*map(_long, (0, 10, 100))), F.length(x)) for x in octets]
    sizes = [F.element_at(F.array(*map(_long, (10, 90, 156))), F.length(x)) for x in octets]
    past = [x.cast("long") - first for x, first in zip(octets, least, strict=True)]
    near, far = sizes[0] * sizes[1], sizes[2] * sizes[3]
    held = F.array(feistel((past[0] * sizes[1] + past[1]) * far + past[2] * sizes[3] + past[3], near, far, key, "address"))
    back = [F.floor(held[0] / far / sizes[1]), F.floor(held[0] / far) % sizes[1], F.floor(held[0] % far / sizes[3]), held[0] % far % sizes[3]]
    address = F.concat_ws(".", *((x + first).cast("long") for x, first in zip(back, least, strict=True)))

    first_day = F.lit(FIRST_DAY).cast("date")

    def moved(rank: Column) -> Column:
        return feistel(rank, *map(_long, DAYS), key, "date")

    def late(rank: Column, _: Column) -> Column:
        return F.when(F.dayofmonth(F.date_add(first_day, rank.cast("int"))) > 12, rank).otherwise(moved(rank))

    def dated(layout: str) -> Column:
        rank = moved(F.date_diff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), first_day).cast("long"))
        if layout == "MM/dd/yyyy":  # such dates have days over 12, and so must their pseudonyms, to differ from those of day-first dates
            rank = F.aggregate(F.sequence(F.lit(1), F.lit(60)), rank, late)
        return F.date_format(F.date_add(first_day, rank.cast("int")), layout)

    size = F.length(digits) - 1
    low, high = (F.pow(F.lit(10), half).cast("long") for half in (F.floor(size / 2), F.ceil(size / 2)))
    body = F.lpad(feistel(F.substring(digits, F.lit(1), size).cast("long"), low, high, key, "card").cast("string"), size, F.lit("0"))
    checked = F.transform(F.array(body), lambda b: F.concat(b, F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(b, d.cast("string"))))[0].cast("string")))[0]

    return (
        F.when(value.contains("@"), F.concat(renamed, F.lit("@"), host))
        .when(value.rlike(f"^(?:{DATE})$"), F.when(value.contains("-"), dated("yyyy-MM-dd")).when(value.contains("/"), F.coalesce(dated("dd/MM/yyyy"), dated("MM/dd/yyyy"))).otherwise(dated("dd.MM.yyyy")))
        .when(value.rlike(f"^(?:{ADDRESS})$"), address)
        .when(value.startswith("+") | value.rlike(f"^(?:{PHONE})$"), phone)
        .when(F.call_function("luhn_check", digits), _in_layout(value, checked))
    )


def session_key(spark: SparkSession) -> str:
    """The secret key ``spark.dumpworks.pii.key``. If unset, a random one, under which pseudonyms are equal within one run only."""
    key = spark.conf.get("spark.dumpworks.pii.key", None)
    if not key:
        logging.getLogger(__name__).warning("spark.dumpworks.pii.key is not set: pseudonyms of this run will not match those of others")
    return key or token_hex(32)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all other columns and all rows stay.

    Numbers that fail their check (Luhn, calendar, octets over 255) are not
    personal data and stay, as do phone numbers that have neither separators nor a
    leading +. Dates with slashes are read day first if possible, else month first. Null and empty texts stay as they are.
    """
    return docs.withColumn(text_col, replace_matches(F.col(text_col), PATTERN, lambda x: pseudonym(x, key)))
