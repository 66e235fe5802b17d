"""Replace personal data by pseudonyms of the same format.

Numbers, addresses and dates are first validated, then permuted with a secret key among
all values of their format: a card number becomes another valid card number, a date
another date.  The permutation is a Feistel network, so equal values get equal
pseudonyms in every document, different values different ones, and whoever holds the
key can take it back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charweave.sources.tables import read_table

# For trying things out only: whoever knows the key can undo the pseudonyms.
EXAMPLE_KEY = b"charweave"
ROUNDS = 10
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()
CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX_CLASSES = ("0123456789abcdef", "0123456789ABCDEF")

SECRET_NAME = r"(?i:token|secret|password|passwd|api_?key)\s*[=:]"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": SECRET_NAME + r"\s*[\"']?[A-Za-z0-9_+/-]{16,}",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-])",
    "phone": r"(?<![\w(])(?:\+\d{1,3}[ .-]?)?\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?!\d)",
    "card": r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
}
FOUND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# Every match of the patterns holds one of these.
HINT = re.compile(r"[0-9@]|" + SECRET_NAME)


def permute(value: int, size: int, key: bytes, tweak: str = "", back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``back`` inverts it.

    A Feistel network permutes the cells of the smallest rectangle that holds ``size``
    cells; cells beyond ``size`` are permuted again until one below it comes out.
    """
    wide = isqrt(max(size - 1, 0)) + 1
    high = -(-size // wide)

    def mix(step: int, half: int) -> int:
        digest = hashlib.blake2b(f"{tweak}|{size}|{step}|{half}".encode(), key=key, digest_size=32)
        return int.from_bytes(digest.digest(), "big")

    while True:
        a, b = divmod(value, wide)
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if step % 2:
                b = (b + sign * mix(step, a)) % wide
            else:
                a = (a + sign * mix(step, b)) % high
        value = a * wide + b
        if value < size:
            return value


def permute_letters(text: str, classes: tuple[str, ...], key: bytes, tweak: str, back: bool = False) -> str:
    """Permute the characters that belong to one of ``classes``, each within its class; keep the others."""
    value, size, places = 0, 1, []
    for i, c in enumerate(text):
        if known := next((k for k in classes if c in k), None):
            value, size = value * len(known) + known.index(c), size * len(known)
            places.append((i, known))
    # Values of different length or layout are permuted apart.
    layout = "".join(str(classes.index(k)) for _, k in places)
    value = permute(value, size, key, f"{tweak}{layout}", back)
    out = list(text)
    for i, known in reversed(places):
        value, at = divmod(value, len(known))
        out[i] = known[at]
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = permute_letters(digits[:-1], CLASSES[:1], key, "card", back)
    new = iter(body + luhn_digit(body))
    return re.sub(r"\d", lambda _: next(new), text)


def _ip(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or text != ".".join(map(str, parts)):
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(text: str, key: bytes, back: bool) -> str | None:
    order = "ymd" if text[4] == "-" else "mdy" if text[2] == "/" else "dmy"
    numbers = re.split(r"\D", text)
    part = dict(zip(order, map(int, numbers), strict=True))
    try:
        day = date(part["y"], part["m"], part["d"]).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    new = date.fromordinal(permute(day, DAYS, key, "date", back) + FIRST_DAY)
    part = {"y": f"{new.year:04}", "m": f"{new.month:02}", "d": f"{new.day:02}"}
    return text[4 if order == "ymd" else 2].join(part[p] for p in order)


def _phone(text: str, key: bytes, back: bool) -> str:
    # The country code stays.
    code = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text)[0]
    return code + permute_letters(text[len(code) :], CLASSES[:1], key, "phone", back)


def _email(text: str, key: bytes, back: bool) -> str:
    # Case does not matter in an address, so its spellings stay linked.
    name, _, domain = text.partition("@")
    new = permute_letters(name.lower(), CLASSES, key, "email" + domain.lower(), back)
    return (new.upper() if name.isupper() else new) + "@" + domain


def _secret(text: str, key: bytes, back: bool) -> str:
    value = re.search(r"[A-Za-z0-9_+/-]+$", text)[0]
    classes = next(((k,) for k in HEX_CLASSES if set(value) <= set(k)), CLASSES)
    return text[: len(text) - len(value)] + permute_letters(value, classes, key, "secret", back)


REPLACE: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "email": _email, "secret": _secret, "ip": _ip, "date": _date, "phone": _phone, "card": _card,
}


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, dict[str, int]]:
    """The text with its personal data replaced, and how many of each kind were."""
    counts: dict[str, int] = {}

    @lru_cache(maxsize=1000)
    def new(kind: str, value: str) -> str | None:
        return REPLACE[kind](value, key, back)

    def replace(found: re.Match) -> str:
        value = new(found.lastgroup, found[0])
        if value is None:
            return found[0]
        counts[found.lastgroup] = counts.get(found.lastgroup, 0) + 1
        return value

    if not HINT.search(text):
        return text, counts
    lines = text.split("\n")
    return "\n".join(FOUND.sub(replace, line) if HINT.search(line) else line for line in lines), counts


def pseudonymised(text: Column, key: bytes) -> Column:
    """A struct of the new ``text`` and ``replaced``, a map of kinds to counts.

    Null stays null, with an empty map; texts without personal data stay as they are.
    """

    @F.pandas_udf("text string, kinds array<string>, counts array<int>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, {}) if t is None else pseudonymise(t, key) for t in texts]
        return pd.DataFrame(
            {
                "text": pd.Series([t for t, _ in rows], dtype=object),
                "kinds": [list(c) for _, c in rows],
                "counts": [list(c.values()) for _, c in rows],
            }
        )

    return replace(text)


def pseudonymise_documents(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with its text pseudonymised and a column ``replaced`` (kind to count), which takes
    the place of any column of that name."""
    done = docs.withColumn("_new", pseudonymised(F.col(text_col), key))
    return (
        done.withColumn(text_col, F.col("_new.text"))
        .withColumn("replaced", F.map_from_arrays("_new.kinds", "_new.counts"))
        .drop("_new")
    )


def private_documents(spark: SparkSession, data_dir: str, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise_documents(docs, key)
