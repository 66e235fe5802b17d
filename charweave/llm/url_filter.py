"""Judge page URLs by host rules and by a list of blocked URLs.

Host rules are few and become one column expression.  The blocked list may hold
any number of URLs, so it is searched in two steps: a blocked Bloom filter built
from the list lets only possible hits through, and an exact hash join with the
list removes the false positives.  Pages that the filter turns away are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charweave.session import broadcast_if_small, broadcast_limit

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters that do not change what a URL shows.
TRACKING_PARAMETER = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"
# A block of the Bloom filter has four 64-bit words; every URL sets two bits in each.
WORDS = 4
URLS_PER_BLOCK = 20
BYTES_PER_BLOCK = 8 * (WORDS + 2)


class HostRule(NamedTuple):
    """Applies to ``host``, all its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page; null where there is no ``://``.

    Scheme, ``www.``, default ports, trailing slashes, fragment and tracking
    parameters are dropped, and the other parameters are sorted.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(
        F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER))
    )
    text = F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))
    return F.when(url.contains("://"), text)


def first_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _bits(key: Column) -> list[Column]:
    """The bits that a URL sets in each word of its block."""
    h = F.xxhash64(key, F.lit(1))

    def bit(i: int) -> Column:
        place = F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks).cast("long"))


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter as a table: ``block`` and its words ``word0`` to ``word3``.  ``keys`` has a column ``key``."""
    bits = keys.select(_block(F.col("key"), blocks).alias("block"), *[b.alias(f"word{i}") for i, b in enumerate(_bits(F.col("key")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"word{i}").alias(f"word{i}") for i in range(WORDS)])


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[HostRule] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    listed_col: str = "url",
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``listed`` and ``verdict``.

    The longest fitting rule decides; without one, a page is blocked if its
    canonical URL equals that of a ``listed`` URL.  Null URLs and URLs without
    ``://`` have an empty host and path and are never listed.  Repeated pages give
    repeated rows; null and repeated list entries count once.  Other columns of
    both tables are ignored.  An empty list blocks nothing.
    """
    url = F.col(url_col)
    judged = pages.select(
        F.col(id_col),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("key"),
    ).withColumn("_rule", first_rule(F.col("host"), F.col("path"), rules))
    keys = listed.select(canonical_url(F.col(listed_col)).alias("key")).where("key is not null").distinct()
    blocks = max(1, -(-keys.count() // URLS_PER_BLOCK))
    bloom = bloom_blocks(keys, blocks)
    if blocks * BYTES_PER_BLOCK <= broadcast_limit(pages.sparkSession):
        bloom = F.broadcast(bloom)
    probed = judged.withColumn(
        "block", F.coalesce(_block(F.col("key"), blocks), F.lit(-1).cast("long"))
    ).join(bloom, "block", "left")
    present = F.lit(True)
    for i, bits in enumerate(_bits(F.col("key"))):
        present = present & (F.col(f"word{i}").bitwiseAND(bits) == bits)
    possible = F.coalesce(present & F.col("key").isNotNull(), F.lit(False))
    columns = [id_col, "host", "path", "key", "_rule"]
    absent = probed.where(~possible).select(*columns, F.lit(False).alias("listed"))
    hits = (
        probed.where(possible)
        .select(*columns)
        .join(broadcast_if_small(keys.withColumn("listed", F.lit(True))), "key", "left")
        .select(*columns, F.coalesce("listed", F.lit(False)).alias("listed"))
    )
    return absent.unionByName(hits).select(
        id_col,
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
        "listed",
    )
