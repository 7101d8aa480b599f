"""URL filtering by site rules and a list of blocked pages.

Everything runs in DataFrame expressions. The list is turned into a blocked
Bloom filter: a table of 512-bit blocks, each key setting one bit in each of
the eight words of a single block. Pages whose bits are all set may be listed;
only these go on to an exact join with the list.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

WORDS = 8
KEYS_PER_BLOCK = 32
MAX_BROADCAST_BLOCKS = 1 << 19


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://`` or for null."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits a page, and its verdict; null if none fits.

    A rule ``site/path`` fits the site and its subdomains where the page's
    path starts with the rule's.
    """
    found = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, rules[rule]).otherwise(verdict)
    return found, verdict


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, ``www.``,
    fragment, tracking parameters or final slash. Null and malformed URLs
    give an empty string."""
    host, path = url_parts(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)="))), "&")
    page = F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))
    return F.when(host == "", "").when(kept != "", F.concat(page, F.lit("?"), kept)).otherwise(page)


def _place(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """Block of a key and its bit in each word of the block."""
    bits = F.xxhash64(key, F.lit("bits"))
    return F.pmod(F.xxhash64(key), F.lit(blocks)), [
        F.call_function("shiftleft", F.lit(1).cast("long"),
                        F.shiftrightunsigned(bits, 6 * word).bitwiseAND(63).cast("int")) for word in range(WORDS)]


def bloom_blocks(listed: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter's blocks that have a bit set: ``(_block, _w0, ..., _w7)``."""
    block, bits = _place(F.col(key), blocks)
    return listed.select(block.alias("_block"), *[b.alias(f"_w{i}") for i, b in enumerate(bits)]) \
        .groupBy("_block").agg(*[F.bit_or(f"_w{i}").alias(f"_w{i}") for i in range(WORDS)])


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    A fitting rule decides. Other pages are blocked if ``blocked`` lists their
    canonical URL in its column ``url``, and allowed otherwise. Repeated and
    null entries of the list do not matter; every page comes back once.
    """
    listed = blocked.select(canonical_url(F.col("url")).alias("_key")).where("_key != ''").distinct()
    blocks = listed.count() // KEYS_PER_BLOCK + 1
    table = bloom_blocks(listed, "_key", blocks)
    if blocks <= MAX_BROADCAST_BLOCKS:
        table = F.broadcast(table)

    host, path = url_parts(F.col(url_col))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, host.alias("host"), path.alias("path")) \
        .withColumns({"rule": rule, "verdict": verdict})
    out = [*kept, "host", "path", "rule", "verdict"]
    block, bits = _place(F.col("_key"), blocks)
    probed = judged.where("rule is null").withColumn("_key", canonical_url(F.col(url_col))) \
        .withColumn("_block", block).join(table, "_block", "left")
    possible = F.lit(True)
    for i, bit in enumerate(bits):
        possible = possible & (F.coalesce(F.col(f"_w{i}"), F.lit(0)).bitwiseAND(bit) != 0)
    probed = probed.withColumn("_possible", possible)
    exact = probed.where("_possible").join(listed.withColumn("_listed", F.lit(True)).hint("shuffle_hash"),
                                           "_key", "left")
    return (judged.where("rule is not null").select(*out)
            .unionByName(probed.where("not _possible").withColumn("verdict", F.lit("allow")).select(*out))
            .unionByName(exact.withColumn("verdict", F.when(F.col("_listed"), "block").otherwise("allow"))
                         .select(*out)))
