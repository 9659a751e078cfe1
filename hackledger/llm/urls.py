"""Allow and block rules for page URLs.

A rule names a host and the start of a path; it covers the host's subdomains
too, and the longest fitting rule decides. The rules' keys (host followed by
path) go into a blocked Bloom filter: each key sets three bits of one 64-bit
block. A URL has one possible key for each shape of rule, that is for each
pair of a number of host labels and a path length that occurs in the list.
Those keys are tested against the filter first, and the few that pass are
joined exactly with the rules, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.sources.tables import read_table

#: Verdict, host and path of the crawl's standing rules.
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

#: Up to this many rules are sent to every executor; a longer list is joined by shuffling.
BROADCAST_RULES = 100_000


def url_host(url: Column) -> Column:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; '' for null or no ``://``."""
    host = F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path: from the end of the host up to ``?``, ``#`` or the end; '' for null or no ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: str, blocks: int) -> str:
    return f"pmod(xxhash64({key}), {blocks})"


def _mask(key: str) -> str:
    """The three bits that a key sets in its block."""
    h = f"xxhash64({key}, 1)"
    return " | ".join(f"shiftleft(1L, cast(shiftright({h}, {s}) & 63 as int))" for s in (0, 6, 12))


def bloom_filter(keys: DataFrame, blocks: int) -> str:
    """Blocked Bloom filter of the column ``key``: 16 hexadecimal digits for each of ``blocks`` 64-bit blocks."""
    spark = keys.sparkSession
    words = keys.groupBy(F.expr(_block("key", blocks)).alias("id")).agg(F.expr(f"bit_or({_mask('key')})").alias("word"))
    every = spark.range(blocks).join(words, "id", "left").select("id", F.expr("coalesce(word, 0L)").alias("word"))
    digits = F.expr("array_join(transform(sort_array(collect_list(struct(id, word))), b -> lpad(hex(b.word), 16, '0')), '')")
    return every.agg(digits.alias("digits")).first()["digits"]


def url_verdicts(pages: DataFrame, rules: DataFrame, blocks: int = 1024, otherwise: str = "allow") -> DataFrame:
    """Judge every page's URL: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` (lower case) and ``path`` ('' covers
    the whole host). A URL that no rule fits has a null rule and the verdict
    ``otherwise``; so has a null URL. An empty page table gives no rows. A rule listed twice counts once, with
    the larger verdict. Of the pages only ``page_id`` and ``url`` are read;
    repeated rows give repeated results. ``blocks`` (8 bytes each) sets how
    few false positives reach the join, never the result.
    """
    keyed = (rules.where("host is not null").groupBy(F.concat("host", F.coalesce("path", F.lit(""))).alias("key"))
             .agg(F.max("verdict").alias("verdict"), F.first("host").alias("rule_host")))
    shapes = [tuple(r) for r in keyed.select(
        F.size(F.split("rule_host", "[.]")), F.length("key") - F.length("rule_host")).distinct().collect()]
    bloom = bloom_filter(keyed, blocks)
    possible = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
                for labels, length in sorted(shapes)] or [F.lit(None).cast("string")]
    word = f"cast(conv(substring(bloom, cast({_block('k', blocks)} * 16 + 1 as int), 16), 16, -10) as bigint)"
    passing = F.expr(f"filter(keys, k -> k is not null and ({word} & ({_mask('k')})) = ({_mask('k')}))")
    # Rows without a possible hit get a key that matches no rule and differs by row, so the join stays even.
    nothing = F.concat(F.lit("?"), F.col("row").cast("string"))
    rows = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         F.monotonically_increasing_id().alias("row"))
            .withColumn("keys", F.array_distinct(F.array(*possible))).withColumn("bloom", F.lit(bloom))
            .withColumn("keys", passing).drop("bloom")
            .withColumn("key", F.explode_outer("keys")).withColumn("key", F.coalesce("key", nothing)))
    listed = keyed.select("key", "verdict")
    # Most URLs may fit one rule, so pages are shuffled by rule only for lists too long to send around.
    listed = F.broadcast(listed) if keyed.count() <= BROADCAST_RULES else listed
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("key"), "key", "verdict")))
    return (rows.join(listed, "key", "left")
            .groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
            .select("page_id", "host", "path", F.col("best.key").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the standing crawl rules on every page of the folder."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    return url_verdicts(read_table(spark, folder, "pages"), rules)
