"""Finding test passages in a corpus.

Test texts are cut into windows of consecutive words, and documents are
searched for all windows at once in the manner of Wu and Manber. A table of
shifts says, for the two words at the end of the current place, how far the
next window can be at least, so most words are never looked at. Where the
shift is 0, the hash of the words there selects the windows of one bucket, and
comparing them word by word confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.llm.words import word_blocks
from hackledger.sources.tables import read_table

WINDOW = 10
#: Bytes of test texts that are searched for in one pass; a worker needs about 30 times as much memory.
PASS_BYTES = 4_000_000
Words = list[bytes]


class WindowSearch:
    """Search for all windows of ``length`` words in texts that each belong to a named item."""

    def __init__(self, length: int, texts: Sequence[tuple[str, Words]]):
        self.length, self.block = length, min(2, length)
        self.mask = (1 << (8 * sum(len(words) for _, words in texts)).bit_length()) - 1
        self.shifts = bytearray([length - self.block + 1]) * (self.mask + 1)
        self.buckets: dict[int, list[tuple[Words, set[str]]]] = {}
        for item, words in texts:
            for end in range(self.block, len(words) + 1):
                # From the window's length on, some window ends at every word.
                at = hash(tuple(words[end - self.block:end])) & self.mask
                self.shifts[at] = min(self.shifts[at], max(0, length - end))
            for end in range(length, len(words) + 1):
                window = words[end - length:end]
                bucket = self.buckets.setdefault(hash(tuple(window)), [])
                items = next((items for known, items in bucket if known == window), None)
                if items is None:
                    bucket.append((window, items := set()))
                items.add(item)

    def find(self, words: Words) -> Iterator[tuple[int, set[str]]]:
        """End of every occurrence of a window, with the items that hold it."""
        end, shifts, mask, block = self.length, self.shifts, self.mask, self.block
        while end <= len(words):
            shift = shifts[hash(tuple(words[end - block:end])) & mask]
            if not shift:
                here = words[end - self.length:end]
                for window, items in self.buckets.get(hash(tuple(here)), ()):
                    if window == here:
                        yield end, items
            end += shift or 1


def window_searches(texts: Sequence[tuple[str, bytes]], window: int) -> list[WindowSearch]:
    """Searches for the windows of all texts. A text of fewer words is one window, so each such length has its own search."""
    by_length: dict[int, list[tuple[str, Words]]] = {}
    for item, text in texts:
        words = [w for block in word_blocks(text) for w in block]
        if words:
            by_length.setdefault(min(window, len(words)), []).append((item, words))
    return [WindowSearch(length, found) for length, found in by_length.items()]


_ready: dict[str, list[WindowSearch]] = {}


def _searches(key: str, texts: Sequence[tuple[str, bytes]], window: int) -> list[WindowSearch]:
    """The searches of one pass, which a worker keeps between its tasks."""
    if key not in _ready:
        _ready.clear()
        _ready[key] = window_searches(texts, window)
    return _ready[key]


def text_passages(text: bytes, searches: Sequence[WindowSearch]) -> tuple[int, list[int], list[int], list[str]]:
    """Number of words, starts and ends of the stretches that windows cover, and the items found."""
    total, before, starts, ends, found = 0, [], [], [], set()
    longest = max((s.length for s in searches), default=1)
    reach = [-1] * len(searches)
    for words in word_blocks(text):
        for i, search in enumerate(searches):
            held = before[max(0, len(before) - search.length + 1):]
            seen: set[int] = set()
            for end, items in search.find(held + words):
                end += total - len(held)
                if id(items) not in seen:
                    seen.add(id(items))
                    found |= items
                if reach[i] >= 0 and end - search.length <= ends[reach[i]]:
                    ends[reach[i]] = end
                else:
                    reach[i] = len(ends)
                    starts.append(end - search.length)
                    ends.append(end)
        total += len(words)
        before = (before + words)[-longest:]
    return total, starts, ends, list(found)


def find_passages(docs: DataFrame, tests: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Search whole documents for every run of ``window`` words of the test texts.

    Returns for every row ``doc_id``, ``n_words``, ``spans`` (``start`` and
    ``end`` in words, which may overlap) and ``items`` (ids as text, without
    repeats). A test text with fewer words counts as one window. Null and
    empty texts have no words; a test text without an id counts under an empty
    one, and tests that share an id are one item. Test texts are searched for
    in as many passes over the documents as their size asks for, so what
    travels to the tasks is bounded unless a single test text is larger. Of the
    tables only ``doc_id``, ``item_id`` and ``text`` are read.
    """
    given = tests.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text"))
    passes = max(1, -(-(given.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_bytes))
    results = []
    for n in range(passes):
        part = given.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n).distinct()
        results.append(_one_pass(docs, [(r["item"], bytes(r["text"])) for r in part.collect()], window))
    if passes == 1:
        return results[0].drop("digest")
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    # Equal rows find equal passages, so each is merged once and then repeated.
    merged = every.groupBy("doc_id", "digest", "n_words").agg(
        F.count("*").alias("copies"), F.array_distinct(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    copy = F.explode(F.sequence(F.lit(1), (F.col("copies") / passes).cast("int")))
    return merged.select("doc_id", "n_words", "spans", "items", copy.alias("copy")).drop("copy")


def _one_pass(docs: DataFrame, texts: list[tuple[str, bytes]], window: int) -> DataFrame:
    key = uuid4().hex

    def search(column: pd.Series) -> pd.DataFrame:
        searches = _searches(key, texts, window)
        return pd.DataFrame([text_passages(t, searches) for t in column], columns=["n_words", "starts", "ends", "items"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    found = F.pandas_udf(search, "n_words long, starts array<long>, ends array<long>, items array<string>")(text)
    return docs.select("doc_id", F.sha2(text, 256).alias("digest"), found.alias("f")).select(
        "doc_id", "digest", "f.n_words", F.arrays_zip(F.col("f.starts").alias("start"), F.col("f.ends").alias("end")).alias("spans"),
        "f.items")


def contamination(docs: DataFrame, tests: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document is test material: words hit, items found, a digest of their ids, and a verdict."""
    merged = """aggregate(array_sort(spans), named_struct('n', 0L, 'reach', 0L),
        (a, s) -> named_struct('n', a.n + greatest(0L, s.end - greatest(s.start, a.reach)), 'reach', greatest(a.reach, s.end)), a -> a.n)"""
    return find_passages(docs, tests, window).select(
        "doc_id", "n_words", F.expr(merged).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of the folder."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
