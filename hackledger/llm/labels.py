"""Labelled rows for fitting: which documents are held out, and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of ids kept for evaluation: CRC-32 of the id as text, modulo 5, is 0. A null id counts as ''."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled ids outside the held-out fold, as ``doc_id``, ``text`` and ``label``.

    Ids are taken in a fixed pseudo-random order, so reruns use the same rows.
    A label other than 0 or 1 is ignored; an id labelled twice takes the
    larger label; a null text is empty. The picked ids are at most ``limit``
    rows of two numbers, which bounds the broadcast.
    """
    picked = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id")
