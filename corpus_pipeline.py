"""Cleaning and packing a text corpus, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what is left of
``docs``; the folder holds the tables that a stage learns from. ``run``
writes every stage's result to the shared checkpoint folder and reads it
back as the next one's input. A document is identified by its ``doc_id``.
Other columns may have any name and travel along unread; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hackledger.llm.exact import duplicate_groups
from hackledger.llm.mixture import mixed_documents
from hackledger.llm.packing import default_tokenizer, packed_documents
from hackledger.llm.simhash import near_duplicates
from hackledger.llm.toxicity import fit_toxicity, toxicity
from hackledger.session import Rounds
from hackledger.sources.tables import read_table


def _keep(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``key`` is in the one column of ``kept``, one for each key.

    Texts are shuffled once, by key. The keys grow with the corpus, so they are never broadcast.
    """
    kept = kept.toDF("kept_key").hint("merge")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"))
    rows = rows.join(kept, rows["key"] == kept["kept_key"], "left_semi")
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("number", number).where("number = 1").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects. Null and empty texts stay, and so do repeated rows."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity(model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts; null texts equal empty ones.

    Rows that repeat an id and its text become one; rows that share only the id are judged apart.
    """
    kept = duplicate_groups(docs).where("kept").select(F.concat_ws(":", "text_sha256", "doc_id"))
    return _keep(docs, F.concat_ws(":", F.sha2(F.coalesce("text", F.lit("")), 256), "doc_id"), kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-equal texts.

    A null id is smaller than any other. Texts without words, null ones
    included, are near-equal. Rows that share an id are judged apart.
    """
    mark = F.xxhash64(F.coalesce("text", F.lit("")))
    groups = near_duplicates(docs.select(F.struct("doc_id", mark.alias("mark")).alias("doc_id"), "text"), shingle=3, distance=2)
    return _keep(docs, F.concat_ws(":", mark, "doc_id"), groups.select(F.concat_ws(":", "component_id.mark", "component_id.doc_id")).distinct())


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources meet their target weights; a document drawn twice is there twice.

    A null source is a source of its own. Documents without words are always drawn once.
    """
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mix and place every piece in a sequence. A null or empty text is one end id."""
    return packed_documents(docs, default_tokenizer())


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_copies), ("near dedup", drop_near_copies),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; a stage's result is removed once the next one is written."""
    docs, results = read_table(spark, folder, "documents"), Rounds(spark, "corpus")
    for _, stage in STAGES:
        docs = results.put(stage(spark, docs, folder))
    return docs
