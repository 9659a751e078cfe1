"""Packed token ids as fixed-width matrix rows for training.

Every sequence is one row of an id matrix: its pieces' ids side by side,
padded to the full length. With it come the cumulative lengths of its
segments, from which attention can be kept inside documents, and the position
ids, which start again at 0 with each segment. A document cut into pieces can
be put together again from ``doc_ids``, ``pieces`` and the segment lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.llm.packing import SEQUENCE, default_tokenizer, id_type, pack, token_pieces
from hackledger.session import materialize
from hackledger.sources.tables import read_table


def id_matrix(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """One row for each sequence of ``size`` ids.

    ``ids`` holds little-endian 16-bit numbers (32-bit for vocabularies that
    need them), padded with 0 after the last segment; ``cu_seqlens`` starts
    with 0 and ends with the number of ids in use; ``position_ids`` has one
    number for each id in use; ``doc_ids`` and ``pieces`` name the segments.
    Null and empty texts are segments of one end id. Rows with a null id are
    packed like others. An empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as f:
        dtype = id_type(f.read())
    width = int(dtype[-1])
    placed = pack(materialize(token_pieces(docs, tokenizer, dtype, size), "token-ids"), size)
    # A sequence has at most `size` segments, so a group is bounded.
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))).alias("parts")
    return placed.groupBy("sequence_id").agg(parts).select(
        "sequence_id",
        F.expr(f"rpad(aggregate(parts, X'', (ids, p) -> concat(ids, p.ids)), {size * width}, X'00')").alias("ids"),
        F.expr("concat(transform(parts, p -> p.offset), array(element_at(parts, -1).offset + element_at(parts, -1).length))")
        .cast("array<int>").alias("cu_seqlens"),
        F.expr("flatten(transform(parts, p -> sequence(0, cast(p.length as int) - 1)))").alias("position_ids"),
        F.expr("transform(parts, p -> p.doc_id)").alias("doc_ids"), F.expr("transform(parts, p -> p.piece)").alias("pieces"))


def write_id_matrix(docs: DataFrame, tokenizer: str, path: str, size: int = SEQUENCE) -> None:
    """Write the id matrix as ZSTD-compressed Parquet files to a new folder."""
    id_matrix(docs, tokenizer, size).write.option("compression", "zstd").parquet(path)


def run_id_matrix(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Id matrix of all documents of the folder."""
    return id_matrix(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())
