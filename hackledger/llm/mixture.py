"""Mixing text sources to target weights.

Every source is cut into up to a fixed number of blocks by a hash of its
documents. A source's target (its weighted share of all words) says how often
each of its blocks is drawn: full passes over the source, then a part of its
blocks in random order until the target is met. The drawn blocks are dealt to
output shards by a splitting tree: a node's block quotas, one for each
source, are split between its two halves by an exact multivariate
hypergeometric draw, so that every shard is a fair random sample of the whole
mix and every quota is kept to the block. Each shard then takes its own range
of each source's permuted blocks, and its documents are shuffled inside it.

All steps but two passes over the documents work on the block table, whose
size is the number of sources times ``BLOCKS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hackledger.session import materialize
from hackledger.sources.tables import read_table

BLOCKS = 1024
#: Up to this many rows of the block table are sent to every executor; a larger one is joined by shuffling.
BROADCAST_ROWS = 200_000
#: Words that one output shard holds at most, as far as blocks allow (about 300 MB of text).
SHARD_WORDS = 50_000_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def block_of(seed: int) -> Column:
    """Block of a document inside its source, from its id and length."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.length("text")), F.lit(BLOCKS)).cast("int")


def _let(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def hypergeometric(pool: str, marked: str, draws: str, uniform: str) -> str:
    """SQL for a hypergeometric variate: how many of ``draws`` items from ``pool`` fall on the ``marked`` ones.

    Inverts the distribution at ``uniform`` (0 to 1). Chances follow from
    their neighbours' ratios over nine standard deviations around the mode,
    so no factorials are needed.
    """
    ratio = "ln(cast(p.q - k + 1 as double) * (p.d - k + 1) / (cast(k as double) * (p.n - p.q - p.d + k)))"
    logs = (f"if(w.b > w.a, aggregate(sequence(w.a + 1, greatest(w.b, w.a + 1)), array(0D), "
            f"(l, k) -> concat(l, array(element_at(l, -1) + {ratio}))), array(0D))")
    count = ("aggregate(c, named_struct('sum', 0D, 'n', 0L), (s, x) -> named_struct('sum', s.sum + x, "
             "'n', s.n + if(s.sum + x < p.u * aggregate(c, 0D, (t, y) -> t + y), 1L, 0L))).n")
    chances = _let("array_max(l)", "top", "transform(l, x -> exp(x - top))")
    body = _let(logs, "l", _let(chances, "c", f"least(w.b, w.a + {count})"))
    spread = "cast(9 * sqrt(p.d * (cast(p.q as double) / p.n) * (1 - cast(p.q as double) / p.n)) + 9 as bigint)"
    mode = "cast((p.d + 1D) * (p.q + 1D) / (p.n + 2D) as bigint)"
    window = (f"named_struct('a', greatest(0L, p.d + p.q - p.n, {mode} - {spread}), "
              f"'b', least(p.d, p.q, {mode} + {spread}))")
    params = f"named_struct('n', {pool}, 'q', {marked}, 'd', {draws}, 'u', {uniform})"
    return f"if({pool} = 0, 0L, {_let(params, 'p', _let(window, 'w', body))})"


def deal_to_shards(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split block quotas among ``2 ** levels`` shards: ``shard``, ``rank`` (place in the quota list) and ``blocks``.

    ``quotas`` is one row with the array ``quota``, a whole number for each source.
    """
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "quota")
    for level in range(levels):
        uniform = f"(pmod(xxhash64({seed}, {level}, shard, s.i), 1000000007L) + 0.5D) / 1000000007D"
        step = ("named_struct('left', concat(s.left, array(d)), 'need', s.need - d, 'pool', s.pool - q, 'i', s.i + 1)")
        drawn = _let(hypergeometric("s.pool", "q", "s.need", uniform), "d", step)
        total = "aggregate(quota, 0L, (t, q) -> t + q)"
        half = (f"aggregate(quota, named_struct('left', cast(array() as array<bigint>), 'need', cast({total} div 2 as bigint), "
                f"'pool', {total}, 'i', 0), (s, q) -> {drawn}).left")
        nodes = (nodes.withColumn("left", F.expr(half))
                 .select(F.explode(F.expr("array(named_struct('shard', shard * 2, 'quota', left), named_struct('shard', "
                                          "shard * 2 + 1, 'quota', zip_with(quota, left, (q, l) -> q - l)))")).alias("n"))
                 .select("n.*"))
    return nodes.select("shard", F.posexplode("quota").alias("rank", "blocks"))


def source_targets(sources: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """Add ``rank``, ``source_size`` and ``target`` to one row for each source with its ``words``.

    Sources are ranked by code point, null last, and take ``weights`` in turn.
    A target stops at ``repeats`` times its source's words; the excess goes to
    the others by weight, which amounts to one common level of words per
    weight that the caps cut off.
    """
    everything = Window.partitionBy()
    ranked = sources.withColumn("rank", F.row_number().over(
        Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1)
    by_cap = everything.orderBy("reach", "rank")
    cap, weight = F.col("words") * repeats, F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1)
    level = ((F.sum("words").over(everything) - F.sum("cap").over(by_cap) + F.col("cap"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(by_cap) + F.col("weight")))
    return (ranked.withColumn("cap", cap).withColumn("weight", weight).withColumn("reach", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("reach") * (1 + 1e-12), F.struct("reach", "rank", "level")))
                        .over(everything)["level"])
            .select("source", "rank", F.col("words").alias("source_size"),
                    F.least(F.col("cap").cast("double"), F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target")))


def mixture_plan(sized: DataFrame, levels: int | None = 6, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3,
                 seed: int = 20) -> DataFrame:
    """Plan the mix: for each ``source`` and ``block`` its ``source_size``, ``target`` and ``shards``.

    ``sized`` has ``source``, ``block`` and ``size`` of every document.
    ``shards`` lists the output shard of every draw of the block; it is empty
    for blocks that the mix leaves out. There are 2 ** ``levels`` shards, by
    default at least 64 and as many as keep a shard near ``SHARD_WORDS``.
    """
    blocks = materialize(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    if levels is None:
        words = blocks.agg(F.sum("words")).first()[0] or 0
        levels = max(6, (int(words) // SHARD_WORDS).bit_length())
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("words")), weights, repeats)
    # Full passes first; then blocks in random order, each taken if it still fits, and last the smallest if that comes nearer.
    order = F.xxhash64(F.lit(seed), "source", "block")
    listed = blocks.groupBy("source").agg(F.sort_array(F.collect_list(F.struct(order.alias("o"), "block", "words"))).alias("all"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(1)
    rest = F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size"))
    fitted = F.expr("aggregate(all, named_struct('left', rest, 'taken', cast(array() as array<int>)), (s, b) -> "
                    "if(b.words > 0 and b.words <= s.left, named_struct('left', s.left - b.words, "
                    "'taken', concat(s.taken, array(b.block))), s))")
    spare = F.expr("array_min(transform(filter(all, b -> b.words > 0 and b.words < 2 * fitted.left "
                   "and not array_contains(fitted.taken, b.block)), b -> struct(b.words, b.block)))")
    drawn = (listed.join(targets, listed["source"].eqNullSafe(targets["source"])).drop(targets["source"])
             .withColumn("passes", passes).withColumn("rest", rest).withColumn("fitted", fitted).withColumn("spare", spare)
             .select("source", "rank", "source_size", "target", "passes", F.explode("all").alias("b"),
                     F.concat("fitted.taken", F.array(F.col("spare.block"))).alias("part"))
             .select("source", "rank", "source_size", "target", "b.block",
                     (F.col("passes") + F.coalesce(F.array_contains(F.array_compact("part"), F.col("b.block")), F.lit(False))
                      .cast("int")).cast("int").alias("copies")))
    drawn = materialize(drawn, "mix-draws")
    quota = (drawn.groupBy("rank").agg(F.sum("copies").alias("q"))
             .agg(F.expr("transform(sort_array(collect_list(struct(rank, q))), x -> x.q)").alias("quota")))
    upto = F.sum("blocks").over(Window.partitionBy("rank").orderBy("shard"))
    slots = (deal_to_shards(quota, levels, seed).withColumn("end", upto).where("blocks > 0")
             .select("rank", "shard", F.expr("explode(sequence(end - blocks + 1, end))").alias("slot")))
    permuted = (drawn.where("copies > 0").select("rank", "block", F.expr("explode(sequence(1, copies))").alias("copy"))
                .withColumn("slot", F.row_number().over(Window.partitionBy("rank").orderBy(
                    F.xxhash64(F.lit(seed + 1), "rank", "block", "copy"), "block", "copy")).cast("long")))
    dealt = permuted.join(slots, ["rank", "slot"]).groupBy("rank", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    return materialize(drawn.join(dealt, ["rank", "block"], "left").select(
        "source", "block", "source_size", "target", F.coalesce("shards", F.expr("cast(array() as array<bigint>)")).alias("shards")), "mix-plan")


def draw(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Give every row of ``docs`` (with ``source`` and ``block``) its ``source_size``, ``target`` and ``shards``."""
    p = plan.withColumnsRenamed({"source": "plan_source", "block": "plan_block"})
    if plan.count() <= BROADCAST_ROWS:
        p = F.broadcast(p)
    return (docs.join(p, docs["source"].eqNullSafe(p["plan_source"]) & (docs["block"] == p["plan_block"]))
            .drop("plan_source", "plan_block"))


def mix_sources(docs: DataFrame, seed: int = 20, levels: int = 6) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards``.

    ``taken`` counts words with repeats. Null texts have size 0; a null source
    is a source of its own. Repeated rows count as often as they occur; an
    empty table gives an empty mix. Only ``doc_id``, ``text`` and ``source``
    are read.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), block_of(seed).alias("block")), "mix-sizes")
    return (draw(sized, mixture_plan(sized, levels, seed=seed))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"))


def mixed_documents(docs: DataFrame, seed: int = 20, levels: int | None = None) -> DataFrame:
    """The mix itself: every document's row once for each draw, gathered by shard and shuffled inside it.

    Columns other than ``doc_id``, ``text`` and ``source`` may have any name and are kept as they are.
    """
    placed = docs.select("doc_id", "source", F.struct(*docs.columns).alias("doc"), block_of(seed).alias("block"))
    sized = placed.select("source", "block", word_count(F.col("doc.text")).alias("size"))
    drawn = draw(placed, mixture_plan(sized, levels, seed=seed))
    return (drawn.select("doc", "doc_id", F.explode("shards").alias("shard"))
            .withColumn("order", F.xxhash64(F.lit(seed + 2), "doc_id", "shard"))
            # A shard is sorted in 16 slices of its order, so that a large one needs no single task.
            .repartition("shard", F.shiftright("order", 60)).sortWithinPartitions("shard", "order").select("doc.*"))


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document of the folder."""
    return mix_sources(read_table(spark, folder, "documents")).drop("shards")
