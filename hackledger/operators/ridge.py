"""Regularised additive model ``score = mu + a(row key) + b(column key)`` fitted on Spark.

Minimises the squared residuals plus ``lam * (sum a^2 + sum b^2)`` (``mu``
is not penalised). The normal equations ``A x = X'y`` are solved by
conjugate gradients with a diagonal (Jacobi) preconditioner, distributed as
follows:

* the parameters live in one DataFrame with a row per parameter
  (``kind`` = mu, a or b; ``id``) holding the solution, residual, search
  direction and diagonal of ``A`` side by side, so vector updates are column
  expressions, not joins;
* a product ``A p`` is one pass over the observations: each observation
  joins the direction of its two keys, and sums per key give ``X'X p``;
  the parameters are never broadcast, as there may be very many;
* the three scalars an iteration needs come from one aggregation;
* the parameter table is written to the shared checkpoint folder and read
  back every iteration, so lineage stays one iteration long and a lost
  executor costs one iteration.

The objective is strictly convex, so the minimiser is unique; conjugate
gradients reach it in far fewer passes than coordinate descent, whose
convergence stalls along the direction where ``mu`` and the effects trade off.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackledger.session import checkpoint_dir, materialize


def _product(obs: DataFrame, v: DataFrame, a_key: str, b_key: str, lam: float) -> DataFrame:
    """``v`` with ``ap`` = (X'X + penalty) p added, for the direction column ``p``."""
    pa = v.where(F.col("kind") == "a").select(F.col("id").alias(a_key), F.col("p").alias("_pa"))
    pb = v.where(F.col("kind") == "b").select(F.col("id").alias(b_key), F.col("p").alias("_pb"))
    pmu = v.where(F.col("kind") == "mu").select("p").scalar()
    # Merge joins: a broadcast would send the parameters through the driver in every round.
    u = (obs.join(pb.hint("merge"), b_key).join(pa.hint("merge"), a_key)
         .select(a_key, b_key, (pmu + F.col("_pa") + F.col("_pb")).alias("_u")))
    places = F.array(*[F.struct(F.lit(kind).alias("kind"), key.cast("long").alias("id"))
                       for kind, key in (("a", F.col(a_key)), ("b", F.col(b_key)), ("mu", F.lit(0)))])
    sums = u.select(F.explode(places).alias("_at"), "_u").groupBy("_at.kind", "_at.id").agg(F.sum("_u").alias("_s"))
    pen = F.when(F.col("kind") == "mu", F.lit(0.0)).otherwise(F.lit(lam))
    return (v.join(sums.hint("merge"), ["kind", "id"], "left")
            .withColumn("ap", F.coalesce("_s", F.lit(0.0)) + pen * F.col("p")).drop("_s"))


def fit_additive(obs: DataFrame, a_key: str, b_key: str, y: str, lam: float = 1.0,
                 tol: float = 1e-6, max_iter: int = 500):
    """Fit the model; returns (mu, a effects, b effects, iterations used).

    ``a`` effects have columns ``a_key`` and ``a``; ``b`` effects ``b_key``
    and ``b``. Stops when the preconditioned residual norm falls below
    ``tol`` times its starting value, and raises if that takes more than ``max_iter`` rounds.
    """
    checkpoint_dir(obs.sparkSession)
    o = obs.select(F.col(a_key).cast("long").alias(a_key), F.col(b_key).cast("long").alias(b_key),
                   F.col(y).cast("double").alias("_y"))
    o = materialize(o, "additive-observations")
    # Right-hand side X'y and diagonal of A, one row per parameter.
    rhs = (o.groupBy(F.col(a_key).alias("id")).agg(F.sum("_y").alias("r"), F.count(F.lit(1)).alias("_n"))
           .withColumn("kind", F.lit("a"))
           .unionByName(o.groupBy(F.col(b_key).alias("id")).agg(F.sum("_y").alias("r"),
                                                                F.count(F.lit(1)).alias("_n"))
                        .withColumn("kind", F.lit("b")))
           .unionByName(o.agg(F.sum("_y").alias("r"), F.count(F.lit(1)).alias("_n"))
                        .withColumn("id", F.lit(0).cast("long")).withColumn("kind", F.lit("mu"))))
    d = F.col("_n").cast("double") + F.when(F.col("kind") == "mu", F.lit(0.0)).otherwise(F.lit(lam))
    v = materialize(rhs.select("kind", "id", d.alias("d"), F.lit(0.0).alias("x"), "r")
                    .withColumn("p", F.col("r") / F.col("d")), "additive-parameters")
    rz = v.agg(F.sum(F.col("r") * F.col("r") / F.col("d"))).first()[0]
    start = rz
    it = 0
    for it in range(1, max_iter + 1):
        if rz <= (tol ** 2) * start or rz == 0:
            break
        # One written table holds the product; its sums and the next direction are read from it.
        va = materialize(_product(o, v, a_key, b_key, lam), "additive-parameters")
        s = va.agg(F.sum(F.col("p") * F.col("ap")).alias("pap")).first()
        alpha = rz / s["pap"]
        left = F.col("r") - F.lit(alpha) * F.col("ap")
        rz_new = va.agg(F.sum(left * left / F.col("d"))).first()[0]
        v = va.select("kind", "id", "d", (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"), left.alias("r"),
                      (left / F.col("d") + F.lit(rz_new / rz) * F.col("p")).alias("p"))
        rz = rz_new
    else:
        raise RuntimeError(f"additive model fit did not converge in {max_iter} rounds")
    mu = v.where(F.col("kind") == "mu").select("x").first()[0]
    a = v.where(F.col("kind") == "a").select(F.col("id").alias(a_key), F.col("x").alias("a"))
    b = v.where(F.col("kind") == "b").select(F.col("id").alias(b_key), F.col("x").alias("b"))
    if math.isnan(mu):
        raise RuntimeError("additive model fit diverged")
    return mu, a, b, it
