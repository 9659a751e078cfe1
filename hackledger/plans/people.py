"""Distinct people over any range of days, from small daily summaries.

A summary is a sketch of the people who registered on one day. Sketches merge
without counting anybody twice, so a range needs only those of its days. New
registrations add sketches of their own; the old ones aren't touched, and the
registrations aren't read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.functions.core import normalise_key, utc_date
from hackledger.session import work_dir
from hackledger.sources.store import TableStore
from hackledger.sources.tables import read_table

#: A sketch has 2 ** SKETCH_BITS registers of a byte: a standard error of 0.6 percent.
SKETCH_BITS = 15
_SUMMARY = "day date, people binary"


def add_registrations(store: TableStore, batch: str, participant: DataFrame) -> bool:
    """Summarise registrations by UTC day; False if ``batch`` was added before. Those without a time are left out."""
    daily = (participant.where("registered_at is not null").groupBy(utc_date("registered_at").alias("day"))
             .agg(F.hll_sketch_agg(normalise_key("email"), F.lit(SKETCH_BITS)).alias("people")))
    return store.commit(batch, {"daily_people": daily})


def twelve_months(store: TableStore) -> DataFrame:
    """For each month with a registration, the twelve calendar months that end with it: ``first_day``, ``last_day``."""
    months = store.read("daily_people", _SUMMARY).select(F.trunc("day", "month").alias("month")).distinct()
    return months.select(F.add_months("month", -11).alias("first_day"), F.last_day("month").alias("last_day"))


def people_in_ranges(store: TableStore, ranges: DataFrame) -> DataFrame:
    """Estimated number of distinct people for each range of days, both ends included, as ``approx_people``."""
    ranges = ranges.select("first_day", "last_day").distinct()
    days = ranges.where("first_day <= last_day").withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = (store.read("daily_people", _SUMMARY).join(days, "day").groupBy("first_day", "last_day")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("n")))
    return ranges.join(merged, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("n", F.lit(0)).cast("long").alias("approx_people"))


def run_people_by_date_range(spark: SparkSession, folder: str, ranges: Sequence[tuple[date, date]] | None = None,
                             target: str | None = None) -> DataFrame:
    """Summarise all registrations and answer the ranges (by default the twelve months up to each month)."""
    store = TableStore(spark, target or work_dir(spark, "daily-people"))
    add_registrations(store, "all registrations", read_table(spark, folder, "participant"))
    asked = twelve_months(store) if ranges is None else spark.createDataFrame(ranges, "first_day date, last_day date")
    return people_in_ranges(store, asked)
