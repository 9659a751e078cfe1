"""Planning which mentor each team gets, from skills and mentors' quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.functions.arrays import decode_text_array
from hackledger.functions.core import normalise_key
from hackledger.operators.matching import match_by_label
from hackledger.session import materialize, work_dir
from hackledger.sources.parquet import write_table
from hackledger.sources.tables import read_table


def labels_of(df: DataFrame, literal: str) -> DataFrame:
    """``df`` with one row for each element of an array literal, as ``label`` without regard to case and outer spaces."""
    items = F.explode(F.array_distinct(decode_text_array(literal)["items"])).alias("label")
    return df.select(*[c for c in df.columns if c != literal], items).where("label is not null").withColumn("label", normalise_key("label"))


def plan_mentor_assignments(team: DataFrame, team_participant: DataFrame, participant: DataFrame, mentor: DataFrame,
                            seed: int = 0) -> DataFrame:
    """Give teams a mentor with an expertise that a member has as a skill: ``team_id`` and ``mentor_id`` for every team.

    A mentor takes at most ``max_teams`` teams, and a team has no mentor only
    if all mentors that fit it are full. Earlier assignments don't count.
    """
    skills = labels_of(participant.select(F.col("id").alias("participant_id"), "skills"), "skills")
    members = team_participant.select("team_id", "participant_id").distinct().join(
        team.select(F.col("id").alias("team_id")).distinct(), "team_id", "left_semi")
    wanted = members.join(skills, "participant_id").select(F.col("team_id").alias("left_id"), "label")
    offered = labels_of(mentor.select(F.col("id").alias("right_id"), "expertise"), "expertise")
    pairs = match_by_label(wanted, offered, mentor.select(F.col("id").alias("right_id"), F.col("max_teams").alias("room")), seed)
    pairs = pairs.select(F.col("left_id").alias("team_id"), F.col("right_id").alias("mentor_id"))
    return team.select(F.col("id").alias("team_id")).join(pairs, "team_id", "left")


def run_plan_mentor_assignments(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Plan mentors for all teams and write the assignments as the table ``team_mentor`` of ``target``."""
    plan = materialize(plan_mentor_assignments(*[read_table(spark, folder, n) for n in ("team", "team_participant", "participant", "mentor")]),
                       "mentor-plan")
    write_table(plan.where("mentor_id is not null"), target or work_dir(spark, "mentor-assignments"), "team_mentor")
    return plan
