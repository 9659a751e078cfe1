"""Table derivation jobs: staff teams, draw stage labels, backfill stage histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackledger.operators.derive import assign_weighted, backfill_stages, sample_per_group
from hackledger.schema import STAGES
from hackledger.sources.tables import read_table

# Stage shares of generated projects, in percent, in stage order.
STAGE_WEIGHTS = (5, 10, 20, 40, 25)


def sample_team_members(team: DataFrame, participant: DataFrame, size: int = 4,
                        seed: int = 7) -> DataFrame:
    """Staff each team with up to ``size`` distinct registrations of its own event; first is Lead."""
    drawn = sample_per_group(team, "id", "hackathon_id", participant, "id", "hackathon_id", size, seed)
    role = F.when(F.col("slot") == 0, F.lit("Lead")).otherwise(F.lit("Member"))
    return drawn.select(F.col("group").alias("team_id"), F.col("member").alias("participant_id"),
                        role.alias("role"))


def run_sample_team_members(spark: SparkSession, folder: str) -> DataFrame:
    return sample_team_members(read_table(spark, folder, "team"), read_table(spark, folder, "participant"))


def assign_weighted_status(project: DataFrame, seed: int = 42) -> DataFrame:
    """Each project row with a stage label drawn with weights 5, 10, 20, 40, 25 percent."""
    return assign_weighted(project.select("id"), "id", STAGES, STAGE_WEIGHTS, seed, "assigned_status")


def run_assign_weighted_status(spark: SparkSession, folder: str) -> DataFrame:
    return assign_weighted_status(read_table(spark, folder, "project"))


DEFAULT_START = "2024-01-01 00:00:00"


def backfill_history(project: DataFrame, start: str = DEFAULT_START, gap_days: float = 7.0,
                     seed: int = 11) -> DataFrame:
    """A plausible stage history from the project snapshot: one row per stage walked."""
    return backfill_stages(project, "id", "current_status", STAGES, start, gap_days, seed)


def run_backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    return backfill_history(read_table(spark, folder, "project"))
