"""Declared schema of the eleven record tables and the request log.

One ``TableSpec`` per table holds what the load and integrity jobs enforce:
column types, required columns, length limits, keys, references, row checks
and defaults. The jobs read these specs; nothing else hard-codes the schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Project stages, in the order a project walks them.
STAGES = ("Idea", "Approved", "In Development", "Delivered", "Evaluated")

# Consecutive stage pairs, the transitions the stage reports measure.
STAGE_PAIRS = tuple(zip(STAGES[:-1], STAGES[1:]))

# Stages after which a project counts as finished.
FINISHED_STAGES = ("Delivered", "Evaluated")


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"
    cascade: bool = False


@dataclass(frozen=True)
class Check:
    """A row check. ``sql`` is a Spark SQL boolean; a NULL result passes."""

    name: str
    sql: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    primary_key: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()
    # Defaults applied only when the load file omits the column entirely.
    defaults: dict[str, object] = field(default_factory=dict)
    # Columns whose default is the load time.
    now_defaults: tuple[str, ...] = ()
    # Columns that must hold one of STAGES.
    stage_columns: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def keys(self) -> tuple[tuple[str, ...], ...]:
        """Primary key first, then the unique keys."""
        return ((self.primary_key,) if self.primary_key else ()) + self.unique_keys


L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType()
SCORE = T.DecimalType(4, 2)

HACKATHON = TableSpec(
    "hackathon",
    (("id", L), ("name", S), ("edition", I), ("start_date", D), ("end_date", D),
     ("location", S), ("max_team_size", I)),
    required=("id", "name", "edition", "start_date", "end_date", "max_team_size"),
    max_length={"name": 200, "location": 200},
    primary_key=("id",),
    unique_keys=(("name",),),
    checks=(Check("team_size_range", "max_team_size BETWEEN 2 AND 10"),
            Check("date_order", "end_date > start_date")),
    defaults={"edition": 1, "max_team_size": 5},
    now_defaults=("created_at",),
)

TRACK = TableSpec(
    "track",
    (("id", L), ("hackathon_id", L), ("name", S), ("description", S)),
    required=("id", "hackathon_id", "name"),
    max_length={"name": 100},
    primary_key=("id",),
    unique_keys=(("hackathon_id", "name"),),
    foreign_keys=(ForeignKey("hackathon_id", "hackathon", cascade=True),),
)

PARTICIPANT = TableSpec(
    "participant",
    (("id", L), ("hackathon_id", L), ("full_name", S), ("email", S), ("skills", S),
     ("university", S), ("country", S), ("registered_at", TS)),
    required=("id", "hackathon_id", "full_name", "email"),
    max_length={"full_name": 200, "email": 200, "university": 200, "country": 100},
    primary_key=("id",),
    unique_keys=(("hackathon_id", "email"),),
    foreign_keys=(ForeignKey("hackathon_id", "hackathon"),),
    now_defaults=("registered_at",),
)

TEAM = TableSpec(
    "team",
    (("id", L), ("hackathon_id", L), ("track_id", L), ("name", S)),
    required=("id", "hackathon_id", "track_id", "name"),
    max_length={"name": 200},
    primary_key=("id",),
    unique_keys=(("hackathon_id", "name"),),
    foreign_keys=(ForeignKey("hackathon_id", "hackathon"), ForeignKey("track_id", "track")),
    now_defaults=("created_at",),
)

TEAM_PARTICIPANT = TableSpec(
    "team_participant",
    (("team_id", L), ("participant_id", L), ("role", S)),
    required=("team_id", "participant_id"),
    max_length={"role": 50},
    primary_key=("team_id", "participant_id"),
    foreign_keys=(ForeignKey("team_id", "team", cascade=True),
                  ForeignKey("participant_id", "participant")),
    defaults={"role": "Member"},
    now_defaults=("joined_at",),
)

MENTOR = TableSpec(
    "mentor",
    (("id", L), ("full_name", S), ("email", S), ("expertise", S), ("company", S),
     ("max_teams", I)),
    required=("id", "full_name", "email", "max_teams"),
    max_length={"full_name": 200, "email": 200, "company": 200},
    primary_key=("id",),
    unique_keys=(("email",),),
    checks=(Check("max_teams_positive", "max_teams > 0"),),
    defaults={"max_teams": 3},
)

TEAM_MENTOR = TableSpec(
    "team_mentor",
    (("team_id", L), ("mentor_id", L)),
    required=("team_id", "mentor_id"),
    primary_key=("team_id", "mentor_id"),
    foreign_keys=(ForeignKey("team_id", "team", cascade=True), ForeignKey("mentor_id", "mentor")),
    now_defaults=("assigned_at",),
)

PROJECT = TableSpec(
    "project",
    (("id", L), ("team_id", L), ("title", S), ("description", S), ("repo_url", S),
     ("current_status", S)),
    required=("id", "team_id", "title", "current_status"),
    max_length={"title": 300, "repo_url": 500},
    primary_key=("id",),
    unique_keys=(("team_id",),),
    foreign_keys=(ForeignKey("team_id", "team"),),
    defaults={"current_status": "Idea"},
    now_defaults=("created_at", "updated_at"),
    stage_columns=("current_status",),
)

PROJECT_STATUS_HISTORY = TableSpec(
    "project_status_history",
    (("id", L), ("project_id", L), ("status", S), ("changed_at", TS), ("changed_by", S),
     ("notes", S)),
    required=("id", "project_id", "status", "changed_at"),
    max_length={"changed_by": 200},
    primary_key=("id",),
    foreign_keys=(ForeignKey("project_id", "project", cascade=True),),
    now_defaults=("changed_at",),
    stage_columns=("status",),
)

JUDGE = TableSpec(
    "judge",
    (("id", L), ("full_name", S), ("email", S), ("expertise", S)),
    required=("id", "full_name", "email"),
    max_length={"full_name": 200, "email": 200},
    primary_key=("id",),
    unique_keys=(("email",),),
)

EVALUATION = TableSpec(
    "evaluation",
    (("id", L), ("project_id", L), ("judge_id", L), ("score", T.DecimalType(5, 2)),
     ("feedback", S)),
    required=("id", "project_id", "judge_id", "score"),
    primary_key=("id",),
    unique_keys=(("project_id", "judge_id"),),
    foreign_keys=(ForeignKey("project_id", "project"), ForeignKey("judge_id", "judge")),
    checks=(Check("score_range", "score BETWEEN 0 AND 100"),),
    now_defaults=("submitted_at",),
)

CHANGE_REQUEST = TableSpec(
    "change_request",
    (("seq", L), ("kind", S), ("requested_at", TS), ("team_id", L), ("participant_id", L),
     ("role", S), ("mentor_id", L), ("project_id", L), ("status", S), ("changed_by", S),
     ("judge_id", L), ("score", S), ("feedback", S)),
    required=("seq", "kind"),
    primary_key=("seq",),
)

# The eleven record tables, parents before children (the load order).
TABLES: tuple[TableSpec, ...] = (
    HACKATHON, TRACK, PARTICIPANT, TEAM, TEAM_PARTICIPANT, MENTOR, TEAM_MENTOR,
    PROJECT, PROJECT_STATUS_HISTORY, JUDGE, EVALUATION,
)
SPECS: dict[str, TableSpec] = {t.name: t for t in TABLES + (CHANGE_REQUEST,)}
TABLE_NAMES: tuple[str, ...] = tuple(t.name for t in TABLES)

# The nine tables the analytics run reads.
REPORT_TABLES = (
    "project", "project_status_history", "team", "team_mentor", "mentor", "evaluation",
    "team_participant", "track", "participant",
)

# Largest stored score: the stored type is decimal(4,2).
MAX_SCORE = "99.99"
