"""hackledger: load, validate and analyse hackathon workflow records on Apache Spark.

The library covers four kinds of data work over eleven relational tables
(events, tracks, registrations, teams, memberships, mentors, mentor
assignments, projects, project stage history, judges, scores) plus a log
of write requests:

* moving tables between CSV, JDBC databases and ZSTD Parquet (``sources``);
* enforcing the schema's types, keys, checks and references as set-based
  jobs (``plans.integrity``);
* applying the write-time rules -- membership and mentor quotas, the stage
  audit trail and guarded score submission -- in batch (``plans.write_path``)
  or with Structured Streaming (``streaming``);
* reports over stages, funnels, scores and leaderboards (``plans.reports``).

Every job is a function from DataFrames (or a folder of Parquet tables) to a
lazy DataFrame; nothing is collected to the driver.
"""

from hackledger.schema import STAGES

__all__ = ["STAGES"]
__version__ = "0.1.0"
