"""courtlake: basketball statistics on Spark.

Landed game feeds (scoreboards, box scores, game summaries, shots, player bios,
team ratings and standings) are cleaned into partitioned Parquet fact tables and
small dimension tables, then turned into player, team and shot analytics with
plain DataFrame operations.

Subpackages:

* ``functions`` - column expressions: exact rounding, safe ratios, text parsing
  and the efficiency formulas.
* ``sources`` - declared feed schemas, readers, and the table sinks.
* ``operators`` - ``DataFrame -> DataFrame`` cleaning steps, analytical views
  and reports.
* ``plans`` - load jobs (daily update, backfill, rebuild, audit, repair) and the
  view catalogue.
* ``streaming`` - incremental ingestion with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
