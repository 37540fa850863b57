"""lakekit: file ingestion and analytics for a game studio's data, on Spark.

Three parts, all written with the DataFrame, SQL and Structured Streaming APIs:

* ingestion -- CSV exports to Parquet tables, catalog CSV drops bulk-loaded with
  schema merging, and checkpointed incremental ingestion of landed client JSON;
* event analytics -- typed parsing of match-telemetry JSON payloads, frequencies,
  conversion ratios, pass networks and models;
* issue analytics -- bug-tracker history joins and lifecycle KPIs.

``lakekit.plans`` holds the jobs, ``lakekit.streaming`` the stream jobs,
``lakekit.operators`` reusable table operations, ``lakekit.functions`` column
expressions and ``lakekit.sources`` readers.
"""

__version__ = "0.1.0"
