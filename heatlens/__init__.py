"""heatlens: popularity analytics for catalogue titles on Spark.

Engagement snapshots (JSON messages carrying running-total counters) are
parsed, validated, scored into a weighted, time-decayed "heat" and reduced
to one current record per title, with the same column formulas on stored
tables and on restartable Structured Streaming jobs.  Text, log and tag
analytics, bag operators and time windows round it out.

Layout:
  functions/  Column expressions (JSON fields, heat formulas, tokens, UTC time)
  operators/  DataFrame -> DataFrame operators
  sources/    Table, text, binary and key-value store readers and writers
  streaming/  Structured Streaming jobs and stateful operators
  plans/      Ready-made queries over a folder of Parquet tables
"""

__version__ = "0.1.0"
