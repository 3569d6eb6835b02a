"""metricmill: clean, analysis-ready daily metric tables from raw business feeds, on Spark.

Modules: ``specs`` (the feeds), ``functions`` (column expressions), ``sources``
(raw tables, CSV landing, Parquet tables), ``operators`` (DataFrame operators),
``plans`` (jobs taking a session and a root), ``streaming`` (Structured
Streaming jobs).
"""
