"""trawl: web-log, text, graph and file-set analytics as composable Spark DataFrame jobs.

Operators live in :mod:`trawl.operators` (DataFrame in, DataFrame out), column
expressions in :mod:`trawl.functions`, readers and writers in :mod:`trawl.sources`,
micro-batch jobs in :mod:`trawl.streaming`, and ready-made jobs over a folder of
Parquet tables in :mod:`trawl.plans`.
"""

__version__ = "0.1.0"
