"""courtlens: tennis match analytics as Spark DataFrame and Structured Streaming jobs.

Sub-packages:

* ``sources``   -- raw table schemas, readers and table writers.
* ``functions`` -- Column expressions: decoders, percentages, player attributes, text matching.
* ``operators`` -- DataFrame -> DataFrame jobs: cleaning, enrichment, metrics, quality, search, ...
* ``streaming`` -- incremental versions of the jobs on Structured Streaming.
* ``plans``     -- named end-to-end queries taking ``(spark, data_dir)``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
