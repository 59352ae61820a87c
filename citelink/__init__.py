"""citelink: citation link prediction on Spark.

Given paper descriptions, a citation edge list and (source, target) pairs, the
library builds text and graph features for each pair, labels pairs against the
citation table, and fits, applies and scores link models. Every step is a Spark
DataFrame plan (joins, aggregations, windows, native expressions) or a Spark ML
estimator, so the same code runs on a laptop and on a cluster.

Subpackages:

* ``sources``   - declared schemas, readers, writers and validating ingest jobs.
* ``functions`` - column expressions (tokenizer, stop words, overlap counts...).
* ``operators`` - DataFrame -> DataFrame building blocks (features, graph,
  labels, evaluation, models, outliers, profiles, approximate summaries).
* ``plans``     - the named queries and end-to-end jobs over a table folder.
* ``streaming`` - restartable Structured Streaming jobs over arriving rows.
"""

__version__ = "0.1.0"
