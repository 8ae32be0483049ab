"""reviewlens: product-review analytics on Spark.

The library loads review feeds, cleans and labels review text, maps raw
category strings to meta categories, scores and ranks products per category,
trains and applies text classifiers and clusterers, and produces summary and
report tables.  Everything is expressed as DataFrame / MLlib operations so the
same code runs on a laptop and on a large cluster.

Layout:

* ``sources``   -- table schemas, readers and writers (Parquet, CSV, models)
* ``functions`` -- Column expressions (cleaning, labels, URLs, vectors)
* ``operators`` -- DataFrame-to-DataFrame operators (joins, aggregates, ML)
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming variants of the ingest and scoring jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
