"""textlake: Spark-native cleaning, classification and similarity of search-term text.

The package is organised by what a piece of code operates on:

* ``textlake.functions`` -- ``Column -> Column`` text functions built from Spark SQL
  expressions (normalisation, cleaning, URL handling, contractions, word lookups).
* ``textlake.operators`` -- ``DataFrame -> DataFrame`` operators: row filters and
  de-duplication, feature extraction and similarity, classification, keyword
  catalogue maintenance, approximate statistics and graph grouping.
* ``textlake.sources`` -- readers and writers: parquet tables, delimited text with a
  declared schema, lookup lists, staged tables and incremental loads.
* ``textlake.plans`` -- complete jobs composed from the above, each taking a Spark
  session and the folder that holds the input tables.
* ``textlake.streaming`` -- Structured Streaming jobs over the search event stream and
  the keyword change feed.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
