"""kiln: reporting and machine-learning jobs for a server-rental back office on Spark.

Subpackages:

* ``sources``   - declared table schemas, readers, ingestion with quarantine, writers.
* ``functions`` - column-level helpers (dates, text, fixed-width arrays).
* ``operators`` - reusable DataFrame operators (as-of joins, keyed edits, ranking,
  neighbour search, metrics, linear algebra, gradient loops, trees, outliers).
* ``plans``     - the jobs themselves, each a function of ``(spark, base_dir, ...)``
  returning a DataFrame.
* ``streaming`` - Structured Streaming jobs over arriving payments and images.
"""

__version__ = "0.1.0"
