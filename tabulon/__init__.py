"""tabulon: load, check and summarise dormitory feeds, census extracts and numeric
series with Spark DataFrames.

Subpackages:

- ``sources``   readers for the raw inputs (JSON feed files, calorie text lines, JDBC).
- ``functions`` column expressions (ages, ISO-8601 timestamps, JSON value tests, labels).
- ``operators`` DataFrame-to-DataFrame building blocks (profiling, distributions,
  sequences, matrices, point distances, size-checked joins).
- ``plans``     whole jobs over named tables: the dormitory load and reports, the census
  question set, array exercises. Each job takes ``(spark, data_dir)``.
- ``streaming`` the incremental dormitory feed.
"""

__version__ = "0.1.0"
