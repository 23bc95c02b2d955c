"""tabula: cleaning, integrity checks, profiling and business analytics as Spark DataFrame jobs.

Every public function takes DataFrames (or a SparkSession and a folder of
Parquet tables) and returns a DataFrame; only small summaries are ever
collected to the driver. Sub-packages:

* ``functions`` -- column expressions (text cleaning, parsing, casts).
* ``operators`` -- reusable DataFrame operators (numbering, windows,
  integrity checks, profiling statistics, HTML extraction, routing).
* ``sources``   -- readers, writers and catalog helpers.
* ``plans``     -- the analyses themselves, one module per subject area.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.3.0"
