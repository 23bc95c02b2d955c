"""The analyses, one module per subject area.

Each module has plain functions of DataFrames (the logic) and ``*_job``
functions of ``(spark, root)`` that read the Parquet tables stored under the
folder ``root`` and run the logic. SQL constants next to them state the
same results in plain SQL and serve as independent checks.
"""
