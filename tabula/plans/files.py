"""Where the files of a listing would move when sorted into folders by their names.

``file_listing`` has one row per file or folder, at the path ``dir/name``;
``to_sort`` marks the files to sort. Nothing is moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators.routing import missing_folders, route_files
from tabula.sources.tables import read_table


def _listed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The files to sort, and the paths of all files and folders."""
    listing = read_table(spark, root, "file_listing")
    return listing.where("to_sort"), listing.select(F.concat_ws("/", "dir", "name").alias("path"))


def route_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Folder and target of each file to sort; a file stays where no rule applies or its targets are taken."""
    files, existing = _listed(spark, root)
    return route_files(files, existing, key="file_id").select("file_id", "name", "folder", "target", "action")


def missing_folders_job(spark: SparkSession, root: str) -> DataFrame:
    """The folders that sorting could need and that a directory does not have yet."""
    return missing_folders(*_listed(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_RULES = """
r AS (SELECT * FROM (VALUES (0, '.pptx', 'PowerPoint Files'), (1, '.docx', 'Word Files'), (2, '.pdf', 'PDF Files'))
      t(priority, token, folder)),
p AS (SELECT string_split(dir || '/' || name, '/') AS parts FROM file_listing),
e AS (SELECT DISTINCT array_to_string(parts[1:n], '/') AS path FROM (SELECT parts, UNNEST(range(1, len(parts) + 1)) AS n FROM p))"""

ROUTE_PLAN_SQL = "WITH" + _RULES + """,
c AS (SELECT file_id, priority, folder, dir || '/' || folder || '/' || name AS target
      FROM file_listing JOIN r ON contains(name, token) WHERE to_sort),
b AS (SELECT file_id, ARG_MIN(folder, priority) AS folder, ARG_MIN(target, priority) AS target
      FROM c ANTI JOIN e ON e.path = c.target GROUP BY file_id)
SELECT file_id, name, folder, target, CASE WHEN target IS NULL THEN 'stay' ELSE 'move' END AS action
FROM file_listing LEFT JOIN b USING (file_id) WHERE to_sort
"""

MISSING_FOLDERS_SQL = "WITH" + _RULES + """
SELECT dir, folder FROM (SELECT DISTINCT dir, folder FROM file_listing, r WHERE to_sort) f
ANTI JOIN e ON e.path = f.dir || '/' || f.folder
"""
