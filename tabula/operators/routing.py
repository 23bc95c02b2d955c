"""Plans for sorting files into folders by name rules.

Nothing is moved: the result is a plan table saying where each listed file
would go. A rule applies when the file name contains its token (case
sensitive, anywhere in the name); the first applicable rule whose target
``dir/folder/name`` does not already exist wins, otherwise the file stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Name token -> destination folder, in priority order.
DEFAULT_RULES = [
    (".pptx", "PowerPoint Files"),
    (".docx", "Word Files"),
    (".pdf", "PDF Files"),
]


def _rule_array(rules: Sequence[tuple[str, str]]):
    return F.array(
        *[
            F.struct(F.lit(i).alias("priority"), F.lit(token).alias("token"), F.lit(folder).alias("folder"))
            for i, (token, folder) in enumerate(rules)
        ]
    )


def paths_and_parents(existing: DataFrame) -> DataFrame:
    """Every ``path`` that exists: those listed and the folders above them, each once."""
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return existing.select(F.explode(above).alias("path")).distinct()


def route_files(
    manifest: DataFrame,
    existing: DataFrame,
    rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
    key: str = "path",
) -> DataFrame:
    """Adds ``folder, target, action`` (``move`` or ``stay``) to each row of ``manifest``.

    ``manifest`` has ``dir, name`` and a unique ``key``; ``existing`` has
    ``path``. Candidates are at most one per rule per file, so the work is
    one join to the existing paths and one grouped minimum. Files without a
    matching rule or without a folder stay where they are.
    """
    applicable = F.filter(_rule_array(rules), lambda r: F.col("name").contains(r["token"]))
    cands = manifest.where(F.col("dir").isNotNull()).select(key, "dir", "name", F.explode(applicable).alias("_r")).select(
        key,
        F.col("_r.priority").alias("_priority"),
        F.col("_r.folder").alias("_folder"),
        F.concat_ws("/", "dir", "_r.folder", "name").alias("_target"),
    )
    taken = paths_and_parents(existing).select(F.col("path").alias("_target"), F.lit(True).alias("_taken"))
    marked = cands.join(taken, "_target", "left")
    free = F.when(F.col("_target").isNotNull() & F.col("_taken").isNull(), F.struct("_priority", "_folder", "_target"))
    best = marked.groupBy(key).agg(F.min(free).alias("_best"))
    return manifest.join(best, key, "left").select(
        *manifest.columns,
        F.col("_best._folder").alias("folder"),
        F.col("_best._target").alias("target"),
        F.when(F.col("_best").isNotNull(), "move").otherwise("stay").alias("action"),
    )


def missing_folders(
    manifest: DataFrame, existing: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES
) -> DataFrame:
    """Per source directory, the rule folders ``dir/folder`` that do not exist, neither by themselves nor through a path inside them."""
    folders = F.array(*[F.lit(f) for f in dict.fromkeys(f for _, f in rules)])
    wanted = manifest.select("dir").distinct().select("dir", F.explode(folders).alias("folder"))
    # Nothing lies in an unknown folder, so all of its rule folders are missing.
    wanted = wanted.withColumn("path", F.concat("dir", F.lit("/"), "folder"))
    return wanted.join(paths_and_parents(existing), "path", "left_anti").select("dir", "folder")
