"""How users move through a marketing funnel, from the table of their ``events``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.sources.tables import read_table

STAGES = ("view", "click", "signup", "purchase")


def funnel(events: DataFrame, stages: Sequence[str] = STAGES, days: int = 1) -> DataFrame:
    """Users who reach each stage, in order and within ``days`` of the first stage, as shares of the stage before and of the first.

    Any event of the first stage may be the start, and events in between
    don't matter. For each event the latest start that leads to it is carried
    along in time order, which finds every user who has any start in reach. Events
    are handled in spans of ``days``, each with the span before it, so even a user
    with very many events is spread over tasks.
    """
    span = days * 86_400_000_000  # microseconds
    position = F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("event_type")).cast("int")
    found = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*stages)).select(
        "user_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), position.alias("position")).distinct()
    first_span = F.floor(F.col("at") / span)
    rows = found.withColumn("span", F.explode(F.array(first_span, first_span + 1)))
    so_far = Window.partitionBy("user_id", "span").orderBy("at", "position").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("start", F.max(F.when(F.col("position") == 1, F.col("at"))).over(so_far))
    reached = [F.when(F.col("position") == 1, F.col("user_id"))]
    for stage in range(2, len(stages) + 1):
        # ``start`` is the latest start of the stages before; here it is handed on at this stage's events.
        rows = rows.withColumn(f"start_{stage}", F.when(F.col("position") == stage, F.col("start")))
        reached.append(F.when(F.col("at") - F.col(f"start_{stage}") <= span, F.col("user_id")))
        rows = rows.withColumn("start", F.max(f"start_{stage}").over(so_far))
    furthest = rows.groupBy("user_id").agg(
        F.max(F.greatest(F.lit(0), *[F.when(r.isNotNull(), i) for i, r in enumerate(reached, start=1)])).alias("furthest"))
    counts = furthest.agg(*[F.count_if(F.col("furthest") >= i).alias(f"users_{i}") for i in range(1, len(stages) + 1)])
    users = [F.col(f"users_{i}") for i in range(1, len(stages) + 1)]
    return counts.select(F.inline(F.array(*[
        F.struct(
            F.lit(stage).alias("stage"), F.lit(i + 1).alias("position"), users[i].alias("users"),
            (F.try_divide(users[i], users[i - 1]) * 100 if i else F.lit(None).cast("double")).alias("step_pct"),
            (F.try_divide(users[i], users[0]) * 100).alias("total_pct"))
        for i, stage in enumerate(stages)])))


def funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return funnel(read_table(spark, root, "events"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, ts AS first, ts FROM e WHERE event_type = 'view'),
c AS (SELECT v.user_id, first, MIN(e.ts) AS ts FROM v JOIN e ON e.user_id = v.user_id AND event_type = 'click'
      AND e.ts BETWEEN v.ts AND first + INTERVAL 1 DAY GROUP BY ALL),
s AS (SELECT c.user_id, first, MIN(e.ts) AS ts FROM c JOIN e ON e.user_id = c.user_id AND event_type = 'signup'
      AND e.ts BETWEEN c.ts AND first + INTERVAL 1 DAY GROUP BY ALL),
p AS (SELECT s.user_id, first, MIN(e.ts) AS ts FROM s JOIN e ON e.user_id = s.user_id AND event_type = 'purchase'
      AND e.ts BETWEEN s.ts AND first + INTERVAL 1 DAY GROUP BY ALL),
n AS (SELECT 'view' AS stage, 1 AS position, COUNT(DISTINCT user_id) AS users FROM v
      UNION ALL SELECT 'click', 2, COUNT(DISTINCT user_id) FROM c
      UNION ALL SELECT 'signup', 3, COUNT(DISTINCT user_id) FROM s
      UNION ALL SELECT 'purchase', 4, COUNT(DISTINCT user_id) FROM p)
SELECT stage, position, users, users / NULLIF(LAG(users) OVER (ORDER BY position), 0) * 100 AS step_pct,
       users / NULLIF(FIRST_VALUE(users) OVER (ORDER BY position), 0) * 100 AS total_pct
FROM n
"""
