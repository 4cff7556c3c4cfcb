"""How far the daily site figures can be trusted: whether they are complete, and whose events they count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from admarts import preset
from admarts.operators.clean import clean_events
from admarts.plans.inputs import cleaned_events, cleaned_impressions, raw_events
from admarts.plans.sql import CLEAN_EVENTS_CTE, CLEAN_IMPRESSIONS_CTE
from admarts.plans.survivors import BACKFILL_SURVIVORS_SQL, backfill_survivors

_COUNTED = ", ".join(f"'{t}'" for t in preset.TAGS)
SINGLE_USER_FIGURES_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
u AS (SELECT s.reg_date, s.site_id, s.uid, count(*) AS n
      FROM ({BACKFILL_SURVIVORS_SQL}) s JOIN ce ON ce.uid = s.uid WHERE ce.tag IN ({_COUNTED}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY reg_date, site_id ORDER BY n DESC, uid) AS place FROM u)
SELECT reg_date, site_id, CAST(sum(n) AS BIGINT) AS events, count(DISTINCT uid) AS users,
       max(uid) FILTER (WHERE place = 1) AS top_uid, max(n) FILTER (WHERE place = 1) AS top_events
FROM r GROUP BY reg_date, site_id"""

# Recomputes every date's figures at every age up to the last arrival.
MART_MATURITY_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE},
ev AS (SELECT trim(uid, ' ') AS uid, arrived_at FROM tag_events WHERE lower(trim(tag, ' ')) IN ({_COUNTED})),
u AS (SELECT reg_date, uid, min(arrived_at) AS first_at FROM ci WHERE uid IS NOT NULL GROUP BY ALL),
last AS (SELECT max(t) AS t FROM (SELECT max(arrived_at) AS t FROM impressions UNION ALL SELECT max(arrived_at) FROM tag_events)),
d AS (SELECT CAST(unnest(generate_series(DATE '{preset.SCHEDULE_START}', DATE '{preset.SCHEDULE_END}', INTERVAL 1 DAY)) AS DATE) AS reg_date),
a AS (SELECT reg_date, CAST(unnest(range(0, greatest(1, 2 + date_diff('day', reg_date, CAST(t AS DATE))))) AS INTEGER) AS age_days FROM d, last),
m AS (SELECT reg_date, age_days, CAST(reg_date + (age_days + 1) * INTERVAL 1 DAY AS TIMESTAMP) AS until FROM a),
i AS (SELECT m.reg_date, age_days, count(*) AS n FROM m JOIN u ON u.reg_date = m.reg_date AND first_at < until GROUP BY ALL),
e AS (SELECT m.reg_date, age_days, count(*) AS n
      FROM m JOIN (SELECT u.reg_date, greatest(first_at, arrived_at) AS both_at FROM u JOIN ev USING (uid)) x
        ON x.reg_date = m.reg_date AND both_at < until GROUP BY ALL),
f AS (SELECT m.reg_date, m.age_days, coalesce(i.n, 0) AS impressions, coalesce(e.n, 0) AS events
      FROM m LEFT JOIN i USING (reg_date, age_days) LEFT JOIN e USING (reg_date, age_days))
SELECT * FROM f QUALIFY age_days = 0 OR (impressions, events) <> lag((impressions, events)) OVER (PARTITION BY reg_date ORDER BY age_days)"""


def counted_events(events: DataFrame) -> DataFrame:
    """The events that the marts count: those of a user and with one of the six tags."""
    return events.where(F.col("uid").isNotNull() & F.col("tag").isin(*preset.TAGS))


def single_user_figures(kept: DataFrame, events: DataFrame) -> DataFrame:
    """Per date and host with counted events: how many, of how many users, and the busiest user's share.

    ``kept`` has one row per date and user.  Events are counted per user
    first, so a user who fires a third of them all is one row in the join.
    """
    fired = counted_events(events).groupBy("uid").agg(F.count(F.lit(1)).alias("fired"))
    busiest = F.min(F.struct((-F.col("fired")).alias("order"), "uid", "fired")).alias("top")
    groups = kept.select("reg_date", "site_id", "uid").join(fired, "uid").groupBy("reg_date", "site_id")
    figures = groups.agg(F.sum("fired").alias("events"), F.count("uid").alias("users"), busiest)
    return figures.select("reg_date", "site_id", "events", "users", F.col("top.uid").alias("top_uid"), F.col("top.fired").alias("top_events"))


def single_user_figures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which scheduled site figures rest on a single user."""
    return single_user_figures(backfill_survivors(cleaned_impressions(spark, data_dir)), cleaned_events(spark, data_dir))


def _day(time: str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / 86400).cast("int")


def mart_maturity(cleaned: DataFrame, events: DataFrame, start: str, end: str) -> DataFrame:
    """How each date's impressions and counted events grow with its age in days.

    A date is 0 days old at the midnight that ends it.  Its impressions are
    the users seen on it; a user counts from the first arrival of such a row,
    and an event from when both it and its user have arrived.  So one pass
    gives what each age adds, and a running total over a few rows per date
    the figures.  Ages that add nothing are left out, but for age 0.  Both
    inputs carry ``arrived_at``.
    """
    scheduled = F.col("uid").isNotNull() & F.col("reg_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    users = cleaned.where(scheduled).groupBy("reg_date", "uid").agg(F.min(_day("arrived_at")).alias("seen"))
    fired = counted_events(events).groupBy("uid", _day("arrived_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    per_user = fired.groupBy("uid").agg(F.collect_list(F.struct("day", "n")).alias("fired"))

    step = lambda day, impressions, events: F.struct(
        day.alias("day"), F.lit(impressions).cast("long").alias("impressions"), events.cast("long").alias("events")
    )
    later = F.transform(F.coalesce("fired", F.array()), lambda f: step(F.greatest(f["day"], F.col("seen")), 0, f["n"]))
    steps = users.join(per_user, "uid", "left").select("reg_date", F.inline(F.concat(F.array(step(F.col("seen"), 1, F.lit(0))), later)))
    added = steps.select("reg_date", F.greatest(F.col("day") - F.unix_date("reg_date"), F.lit(0)).alias("age_days"), "impressions", "events")

    calendar = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("reg_date")
    born = cleaned.sparkSession.range(1).select(calendar, *[F.lit(0).alias(c) for c in ("age_days", "impressions", "events")])
    by_age = added.union(born).groupBy("reg_date", "age_days").agg(F.sum("impressions").alias("impressions"), F.sum("events").alias("events"))
    so_far = W.partitionBy("reg_date").orderBy("age_days").rowsBetween(W.unboundedPreceding, 0)
    return by_age.select("reg_date", "age_days", *[F.sum(c).over(so_far).alias(c) for c in ("impressions", "events")])


def mart_maturity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days pass until the scheduled dates' site figures are complete."""
    cleaned = cleaned_impressions(spark, data_dir, keep=("arrived_at",))
    events = clean_events(raw_events(spark, data_dir), keep=("arrived_at",))
    return mart_maturity(cleaned, events, preset.SCHEDULE_START, preset.SCHEDULE_END)
