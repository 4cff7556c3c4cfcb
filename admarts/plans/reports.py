"""Reports on the marts: subtotals, history per host, restated figures, and why events are orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from admarts import preset
from admarts.functions import user_key
from admarts.operators.clean import clean_events, with_score
from admarts.operators.dedup import rank_order, survivors
from admarts.operators.events import COUNT, count_events
from admarts.operators.marts import tag_counts_per_uid
from admarts.operators.quality import orphan_pairs
from admarts.plans.inputs import RUN_REQUESTS, cleaned_events, cleaned_impressions, raw_events, read_table
from admarts.plans.marts import BACKFILL_MARTS_SQL, ORPHAN_EVENTS_SQL, backfill_marts_job
from admarts.plans.monitoring import first_run_since, first_runs
from admarts.plans.scheduled import REQUEST_VALIDATION_SQL
from admarts.plans.sql import CLEAN_IMPRESSIONS_CTE, CLEAN_EVENTS_CTE, MART_TAGS, RANK_ORDER_SQL, RANKED_CTE, SCORE_SQL, TAG_COUNT_SQL

CUBE = ("site_id", "mm_dma", "hardware")

_PER_UID = f"pu AS (SELECT e.uid, {TAG_COUNT_SQL} FROM ce e WHERE e.uid IS NOT NULL GROUP BY e.uid)"
_TAG_SUMS = ", ".join(f"CAST(coalesce(sum({t}), 0) AS BIGINT) AS {t}" for t in preset.TAGS)
MART_CUBE_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_EVENTS_CTE}, {RANKED_CTE}, {_PER_UID}
SELECT concat_ws(',', CASE WHEN grouping(site_id) = 0 THEN 'site_id' END, CASE WHEN grouping(mm_dma) = 0 THEN 'mm_dma' END,
                 CASE WHEN grouping(hardware) = 0 THEN 'hardware' END) AS grouped_by,
       site_id, mm_dma, hardware, CAST(count(surv.uid) AS BIGINT) AS impression_count, {_TAG_SUMS}
FROM surv LEFT JOIN pu ON surv.uid = pu.uid
GROUP BY CUBE (site_id, mm_dma, hardware)"""

SITE_DAILY_TREND_SQL = f"""
WITH m AS ({BACKFILL_MARTS_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '{preset.SCHEDULE_START}', DATE '{preset.SCHEDULE_END}', INTERVAL 1 DAY)) AS DATE) AS reg_date),
g AS (SELECT d.reg_date, s.site_id, coalesce(m.impression_count, 0) AS impressions, coalesce({"+".join(MART_TAGS.split(", "))}, 0) AS events
      FROM (SELECT DISTINCT site_id FROM m) s CROSS JOIN d
      LEFT JOIN m ON m.reg_date = d.reg_date AND m.site_id IS NOT DISTINCT FROM s.site_id)
SELECT reg_date, site_id, CAST(impressions AS BIGINT) AS impressions, CAST(events AS BIGINT) AS events,
       avg(impressions) OVER (PARTITION BY site_id ORDER BY reg_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS previous_mean
FROM g"""

_SPACES = "' ' || chr(9) || chr(10) || chr(13) || chr(160)"
ORPHAN_CAUSES_SQL = f"""
WITH o AS (SELECT tag, lower(trim(uid, {_SPACES})) AS key FROM ({ORPHAN_EVENTS_SQL})),
k AS (SELECT DISTINCT lower(trim(uid, {_SPACES})) AS key FROM impressions WHERE uid IS NOT NULL)
SELECT CASE WHEN coalesce(key, '') = '' THEN 'no_uid' WHEN key IN (SELECT key FROM k) THEN 'spelling' ELSE 'no_impression' END AS cause,
       tag, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT nullif(key, '')) AS BIGINT) AS uids
FROM o GROUP BY ALL"""

_EARLY_TAGS = TAG_COUNT_SQL.replace("e.tag", "ce.tag")
MART_RESTATEMENTS_SQL = f"""
WITH {CLEAN_IMPRESSIONS_CTE},
ce AS (SELECT trim(uid, ' ') AS uid, lower(trim(tag, ' ')) AS tag, arrived_at FROM tag_events),
rt AS (SELECT CAST(v.scope AS DATE) AS day, min(q.requested_at) AS run_at
       FROM ({REQUEST_VALIDATION_SQL}) v JOIN run_requests q USING (request_id) WHERE v.valid AND v.scope <> 'ALL' GROUP BY 1),
sc AS (SELECT ci.*, CAST({SCORE_SQL} AS INTEGER) AS _quality_score, rt.run_at FROM ci JOIN rt ON ci.reg_date = rt.day),
ev AS (SELECT ce.uid, rt.day, {_EARLY_TAGS} FROM ce JOIN rt ON ce.arrived_at <= rt.run_at GROUP BY ALL),
en AS (SELECT ce.uid, {_EARLY_TAGS} FROM ce GROUP BY ALL),
old AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reg_date, uid ORDER BY {RANK_ORDER_SQL}) AS r FROM sc WHERE arrived_at <= run_at) WHERE r = 1),
new AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reg_date, uid ORDER BY {RANK_ORDER_SQL}) AS r FROM sc) WHERE r = 1),
om AS (SELECT old.reg_date, old.site_id, count(old.uid) AS n, {_TAG_SUMS} FROM old LEFT JOIN ev ON old.uid = ev.uid AND old.reg_date = ev.day GROUP BY ALL),
nm AS (SELECT new.reg_date, new.site_id, count(new.uid) AS n, {_TAG_SUMS} FROM new LEFT JOIN en ON new.uid = en.uid GROUP BY ALL)
SELECT coalesce(om.reg_date, nm.reg_date) AS reg_date, CASE WHEN om.reg_date IS NULL THEN nm.site_id ELSE om.site_id END AS site_id,
       CAST(coalesce(om.n, 0) AS BIGINT) AS published_impressions, CAST(coalesce(nm.n, 0) AS BIGINT) AS current_impressions,
       CAST(coalesce({"+".join(f"om.{t}" for t in preset.TAGS)}, 0) AS BIGINT) AS published_events,
       CAST(coalesce({"+".join(f"nm.{t}" for t in preset.TAGS)}, 0) AS BIGINT) AS current_events
FROM om FULL JOIN nm ON om.reg_date = nm.reg_date AND om.site_id IS NOT DISTINCT FROM nm.site_id
WHERE coalesce(om.n, 0) <> coalesce(nm.n, 0) OR {" OR ".join(f"coalesce(om.{t}, 0) <> coalesce(nm.{t}, 0)" for t in preset.TAGS)}"""


def mart_cube(kept: DataFrame, events: DataFrame, dimensions: tuple[str, ...] = CUBE) -> DataFrame:
    """Impressions and tag counts of surviving rows for every combination of dimensions, with all subtotals.

    ``grouped_by`` names the dimensions a row is grouped by; the others are
    NULL in it, so a NULL among the named ones is a value.  Rows are counted
    once, in the finest groups, and subtotals are sums over those.
    """
    sums = [F.sum(c).cast("long").alias(c) for c in ("impression_count", *preset.TAGS)]
    counted = kept.select("uid", *dimensions).join(tag_counts_per_uid(events), "uid", "left")
    tags = [F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in preset.TAGS]
    finest = counted.groupBy(*dimensions).agg(F.count("uid").alias("impression_count"), *tags)
    name = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dimensions]).alias("grouped_by")
    return finest.cube(*dimensions).agg(name, *sums).select("grouped_by", *dimensions, "impression_count", *preset.TAGS)


def mart_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cube of host, market area and device class over all dates."""
    return mart_cube(survivors(cleaned_impressions(spark, data_dir)), cleaned_events(spark, data_dir))


def site_trend(mart: DataFrame, start: str, end: str, days: int = 7) -> DataFrame:
    """A site mart without gaps: every host on every date, beside the mean of the ``days`` before.

    Dates on which a host has no row count as 0.  The first date has no mean.
    """
    events = sum(F.col(t) for t in preset.TAGS)
    figures = F.struct(F.col("impression_count").alias("impressions"), events.alias("events"))
    sites = mart.groupBy("site_id").agg(F.map_from_entries(F.collect_list(F.struct("reg_date", figures))).alias("on"))
    calendar = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
    daily = sites.select(calendar.alias("reg_date"), "site_id", "on").withColumn("day", F.element_at("on", F.col("reg_date")))
    count = lambda name: F.coalesce(F.col(f"day.{name}"), F.lit(0)).cast("long").alias(name)
    before = W.partitionBy("site_id").orderBy("reg_date").rowsBetween(-days, -1)
    return daily.select("reg_date", "site_id", count("impressions"), count("events")).withColumn("previous_mean", F.avg("impressions").over(before))


def site_daily_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host's impressions and events on every scheduled date, with the mean of the week before."""
    return site_trend(backfill_marts_job(spark, data_dir), preset.SCHEDULE_START, preset.SCHEDULE_END)


def orphan_causes(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Orphan events per cause and tag, with the number of different users.

    ``no_uid``: the event names no user.  ``spelling``: an impression has the
    id in another spelling (white space around it, or case).  ``no_impression``:
    none has.  Events are counted per id before any join, so a frequent id is
    one row per tag.
    """
    uids = impressions.select("uid").where("uid is not null").distinct()
    orphans = orphan_pairs(count_events(events), uids).withColumn("user", F.nullif(user_key("uid"), F.lit("")))
    known = uids.select(user_key("uid").alias("user"), F.lit(True).alias("known")).distinct()
    cause = F.when(F.col("user").isNull(), "no_uid").when(F.col("known"), "spelling").otherwise("no_impression")
    users = orphans.groupBy("user", "tag").agg(F.sum(COUNT).alias("events")).join(known, "user", "left")
    return users.groupBy(cause.alias("cause"), "tag").agg(F.sum("events").alias("events"), F.count("user").alias("uids"))


def orphan_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why events have no impression, per tag."""
    return orphan_causes(cleaned_events(spark, data_dir), cleaned_impressions(spark, data_dir))


def mart_restatements(cleaned: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Daily site figures that rows arriving after the date's first run have changed since.

    ``cleaned`` and ``events`` carry ``arrived_at``; ``runs`` has ``run_at``
    per ``reg_date``, a schedule of a few hundred dates.  One aggregation
    gives each user's best row of a date as of its run and as of now.  Events
    are counted per user and the first run that saw them.  A host that had or
    has no row counts 0.
    """
    seen = first_run_since("arrived_at", runs)
    tags = F.struct(*[F.count_if(F.col("tag") == t).alias(t) for t in preset.TAGS])
    counted = events.where(F.col("uid").isNotNull() & F.col("tag").isin(*preset.TAGS)).groupBy("uid", seen.alias("seen")).agg(tags.alias("tags"))
    per_uid = counted.groupBy("uid").agg(F.collect_list(F.struct("seen", "tags")).alias("counts"))

    scored = with_score(cleaned.where("reg_date is not null").join(runs, "reg_date"))
    in_time = F.when(F.col("arrived_at") <= F.col("run_at"), rank_order())
    best = scored.groupBy("reg_date", "uid").agg(F.min(in_time).alias("then"), F.min(rank_order()).alias("now"), F.first(F.unix_micros("run_at")).alias("run_at"))
    joined = best.join(per_uid, "uid", "left")

    total = lambda counts, tag: F.aggregate(F.coalesce(counts, F.array()), F.lit(0).cast("long"), lambda n, c: n + c["tags"][tag])
    early = F.filter("counts", lambda c: c["seen"] <= F.col("run_at"))
    user = F.col("uid").isNotNull().cast("long")
    figures = lambda counts: [user.alias("impressions"), *[total(counts, t).alias(t) for t in preset.TAGS]]
    side = lambda row, counts, then: F.struct(F.lit(then).alias("then"), F.col(row)["site_id"].alias("site_id"), *figures(counts))
    sides = F.when(F.col("then").isNull(), F.array(side("now", F.col("counts"), False)))
    both = joined.select("reg_date", F.inline(sides.otherwise(F.array(side("then", early, True), side("now", F.col("counts"), False)))))

    names = ("impressions", *preset.TAGS)
    sums = [F.sum(F.when(F.col("then") == then, F.col(c)).otherwise(0)).alias(f"{c}_{then}") for then in (True, False) for c in names]
    marts = both.groupBy("reg_date", "site_id").agg(*sums)
    changed = F.lit(False)
    for c in names:
        changed = changed | (F.col(f"{c}_True") != F.col(f"{c}_False"))
    events_of = lambda then: sum(F.col(f"{t}_{then}") for t in preset.TAGS)
    return marts.where(changed).select(
        "reg_date",
        "site_id",
        F.col("impressions_True").alias("published_impressions"),
        F.col("impressions_False").alias("current_impressions"),
        events_of(True).alias("published_events"),
        events_of(False).alias("current_events"),
    )


def mart_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site figures that differ from what the first scheduled run of their date published."""
    cleaned = cleaned_impressions(spark, data_dir, keep=("arrived_at",))
    events = clean_events(raw_events(spark, data_dir), keep=("arrived_at",))
    return mart_restatements(cleaned, events, first_runs(read_table(spark, data_dir, RUN_REQUESTS)))
