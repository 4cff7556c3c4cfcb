"""The scheduled job: raw inputs to silver tables, marts, audits and metrics.

One code path serves three scopes:

* ``ALL``: every date at once, survivors ranked by uid over all rows;
* one date (the daily run): rows of that date only, ranked among themselves;
* a list of dates (backfill): each date exactly as its own daily run, in one
  pass, ranked by (reg_date, uid).

A run owns its partitions: silver and gold ``reg_date`` partitions of its
dates (all of them for ``ALL``) and quality ``process_date`` partitions of its
labels.  It clears its ``run_metrics`` partitions first and writes them last,
so a stopped run is recognised by missing metrics and a rerun replaces every
partial partition.  Survivors and attributed events are read back from the
silver tables just written, so later steps reuse them instead of recomputing.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts import preset
from admarts.operators.clean import clean_events, clean_impressions, invalid_times
from admarts.operators.dedup import RANK, SCORE, ranked_rows, survivors
from admarts.operators.events import COUNT, count_events, each_event
from admarts.operators.marts import attribute_pairs, mart_of_attributed
from admarts.operators.quality import (
    METRICS_SCHEMA,
    RUN_METRIC_NAMES,
    verify_columns,
    orphan_pairs,
)
from admarts.operators.skew import LARGE_SHARE
from admarts.sources.storage import is_complete, read_parquet, replace_partition, replace_partitions, save_table

log = logging.getLogger(__name__)

DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop part-way (used to exercise restarts)."""


class MalformedTimes(ValueError):
    """Raised by a strict run when a display time is present but does not parse."""


def validate_process_date(value: str | None) -> str:
    """The run label: ``ALL`` for None, else the date, which must be a real yyyy-MM-dd date."""
    if value is None:
        return preset.ALL_SCOPE
    if not isinstance(value, str) or not DATE_TEXT.fullmatch(value):
        raise ValueError(f"invalid process date: {value!r}")
    try:
        dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"invalid process date: {value!r}") from exc
    return value


def date_range(start: str, end: str) -> list[str]:
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


# Declared schemas of the stored tables, for reading back with fixed types.
SILVER_IMPRESSIONS_SCHEMA = preset.CLEAN_IMPRESSION_SCHEMA
SILVER_EVENTS_SCHEMA = T.StructType(
    [T.StructField("uid", T.StringType()), T.StructField("tag", T.StringType()), T.StructField("reg_date", T.DateType())]
)


def mart_schema(dimension: str) -> T.StructType:
    dim_type = T.IntegerType() if dimension in preset.INTEGER_COLUMNS else T.StringType()
    return T.StructType(
        [T.StructField(dimension, dim_type)]
        + [T.StructField(c, T.LongType()) for c in ("impression_count",) + preset.TAGS]
        + [T.StructField("reg_date", T.DateType())]
    )


@dataclass(frozen=True)
class Layout:
    """Locations of the layer tables under one root folder."""

    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    @property
    def bronze_impressions(self) -> str:
        return self.path("bronze", "impressions")

    @property
    def bronze_events(self) -> str:
        return self.path("bronze", "events")

    @property
    def silver_impressions(self) -> str:
        return self.path("silver", "impressions_clean")

    @property
    def silver_events(self) -> str:
        return self.path("silver", "events_clean")

    def gold(self, mart: str) -> str:
        return self.path("gold", mart)

    def quality(self, name: str) -> str:
        return self.path("quality", name)


@dataclass
class _Writes:
    """Counts table writes so a run can be stopped after any of them."""

    stop_after: int | None = None
    done: int = 0
    log: list = field(default_factory=list)

    def tick(self, name: str) -> None:
        self.done += 1
        self.log.append(name)
        if self.stop_after is not None and self.done >= self.stop_after:
            raise RunStopped(f"stopped after writing {name}")


def _together(*steps: Callable):
    """The results of independent steps, run side by side: small ones leave most of a cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


def add_ingest_metadata(df: DataFrame, source_file: str, ingestion_ts=None) -> DataFrame:
    """Append ``ingestion_ts`` (one value for the whole landing) and ``source_file``."""
    ts = F.lit(ingestion_ts).cast("timestamp") if ingestion_ts is not None else F.current_timestamp()
    return df.withColumns({"ingestion_ts": ts, "source_file": F.lit(source_file)})


def land_raw(
    spark: SparkSession,
    layout: Layout,
    impressions: DataFrame,
    events: DataFrame,
    refresh: bool = False,
    writes: _Writes | None = None,
) -> tuple[DataFrame, DataFrame, dict]:
    """Land both raw inputs once as bronze tables.

    Landed tables are reused only when one landing wrote both and ``refresh``
    is off; otherwise both are rebuilt.  The table ``landed`` is emptied
    before the first write and gets its row after the last, so a landing that
    stopped in between is never taken for a whole one.  Input row counts are
    those of the landed rows.
    """
    imp_path, ev_path, marker = layout.bronze_impressions, layout.bronze_events, layout.path("bronze", "landed")
    tables = spark.createDataFrame([(preset.IMPRESSIONS_SOURCE_NAME, preset.EVENTS_SOURCE_NAME)], "impressions string, events string")
    whole = is_complete(spark, imp_path) and is_complete(spark, ev_path)
    if not refresh and whole and not read_parquet(spark, marker, tables.schema).isEmpty():
        imp, ev = spark.read.parquet(imp_path), spark.read.parquet(ev_path)
        return imp, ev, {"impressions_input_rows": imp.count(), "events_input_rows": ev.count()}
    save_table(tables.limit(0), marker)

    def land(df: DataFrame, path: str, name: str) -> int:
        rows = save_table(add_ingest_metadata(df, name), path, metrics=[F.count(F.lit(1)).alias("rows")])["rows"]
        if writes:
            writes.tick(path)
        return rows

    imp_rows, ev_rows = _together(
        lambda: land(impressions, imp_path, preset.IMPRESSIONS_SOURCE_NAME),
        lambda: land(events, ev_path, preset.EVENTS_SOURCE_NAME),
    )
    counts = {"impressions_input_rows": imp_rows, "events_input_rows": ev_rows}
    save_table(tables, marker)
    return spark.read.parquet(imp_path), spark.read.parquet(ev_path), counts


@dataclass(frozen=True)
class Scope:
    """What a run covers: every date (``dates`` None) or a list of dates."""

    dates: tuple[str, ...] | None = None

    @property
    def labels(self) -> list[str]:
        return [preset.ALL_SCOPE] if self.dates is None else list(self.dates)

    @property
    def keys(self) -> tuple[str, ...]:
        return ("uid",) if self.dates is None else ("reg_date", "uid")

    def select(self, cleaned: DataFrame) -> DataFrame:
        if self.dates is None:
            return cleaned
        return cleaned.where(F.col("reg_date").isin([F.lit(d).cast("date") for d in self.dates]))

    def label(self) -> F.Column:
        if self.dates is None:
            return F.lit(preset.ALL_SCOPE)
        return F.date_format("reg_date", "yyyy-MM-dd")


def _per_label(labels: Sequence[str], col: str) -> list:
    return [F.count_if(F.col(col) == F.lit(lab)).alias(f"n:{lab}") for lab in labels]


def _counts(observed: dict, labels: Sequence[str]) -> dict[str, int]:
    return {lab: int(observed.get(f"n:{lab}", 0)) for lab in labels}


def run_job(
    spark: SparkSession,
    layout: Layout,
    impressions: DataFrame,
    events: DataFrame,
    scope: Scope,
    refresh: bool = False,
    stop_after: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the job for a scope and return its stored run metrics.

    ``impressions`` and ``events`` are the raw inputs (declared columns plus
    any delivery metadata).  ``stop_after`` stops the run after that many
    table writes, leaving it incomplete.  A ``strict`` run fails before any
    write if a display time is present but malformed.
    """
    verify_columns(impressions=(impressions, preset.IMPRESSION_COLUMNS), events=(events, preset.EVENT_COLUMNS))
    if strict and not invalid_times(impressions).isEmpty():
        raise MalformedTimes("some impressions have a malformed display time")
    labels = scope.labels
    writes = _Writes(stop_after)
    metrics_path = layout.quality("run_metrics")
    # Clear this run's metrics first: until they are written again the run is incomplete.
    replace_partitions(spark.createDataFrame([], METRICS_SCHEMA), metrics_path, "process_date", labels)

    imp_bronze, ev_bronze, input_counts = land_raw(spark, layout, impressions, events, refresh, writes)
    ci_all = clean_impressions(imp_bronze.select(*preset.IMPRESSION_COLUMNS))
    ce = clean_events(ev_bronze.select(*preset.EVENT_COLUMNS))
    # Two small tables serve most steps: impressions per user, and events per user and tag.
    users = ci_all.groupBy("uid").agg(F.count(F.lit(1)).alias("impression_count")).persist()
    pairs = count_events(ce).persist()

    # Global audits, identical for every scope.
    repeated = F.when(F.col("impression_count") > 1, F.col("impression_count") - 1)
    g = users.agg(F.count(repeated).alias("n"), F.sum(repeated).alias("extra")).first()
    global_counts = {
        "total_duplicated_impression_uids": int(g["n"]),
        "total_deduplicated_impression_rows": int(g["extra"] or 0),
        "duplicated_event_pairs": pairs.where(F.col(COUNT) > 1).count(),
    }

    scoped = scope.select(ci_all)
    owned_dates = None if scope.dates is None else list(scope.dates)
    label = scope.label()

    # Silver impressions: the survivors; read back for every later step.
    frequent = users.where(F.col("impression_count") * LARGE_SHARE > input_counts["impressions_input_rows"])
    surv = survivors(scoped, keys=scope.keys, frequent=frequent.select(F.col("uid").alias("frequent")))
    silver_counts = _counts(
        replace_partitions(surv, layout.silver_impressions, "reg_date", owned_dates, _label_counts(scope)), labels
    )
    writes.tick(layout.silver_impressions)
    stored_surv = scope.select(read_parquet(spark, layout.silver_impressions, SILVER_IMPRESSIONS_SCHEMA))

    # Silver events: events attributed to the survivors, with their date.
    # They keep the marts' dimensions, so that this is the only join of events and survivors.
    attributed = attribute_pairs(pairs, stored_surv, tuple(dict.fromkeys(preset.MART_DEFINITIONS.values()))).persist()
    event_counts = _counts(
        replace_partitions(each_event(attributed.select("uid", "tag", "reg_date", COUNT)), layout.silver_events, "reg_date", owned_dates, _label_counts(scope)), labels
    )
    writes.tick(layout.silver_events)

    # Gold marts, from the stored survivors and their events.
    def gold(mart: str, dimension: str) -> dict[str, int]:
        rows = mart_of_attributed(stored_surv, attributed, dimension)
        observed = replace_partitions(rows, layout.gold(mart), "reg_date", owned_dates, _label_counts(scope))
        writes.tick(layout.gold(mart))
        return _counts(observed, labels)

    # Quality tables under process_date.
    def quality(name: str, df: DataFrame, columns: Sequence[str], even: bool = False) -> dict[str, int]:
        if len(labels) == 1:
            # Rows that are not dealt out evenly yet are brought into few files by user.
            rows = df.select(*columns) if even else df.select(*columns).hint("rebalance", "uid")
            observed = replace_partition(rows, layout.quality(name), "process_date", labels[0], [F.count(F.lit(1)).alias(f"n:{labels[0]}")])
        else:
            stamped = df.withColumn("process_date", label).select(*columns, "process_date")
            observed = replace_partitions(
                stamped, layout.quality(name), "process_date", labels, _per_label(labels, "process_date")
            )
        writes.tick(layout.quality(name))
        return _counts(observed, labels)

    groups = users if scope.dates is None else scoped.groupBy(*scope.keys).agg(F.count(F.lit(1)).alias("impression_count"))
    duplicated = groups.where(F.col("impression_count") > 1)
    lost = orphan_pairs(pairs, users).persist()
    orphans = each_event(lost)
    if scope.dates is not None:
        # Every daily run stores the global orphans under its own date.
        orphans = orphans.withColumn("reg_date", F.explode(F.array(*[F.lit(d).cast("date") for d in labels])))
    ranked = [*preset.CLEAN_IMPRESSION_COLUMNS, SCORE, RANK]
    dup_counts, loser_counts, pair_counts, orphan_counts, *gold_counts = _together(
        lambda: quality("duplicate_impression_uids", duplicated, ["uid", "impression_count"]),
        lambda: quality("deduplicated_impression_rows", ranked_rows(scoped, keys=scope.keys, min_rank=2), ranked, even=True),
        lambda: quality("duplicate_event_pairs", attributed.where(F.col(COUNT) > 1), ["uid", "tag", COUNT]),
        lambda: quality("orphan_events", orphans, ["uid", "tag"]),
        *[partial(gold, mart, dimension) for mart, dimension in preset.MART_DEFINITIONS.items()],
    )
    mart_counts = dict(zip(preset.MART_DEFINITIONS, gold_counts))
    total_orphans = orphan_counts[labels[0]]
    for kept in (users, pairs, attributed, lost):
        kept.unpersist()

    rows = []
    for lab in labels:
        values = {
            **input_counts,
            **global_counts,
            "total_orphan_events": total_orphans,
            "impressions_silver_rows_for_process_date": silver_counts[lab],
            "events_for_proccesed_date": event_counts[lab],
            "duplicated_impression_uids_for_process_date": dup_counts[lab],
            "duplicated_impression_rows_for_process_date": loser_counts[lab],
            "duplicated_event_pair_groups_for_process_date": pair_counts[lab],
            "orphan_event_rows_for_process_date": 0,
            **{f"{m}_rows": mart_counts[m][lab] for m in preset.MART_DEFINITIONS},
        }
        rows += [(lab, name, str(int(values[name]))) for name in RUN_METRIC_NAMES]
    metrics = spark.createDataFrame(rows, METRICS_SCHEMA)
    replace_partitions(metrics, metrics_path, "process_date", labels)
    log.info("run %s finished", labels if len(labels) < 4 else f"{labels[0]}..{labels[-1]}")
    return stored_metrics(spark, layout, labels)


def _label_counts(scope: Scope) -> list:
    """Observed row counts per label of a table partitioned by reg_date."""
    if scope.dates is None:
        return [F.count(F.lit(1)).alias(f"n:{preset.ALL_SCOPE}")]
    return [F.count_if(F.col("reg_date") == F.lit(d).cast("date")).alias(f"n:{d}") for d in scope.dates]


METRICS_READ_SCHEMA = T.StructType(
    [T.StructField("metric_name", T.StringType()), T.StructField("metric_value", T.StringType()), T.StructField("process_date", T.StringType())]
)


def stored_metrics(spark: SparkSession, layout: Layout, labels: Sequence[str] | None = None) -> DataFrame:
    """The stored run metrics (optionally of some labels)."""
    df = read_parquet(spark, layout.quality("run_metrics"), METRICS_READ_SCHEMA).select(
        "process_date", "metric_name", "metric_value"
    )
    return df if labels is None else df.where(F.col("process_date").isin(list(labels)))


def completed_labels(spark: SparkSession, layout: Layout) -> set[str]:
    """Labels whose run metrics are stored, i.e. runs that finished."""
    rows = stored_metrics(spark, layout).select("process_date").distinct().collect()
    return {r[0] for r in rows}


def daily_run(spark, layout, impressions, events, process_date: str | None, refresh=False, stop_after=None, strict=False) -> DataFrame:
    """The scheduled job for one process date, or every date when None."""
    label = validate_process_date(process_date)
    scope = Scope(None) if label == preset.ALL_SCOPE else Scope((label,))
    return run_job(spark, layout, impressions, events, scope, refresh, stop_after, strict)


def backfill(spark, layout, impressions, events, start: str, end: str, refresh=False) -> DataFrame:
    """Every date of the inclusive range, each as its own daily run, in one pass."""
    validate_process_date(start)
    validate_process_date(end)
    return run_job(spark, layout, impressions, events, Scope(tuple(date_range(start, end))), refresh)
