"""Builds that keep state in a table store.

* :func:`full_build` -- the nightly build: freshness, source checks, staging,
  snapshot, marts, all checks graded, failures stored, marts published only
  when no error blocks them.
* :func:`incremental_fact_run` -- one incremental load of the message fact:
  rebuild messages from the late-data window and merge them by message id.
* :func:`replay_daily` -- the daily schedule replayed over a span of days,
  each day resuming from the stored fact and price history.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatcost import constants as C
from chatcost.operators.incremental import assert_unique_keys, high_water_mark, lookback_cutoff, merge_recent, older_partitions
from chatcost.operators.joins import BROADCAST_ROW_LIMIT
from chatcost.operators.quality import failing_rows, grade_checks, source_freshness
from chatcost.plans import checks as K
from chatcost.plans import marts, staging
from chatcost.plans.backlog import Backlog, BacklogDay
from chatcost.plans.snapshot import apply_model_syncs
from chatcost.sources.ingest import (already_applied, batch_property, digest_texts, land_keyed,
                                     land_keyed_for_staging, land_keyed_since, newest_sync, since_event)
from chatcost.sources.raw import RawTables
from chatcost.sources.store import TableStore

FACT = "fct_messages"
HISTORY = "stg_models_snapshot"
FACT_PART = "date_key"

# Marts that can be published, and the models each one is built from.
PUBLISH_LINEAGE = {
    "dim_models": ["stg_models", "raw_models"],
    "dim_users": ["stg_users", "stg_plans", "stg_app_reviews", "raw_user_subscriptions", "raw_plans",
                  "raw_app_reviews"],
    "dim_date": ["stg_date"],
    "fct_messages": ["stg_messages", "stg_conversations", "stg_message_reviews", "dim_models",
                     "raw_messages", "raw_conversations", "raw_message_reviews"],
}


def lineage(table: str) -> set[str]:
    """The table and everything it is built from, transitively."""
    seen, todo = {table}, [table]
    while todo:
        for dep in PUBLISH_LINEAGE.get(todo.pop(), []):
            if dep not in seen:
                seen.add(dep)
                todo.append(dep)
    return seen


def audit_table_name(check_name: str) -> str:
    """A path-safe, collision-free table name for a check's audit table."""
    slug = re.sub(r"[^A-Za-z0-9]+", "_", check_name).strip("_")
    return f"audit/{slug}_{hashlib.md5(check_name.encode('utf-8')).hexdigest()[:8]}"


# -- fact batches -----------------------------------------------------------------
class FactInputs:
    """What the fact is built from, over raw tables as synced so far and a stored price history.

    ``raw`` maps table names to DataFrames; the history is as ``apply_model_syncs`` returns it, with its
    size checked. Each model is planned on first use only, so that a
    daily run plans just its late-data window.
    """

    def __init__(self, raw, history: DataFrame):
        self.raw = raw
        self.history = history

    @cached_property
    def stg_messages(self) -> DataFrame:
        return staging.stg_messages(land_keyed_for_staging(self.raw["raw_messages"]))

    @cached_property
    def stg_conversations(self) -> DataFrame:
        return staging.stg_conversations(land_keyed(self.raw["raw_conversations"]))

    @cached_property
    def stg_message_reviews(self) -> DataFrame:
        return staging.stg_message_reviews(self.raw["raw_message_reviews"])

    @cached_property
    def dim_models(self) -> DataFrame:
        return marts.dim_models(self.history)

    @property
    def fact(self) -> DataFrame:
        """The fact over every staged message."""
        return marts.fct_messages(self.stg_messages, self.stg_conversations, self.dim_models, self.stg_message_reviews, sized=True)

    def fact_since(self, window: LateWindow) -> DataFrame:
        """The fact over the staged messages of a late-data window.

        Only the window's copies of messages, and the conversations and reviews that they name, are ranked and joined.
        """
        ids, parents = window.keys("id"), window.keys("conversation_id")
        messages = staging.stg_messages(land_keyed_since(window.copies, self.raw["raw_messages"], window.cutoff, small=window.small))
        conversations = self.raw["raw_conversations"]
        conversations = staging.stg_conversations(land_keyed(conversations.join(parents, conversations["id"] == parents["conversation_id"], "left_semi")))
        reviews = self.raw["raw_message_reviews"].withColumnRenamed("id", "review_id")
        reviews = reviews.join(ids, reviews["message_id"] == ids["id"], "left_semi").withColumnRenamed("review_id", "id")
        reviews = staging.stg_message_reviews(reviews)
        if window.small:  # at most one conversation and review for each message
            conversations, reviews = F.broadcast(conversations), F.broadcast(reviews)
        return marts.fct_messages(messages, conversations, self.dim_models, reviews, sized=True)


class LateWindow:
    """The synced copies of messages from a cutoff on, kept while a run reads them several times.

    ``small`` tells that they were counted and may be broadcast. Use it in a ``with`` block.
    """

    def __init__(self, raw_messages: DataFrame, cutoff: dt.datetime):
        self.cutoff = cutoff
        self.copies = digest_texts(raw_messages.filter(F.col("id").isNotNull() & since_event(cutoff))).persist()
        self.small = self.copies.count() <= BROADCAST_ROW_LIMIT

    def keys(self, column: str) -> DataFrame:
        keys = self.copies.select(column)
        return F.broadcast(keys) if self.small else keys

    def __enter__(self) -> LateWindow:
        return self

    def __exit__(self, *_) -> None:
        self.copies.unpersist()


def store_fact(store: TableStore, fact: DataFrame, name: str = FACT, extra: dict | None = None) -> dict:
    """Take a message fact as the stored one, for incremental runs to go on from. A NULL or repeated message id is rejected."""
    assert_unique_keys(fact, "message_id", "fact")
    store.overwrite(name, fact, partition_by=FACT_PART)
    return store.set_properties(name, dict(extra or {}, max_created_at=_iso(high_water_mark(store.read(name), "created_at"))))


def fact_high_water(store: TableStore, name: str = FACT) -> dt.datetime | None:
    """Greatest created_at of the stored fact, read from its newest date partition only."""
    m = store.manifest(name)
    keys = [int(k) for k in (m or {}).get("partitions", {}) if k.isdigit()]
    if not keys:
        return None
    return (store.read(name).filter(F.col(FACT_PART) == max(keys))
            .agg(F.max("created_at")).first()[0])


def _iso(t: dt.datetime | None) -> str | None:
    return None if t is None else t.isoformat(sep=" ")


def stored_cutoff(store: TableStore, name: str = FACT, days: int = C.LOOKBACK_DAYS) -> dt.datetime | None:
    props = store.properties(name) if store.exists(name) else {}
    top = props.get("max_created_at")
    return lookback_cutoff(dt.datetime.fromisoformat(top) if top else None, days)


def full_refresh_fact(store: TableStore, models, name: str = FACT, extra: dict | None = None) -> dict:
    """Discard the stored fact and rebuild it from all source rows (history untouched)."""
    store.overwrite(name, models.fact, partition_by=FACT_PART)
    return store.set_properties(name, dict(extra or {}, max_created_at=_iso(fact_high_water(store, name))))


def incremental_fact_run(store: TableStore, raw, history, name: str = FACT, days: int = C.LOOKBACK_DAYS,
                         extra: dict | None = None) -> dict:
    """One incremental run: rebuild staged messages from the late-data window and merge them by message id.

    cutoff = greatest created_at in the stored fact minus ``days``; an empty
    target is a first run that loads everything. ``history`` is a function that returns the price history; it runs
    beside the steps that don't need it.
    """
    cutoff = stored_cutoff(store, name, days)
    noted = lambda top: dict(extra or {}, max_created_at=_iso(top))
    if cutoff is None:
        return merge_recent(store, name, FactInputs(raw, history()).fact, "message_id", FACT_PART, None, [], "created_at", noted)
    first = int(cutoff.strftime("%Y%m%d"))
    if isinstance(raw, BacklogDay):
        older = raw.older_partitions(cutoff)
        return merge_recent(store, name, raw.fact_since(cutoff, history()), "message_id", FACT_PART, first, older,
                            "created_at", noted, raw.few_rows(cutoff, older))
    with ThreadPoolExecutor(2) as beside:
        prices = beside.submit(history)
        with LateWindow(raw["raw_messages"], cutoff) as window:
            older = beside.submit(older_partitions, store, name, window.keys("id").withColumnRenamed("id", "message_id"), FACT_PART, first)
            batch = FactInputs(raw, prices.result()).fact_since(window)
            return merge_recent(store, name, batch, "message_id", FACT_PART, first, older.result(), "created_at", noted)


# -- daily runs ----------------------------------------------------------------------
def sync_step(store: TableStore, raw, batch_id: str) -> None:
    """The daily run after one sync: extend the price history, then load the fact.

    ``raw`` maps table names to every row synced up to and including this sync. The fact is
    loaded in full the first time, incrementally afterwards. A step whose ``batch_id`` the fact
    has applied is skipped, and the history skips syncs that it holds, so a step that runs
    again after a failure changes nothing twice.
    """
    if already_applied(store, FACT, batch_id):
        return
    staged, done = isinstance(raw, BacklogDay), batch_property(batch_id)
    history = partial(raw.history, HISTORY) if staged else partial(apply_model_syncs, store, HISTORY, raw["raw_models"])
    if store.exists(FACT):
        incremental_fact_run(store, raw, history, extra=done)
    else:
        models = SimpleNamespace(fact=raw.fact_since(None, history())) if staged else FactInputs(raw, history())
        full_refresh_fact(store, models, extra=done)


def replay_daily(spark: SparkSession, store: TableStore, folder: str, first: dt.date, last: dt.date) -> DataFrame:
    """Run the daily job for each day from first to last, resuming after the last stored day.

    Each day sees the rows synced until its end, and goes on from the stored history and fact. Messages of several days are
    staged in one pass.
    """
    synced_by = lambda day: RawTables(spark, folder, before=dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    done = store.properties(FACT).get("last_batch") if store.exists(FACT) else None
    day = first if done is None else dt.date.fromisoformat(done) + dt.timedelta(days=1)
    backlog = Backlog(store, synced_by(last), F.to_date("_extracted_at"), last) if day < last else None
    try:
        while day <= last:
            sync_step(store, BacklogDay(backlog, synced_by, day) if backlog else synced_by(day), day.isoformat())
            day += dt.timedelta(days=1)
    finally:
        if backlog:
            backlog.close()
    return store.read(FACT)


# -- full build ---------------------------------------------------------------------
def full_build(spark: SparkSession, store: TableStore, folder: str, as_of: dt.datetime,
               synced_before: dt.datetime | None = None) -> dict:
    """The nightly build. Returns the built tables, the report and the gate decision.

    ``synced_before`` builds from the rows synced until then, as that night's build saw them. Each mart
    notes the night before ``as_of`` as its build date.
    """
    raw = RawTables(spark, folder, before=synced_before)
    built_on = {"build_date": (as_of - dt.timedelta(microseconds=1)).date().isoformat()}

    fresh = source_freshness({t: raw[t] for t in C.FRESHNESS_LIMITS}, C.FRESHNESS_LIMITS, as_of)
    store.overwrite("checks/source_freshness", fresh)

    source_checks = K.source_check_list(raw)
    store.overwrite("checks/source", grade_checks(spark, source_checks, with_layer=True))

    built = SimpleNamespace()
    staged = {
        "stg_users": staging.stg_users(raw["raw_user_subscriptions"]),
        "stg_plans": staging.stg_plans(raw["raw_plans"]),
        "stg_models": staging.stg_models(newest_sync(raw["raw_models"])),
        "stg_conversations": staging.stg_conversations(land_keyed(raw["raw_conversations"])),
        "stg_messages": staging.stg_messages(land_keyed_for_staging(raw["raw_messages"])),
        "stg_app_reviews": staging.stg_app_reviews(raw["raw_app_reviews"]),
        "stg_message_reviews": staging.stg_message_reviews(raw["raw_message_reviews"]),
    }
    for name, df in staged.items():
        store.overwrite(f"build/{name}", df)
        setattr(built, name, store.read(f"build/{name}"))

    history = apply_model_syncs(store, HISTORY, raw["raw_models"])
    staging_checks = K.staging_check_list(built)
    store.overwrite("checks/staging", grade_checks(spark, staging_checks, with_layer=True))

    for name, df in {"dim_models": marts.dim_models(history),
                     "dim_users": marts.dim_users(built.stg_users, built.stg_plans, built.stg_app_reviews),
                     "dim_date": marts.dim_date(spark)}.items():
        store.overwrite(f"build/{name}", df, properties=built_on)
        setattr(built, name, store.read(f"build/{name}"))
    fact = marts.fct_messages(built.stg_messages, built.stg_conversations, built.dim_models,
                              built.stg_message_reviews)
    store.overwrite(f"build/{FACT}", fact, partition_by=FACT_PART, properties=built_on)
    built.fact = store.read(f"build/{FACT}")
    built.fct_messages = built.fact

    later = K.mart_check_list(built) + K.assertion_check_list(built, raw, as_of)
    store.overwrite("checks/mart", grade_checks(spark, later, with_layer=True))
    report = (store.read("checks/source").unionByName(store.read("checks/staging"))
              .unionByName(store.read("checks/mart")))
    store.overwrite("checks/report", report)
    report = store.read("checks/report")
    rows = report.collect()

    every = source_checks + staging_checks + later
    stored = store_check_failures(spark, store, every, rows)
    gate = publish_if_valid(spark, store, every, rows)
    return {"fact": built.fact, "report": report, "stored": stored, "gate": gate, "freshness": fresh}


def store_check_failures(spark: SparkSession, store: TableStore, checks, report_rows) -> DataFrame:
    """Write each failing check's rows to its own audit table; empty the tables of passing checks."""
    failures = {r["check_name"]: r["failures"] for r in report_rows}
    out = []
    for c in checks:
        table = audit_table_name(c.name)
        if failures.get(c.name, 0) > 0:
            store.overwrite(table, failing_rows(c), properties={"check_name": c.name})
            out.append((c.name, store.read(table).count()))
        elif store.exists(table):
            store.write_empty(table, store.read(table).schema, {"check_name": c.name})
    return spark.createDataFrame(out, "check_name string, stored_rows bigint")


def gate_decisions(checks, report_rows) -> list[tuple[str, int, str]]:
    status = {r["check_name"]: r["status"] for r in report_rows}
    owner = {c.name: c.table for c in checks}
    out = []
    for table in PUBLISH_LINEAGE:
        deps = lineage(table)
        errors = sum(1 for name, st in status.items() if st == "error" and owner.get(name) in deps)
        out.append((table, errors, "blocked" if errors > 0 else "published"))
    return out


def publish_if_valid(spark: SparkSession, store: TableStore, checks, report_rows) -> DataFrame:
    """Publish each candidate mart unless an error blocks it or anything it is built from.

    A published table is a manifest pointing at the built files, switched in
    one rename; a blocked table keeps its previous published version.
    """
    decisions = gate_decisions(checks, report_rows)
    for table, _, status in decisions:
        if status == "published":
            store.publish(f"build/{table}" if table != FACT else f"build/{FACT}", f"published/{table}")
    return spark.createDataFrame(decisions, "table_name string, error_checks bigint, status string")


def stored_mart_versions(spark: SparkSession, store: TableStore, marts_: list[str]) -> DataFrame:
    """One row per mart and build date in the store: the newest version built and the one that readers see."""
    rows = []
    for name in marts_:
        seen = store.properties(f"published/{name}").get("build_date")
        built = store.properties(f"build/{name}").get("build_date")
        for table, date in {f"published/{name}": seen, f"build/{name}": built}.items():
            if date is not None and (table.startswith("published/") or date != seen):
                rows.append((name, dt.date.fromisoformat(date), date == seen, store.read(table).count()))
    return spark.createDataFrame(rows, "table_name string, build_date date, is_visible boolean, n_rows bigint")
