"""Streams over learners' messages and reviews: study sessions closed as they end, and reviews matched with their answers.

A feed is a folder with a subfolder of Parquet files for each sync day, and a mark for each complete day (see
``jobs.mark_complete``). A micro-batch takes one or more complete days. What later days may still change is kept as stored
state. Each table notes the batch that it holds, and those that others are derived from are written last, so a batch
that runs again after a failure goes on from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatcost.operators.dedup import latest_per_key
from chatcost.plans.marts import UNKNOWN_USER_SK
from chatcost.plans.staging import review_time, stg_messages, valid_message_reviews
from chatcost.schemas import RAW
from chatcost.sources.ingest import already_applied, batch_property, digest_texts
from chatcost.sources.store import TableStore
from chatcost.streaming.jobs import COMPLETE, SYNC_DAY, _batch_id

CLOSED, LATE, OPEN, TOPS, SEEN = (f"live_sessions/{t}" for t in ("closed", "late", "open", "tops", "seen"))
MATCHES, WAITING_MESSAGES, WAITING_REVIEWS, MATCHED_KEYS = (f"live_reviews/{t}" for t in ("matches", "messages", "reviews", "seen"))
GAP = "interval 30 minutes"
WAIT = "interval 72 hours"
STRETCH = "user_sk string, started timestamp_ntz, ended timestamp_ntz, messages bigint"
SESSION = "user_sk string, session_started_at timestamp_ntz, session_ended_at timestamp_ntz, messages bigint"
MESSAGE = "message_id string, model_id string, created_at timestamp_ntz, synced_at timestamp_ntz"
REVIEW = "review_id bigint, review_message_id string, rating string, review_category string, reviewed_at timestamp_ntz, review_synced_at timestamp_ntz"
MATCH = ("review_id bigint, message_id string, rating string, review_category string, model_id string, message_created_at timestamp_ntz, "
         "reviewed_at timestamp_ntz, matched_at timestamp_ntz")


def complete_days(spark: SparkSession, feed: str, table: str, per_batch: int) -> DataFrame:
    """A stream of a feed's complete days, oldest first: table, day."""
    marks = spark.readStream.schema("day string").option("maxFilesPerTrigger", per_batch).text(f"{feed}/{COMPLETE}")
    return marks.select(F.lit(table).alias("table"), "day")


def read_days(spark: SparkSession, feed: str, table: str, days: list[str]) -> DataFrame:
    """All rows of some days of a feed."""
    if not days:
        return spark.createDataFrame([], RAW[table])
    return spark.read.schema(RAW[table]).parquet(*[f"{feed}/{SYNC_DAY}={d}" for d in days])


def stored_or_empty(store: TableStore, name: str, schema: str) -> DataFrame:
    return store.read(name) if store.exists(name) else store.spark.createDataFrame([], schema)


def _store_once(store: TableStore, name: str, rows: DataFrame, batch: str, replace: bool = False) -> None:
    """Append a batch's rows to a stored table, or replace it, unless the table holds the batch."""
    if not already_applied(store, name, batch):
        (store.overwrite if replace else store.append)(name, rows, properties=batch_property(batch))


def _run(marks: DataFrame, checkpoint: str, each) -> None:
    """Apply ``each`` to every micro-batch of the marks present now."""
    q = marks.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# -- sessions ------------------------------------------------------------------------
def _join_up(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """Join stretches of the same keys that lie at most 30 minutes apart."""
    in_order = Window.partitionBy(*keys).orderBy("started", "ended").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("started") > before + F.expr(GAP)).cast("int"), F.lit(1))
    joined = stretches.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order)).groupBy(*keys, "session")
    return joined.agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("messages").alias("messages")).drop("session")


def live_study_sessions(spark: SparkSession, feed: str, conversations: DataFrame, store: TableStore, checkpoint: str, days_per_batch: int = 32) -> DataFrame:
    """Close study sessions while messages stream in: user_sk, session_started_at, session_ended_at, messages.

    A sync day's mark is the newest message of all earlier days, less 72 hours. Of a message the first copy counts; if it was written before its day's
    mark it is late and goes to a table of its own. A session is written once, when it ended more than 30 minutes before the newest
    mark and no message can reach it any more. ``conversations`` are the staged ones, which name each message's user.
    """
    users = conversations.select("conversation_sk", "user_sk").where(F.col("user_sk") != UNKNOWN_USER_SK)

    def each(marks: DataFrame, epoch: int) -> None:
        batch, days = _batch_id(store, checkpoint, epoch), [r.day for r in marks.collect()]
        if already_applied(store, SEEN, batch):
            return
        day = F.to_date("_extracted_at").alias("sync_day")
        messages = stg_messages(digest_texts(read_days(spark, feed, "raw_messages", days))).select("id", "conversation_sk", "created_at", "_extracted_at", day).persist()
        try:
            tops = messages.groupBy("sync_day").agg(F.max("created_at").alias("top"))
            every = stored_or_empty(store, TOPS, "sync_day date, top timestamp_ntz").unionByName(tops)
            by_day = every.groupBy("sync_day").agg(F.max("top").alias("top"))  # one row for each sync day
            earlier = F.max("top").over(Window.partitionBy(F.lit(0)).orderBy("sync_day").rowsBetween(Window.unboundedPreceding, -1))
            by_day = by_day.select("sync_day", (earlier - F.expr(WAIT)).alias("mark"))
            first = latest_per_key(messages, ["id"], [F.col("_extracted_at"), F.col("created_at"), F.col("conversation_sk")])
            first = first.join(stored_or_empty(store, SEEN, "id string"), "id", "left_anti").join(F.broadcast(by_day), "sync_day", "left")
            late = F.coalesce(F.col("created_at") < F.col("mark"), F.lit(False))
            stretches = first.where(~late).join(users, "conversation_sk").select(
                "user_sk", F.col("created_at").alias("started"), F.col("created_at").alias("ended"), F.lit(1).cast("bigint").alias("messages"), F.to_date("created_at").alias("day"))
            in_days = _join_up(stretches, ["user_sk", "day"]).drop("day")
            sessions = _join_up(in_days.unionByName(stored_or_empty(store, OPEN, STRETCH)), ["user_sk"])
            newest = every.agg(F.max("top")).first()[0]
            over = F.col("ended") + F.expr(GAP) < F.lit(newest).cast("timestamp_ntz") - F.expr(WAIT)
            over = F.coalesce(over, F.lit(False))
            _store_once(store, LATE, first.where(late).select("id", "conversation_sk", "created_at", "_extracted_at"), batch)
            _store_once(store, CLOSED, sessions.where(over).select("user_sk", F.col("started").alias("session_started_at"), F.col("ended").alias("session_ended_at"), "messages"), batch)
            _store_once(store, OPEN, sessions.where(~over), batch, replace=True)
            _store_once(store, TOPS, tops, batch)
            _store_once(store, SEEN, first.select("id"), batch)
        finally:
            messages.unpersist()

    _run(complete_days(spark, feed, "raw_messages", days_per_batch), checkpoint, each)
    return stored_or_empty(store, CLOSED, SESSION)


# -- reviews ---------------------------------------------------------------------------
def _matches(reviews: DataFrame, messages: DataFrame) -> DataFrame:
    """Reviews with the message they judge, synced at most 72 hours apart."""
    near = (F.col("synced_at") <= F.col("review_synced_at") + F.expr(WAIT)) & (F.col("review_synced_at") <= F.col("synced_at") + F.expr(WAIT))
    return reviews.join(messages, (F.col("review_message_id") == F.col("message_id")) & near).select(
        "review_id", "message_id", "rating", "review_category", "model_id", F.col("created_at").alias("message_created_at"), "reviewed_at",
        F.greatest("synced_at", "review_synced_at").alias("matched_at"))


def live_review_matching(spark: SparkSession, message_feed: str, review_feed: str, store: TableStore, checkpoint: str, days_per_batch: int = 32) -> DataFrame:
    """Match reviews with the messages they judge while both stream in, whichever comes first and however far one runs ahead.

    The first copy of each review and message counts. Rows wait for their partner until the other stream has passed them by 72
    hours, and are then forgotten; only their ids are kept, so that a later copy isn't taken for a new row.
    """
    def each(marks: DataFrame, epoch: int) -> None:
        batch, rows = _batch_id(store, checkpoint, epoch), marks.collect()
        if already_applied(store, MATCHED_KEYS, batch):
            return
        seen = stored_or_empty(store, MATCHED_KEYS, "kind string, key string")
        known = lambda kind: seen.where(F.col("kind") == kind).select("key")
        days = {t: [r.day for r in rows if r.table == t] for t in ("raw_messages", "raw_message_reviews")}
        messages = stg_messages(digest_texts(read_days(spark, message_feed, "raw_messages", days["raw_messages"])))
        messages = latest_per_key(messages, ["id"], [F.col("_extracted_at"), F.col("created_at"), F.col("model_id")]).select(
            F.col("id").alias("message_id"), "model_id", "created_at", F.col("_extracted_at").alias("synced_at"))
        messages = messages.join(known("message"), F.col("message_id") == F.col("key"), "left_anti").persist()
        reviews = latest_per_key(valid_message_reviews(read_days(spark, review_feed, "raw_message_reviews", days["raw_message_reviews"])), ["id"], [F.col("_extracted_at")])
        reviews = reviews.select(F.col("id").alias("review_id"), F.col("message_id").alias("review_message_id"), "rating", F.col("category").alias("review_category"),
                                 review_time().alias("reviewed_at"), F.col("_extracted_at").alias("review_synced_at"))
        reviews = reviews.join(known("review"), F.col("review_id").cast("string") == F.col("key"), "left_anti").persist()
        try:
            old_messages, old_reviews = stored_or_empty(store, WAITING_MESSAGES, MESSAGE), stored_or_empty(store, WAITING_REVIEWS, REVIEW)
            _store_once(store, MATCHES, _matches(reviews, messages.unionByName(old_messages)).unionByName(_matches(old_reviews, messages)), batch)
            # How far each stream has come; days are complete, so no later row is older than the last day.
            passed = {t: F.lit(max(d, default=None)).cast("timestamp_ntz") for t, d in days.items()}
            waits = lambda synced, other: F.coalesce(F.col(synced) + F.expr(WAIT) >= passed[other], F.lit(True))
            _store_once(store, WAITING_MESSAGES, old_messages.unionByName(messages).where(waits("synced_at", "raw_message_reviews")), batch, replace=True)
            _store_once(store, WAITING_REVIEWS, old_reviews.unionByName(reviews).where(waits("review_synced_at", "raw_messages")), batch, replace=True)
            keys = messages.select(F.lit("message").alias("kind"), F.col("message_id").alias("key")).unionByName(
                reviews.select(F.lit("review").alias("kind"), F.col("review_id").cast("string").alias("key")))
            _store_once(store, MATCHED_KEYS, keys, batch)
        finally:
            messages.unpersist()
            reviews.unpersist()

    both = complete_days(spark, message_feed, "raw_messages", days_per_batch).unionByName(complete_days(spark, review_feed, "raw_message_reviews", days_per_batch))
    _run(both, checkpoint, each)
    return stored_or_empty(store, MATCHES, MATCH)
