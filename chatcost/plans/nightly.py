"""What every nightly build of a span published or blocked, worked out for all nights together.

One build for each night would read all tables again each time. Here every row of a model carries the nights on which a
build sees it: from ``visible_from`` until before ``visible_to``. A row appears on the night of its sync and leaves when a
better copy of its key arrives. Each check then adds up changes: a failing row adds one on its first night and takes one
off after its last, and running sums give the failures of each night. A table grows with the rows synced, not with
rows times nights.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatcost import constants as C
from chatcost.functions.costs import token_cost, usage_totals
from chatcost.functions.dates import date_key
from chatcost.operators.joins import broadcast_if_small
from chatcost.operators.nights import FROM, NIGHTS, TO, newest_by_night, visible_left_join
from chatcost.operators.quality import Check
from chatcost.plans import checks as K
from chatcost.plans import marts, staging
from chatcost.plans.build import PUBLISH_LINEAGE, lineage
from chatcost.plans.snapshot import model_price_history
from chatcost.session import shuffles_for
from chatcost.sources.ingest import land_keyed, land_keyed_for_staging
from chatcost.sources.raw import RAW_TABLES, RawTables
from chatcost.sources.store import TableStore

# Messages for each task that counts failures. A message has about ten values to count.
MESSAGES_PER_TASK = 20_000


class NightlyModels:
    """The models that the checks read, over all nights from ``first`` to ``last``, each written to the store once.

    Rows synced before the first night count as synced on it.
    """

    def __init__(self, spark: SparkSession, folder: str, store: TableStore, first: dt.date, last: dt.date):
        self.store, self.first, self.end = store, first, last + dt.timedelta(days=1)
        synced = RawTables(spark, folder, before=dt.datetime.combine(self.end, dt.time()))
        self.raw = {t: synced[t].withColumns({FROM: self.night("_extracted_at"), TO: F.lit(self.end)}) for t in RAW_TABLES}
        latest, keep = self.newest_rows, self._keep
        self.stg_users = keep("stg_users", staging.stg_users(synced["raw_user_subscriptions"], latest, NIGHTS))
        self.stg_plans = keep("stg_plans", staging.stg_plans(self.raw["raw_plans"], NIGHTS))
        self.stg_models = keep("stg_models", staging.stg_models(self.newest_price_list(self.raw["raw_models"]), NIGHTS))
        self.stg_conversations = keep("stg_conversations", staging.stg_conversations(
            land_keyed(synced["raw_conversations"], latest=latest), NIGHTS))
        self.stg_messages = keep("stg_messages", staging.stg_messages(
            land_keyed_for_staging(synced["raw_messages"], latest=latest), NIGHTS))
        self.stg_app_reviews = keep("stg_app_reviews", staging.stg_app_reviews(synced["raw_app_reviews"], latest, NIGHTS))
        self.stg_message_reviews = keep("stg_message_reviews", staging.stg_message_reviews(
            synced["raw_message_reviews"], latest, NIGHTS))
        self.dim_models = keep("dim_models", self._price_versions(synced["raw_models"]))
        self.dim_date = keep("dim_date", marts.dim_date(spark).withColumns({c: F.lit(None).cast("date") for c in NIGHTS}))
        users = visible_left_join(self.stg_users, self.stg_plans, "newest_plan_id", "id", ["plan_type"])
        users = visible_left_join(users, self.stg_app_reviews, "user_sk", "user_sk", ["latest_rating"])
        self.dim_users = keep("dim_users", users)
        self.fact = self.fct_messages = keep("fct_messages", self._fact())

    def night(self, synced_at: str | Column) -> Column:
        return F.greatest(F.to_date(synced_at), F.lit(self.first))

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Store a model; rows without nights of their own, as the unknown members, are there on all of them."""
        df = df.withColumns({FROM: F.coalesce(FROM, F.lit(self.first)), TO: F.coalesce(TO, F.lit(self.end))})
        self.store.overwrite(f"nightly/{name}", df.filter(F.col(FROM) < F.col(TO)))
        return self.store.read(f"nightly/{name}")

    def newest_rows(self, rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
        return newest_by_night(rows, keys, order, self.night("_extracted_at"), self.end)

    def newest_price_list(self, raw_models: DataFrame) -> DataFrame:
        """Each night's newest sync of the price list, visible until the next night with a sync."""
        syncs = raw_models.groupBy(FROM).agg(F.max("_extracted_at").alias("_newest"))  # one row a night
        syncs = syncs.select("_newest", F.coalesce(F.lead(FROM).over(Window.orderBy(FROM)), F.lit(self.end)).alias(TO))
        return raw_models.drop(TO).join(F.broadcast(syncs), F.col("_extracted_at") == F.col("_newest")).drop("_newest")

    def _price_versions(self, raw_models: DataFrame) -> DataFrame:
        """The model dimension: a version is open from the sync that brought it and closed from the sync that ended it.

        What ended it is the model's next version, or the first sync that no longer lists the model.
        """
        syncs = raw_models.select(F.col("_extracted_at").alias("_sync")).distinct()
        syncs = syncs.select("_sync", F.lead("_sync").over(Window.orderBy("_sync")).alias("_next"))  # one row a sync
        listed = raw_models.select("id", F.col("_extracted_at").alias("_sync")).join(F.broadcast(syncs), "_sync")
        again = F.lead("_sync").over(Window.partitionBy("id").orderBy("_sync"))
        missed = listed.withColumn("_again", again).filter(F.col("_next").isNotNull() & ~F.col("_again").eqNullSafe(F.col("_next")))
        missed = missed.groupBy("id").agg(F.collect_list("_next").alias("_missed"))
        begin = raw_models.agg(F.min("_extracted_at")).first()[0]
        versions = model_price_history(raw_models).join(missed, "id", "left")
        versions = versions.withColumn("_opened", F.greatest("_extracted_at", F.lit(begin).cast("timestamp_ntz")))
        following = F.lead("_opened").over(Window.partitionBy("id").orderBy("_opened"))
        dropped = F.array_min(F.filter("_missed", lambda t: t > F.col("_opened")))
        versions = versions.withColumn("_closed", F.least(following, dropped))

        def state(start: str, end: Column, valid_to: Column) -> Column:
            return F.struct(self.night(start).alias(FROM), end.alias(TO), valid_to.cast("timestamp_ntz").alias("valid_to"))
        closing = F.when(F.col("_closed").isNotNull(), self.night("_closed"))
        states = F.array_compact(F.array(
            state("_opened", closing, F.lit(C.OPEN_VERSION_END)),
            F.when(F.col("_closed").isNotNull(), state("_closed", F.lit(self.end), F.col("valid_to")))))
        return versions.select(F.col("id").alias("model_id"), "model_sk", "prompt_price_per_1k", "completion_price_per_1k",
                               "valid_from", F.explode(states).alias("s")).select("*", "s.*").drop("s")

    def _fact(self) -> DataFrame:
        """The message fact as far as its checks read it.

        Reviews never add or drop a row. A price version never fails a key check, since it comes from the dimension; a message
        without one needs the unknown model there, so every row names that. Costs fail on prices below zero only: see
        :func:`negative_costs`.
        """
        x = visible_left_join(self.stg_messages, self.stg_conversations, "conversation_sk", "conversation_sk", ["user_sk"])
        return x.select(F.col("id").alias("message_id"), "conversation_sk", "user_sk", "model_id",
                        F.lit(marts.UNKNOWN_MODEL_SK).alias("model_sk"), date_key("created_at").alias("date_key"),
                        "prompt_tokens", "completion_tokens", F.lit(0).alias("total_cost"),
                        (F.col("prompt_tokens") + F.col("completion_tokens")).alias("total_tokens"), "created_at", *NIGHTS)


def negative_costs(fact: DataFrame, dim_models: DataFrame) -> DataFrame:
    """Messages whose cost is below zero, on the nights on which a price below zero was in force for them."""
    below = dim_models.filter((F.col("prompt_price_per_1k") < 0) | (F.col("completion_price_per_1k") < 0))
    v = broadcast_if_small(below.select(F.col("model_id").alias("_model"), "prompt_price_per_1k", "completion_price_per_1k",
                                        "valid_from", "valid_to", F.col(FROM).alias("_from"), F.col(TO).alias("_to")))
    x = fact.join(v, (F.col("model_id") == F.col("_model")) & (F.col("valid_from") <= F.col("created_at"))
                  & (F.col("created_at") < F.col("valid_to")))
    costs = [token_cost("prompt_tokens", "prompt_price_per_1k"), token_cost("completion_tokens", "completion_price_per_1k")]
    total = usage_totals("prompt_tokens", "completion_tokens", *costs)[1]
    return x.select(total.alias("total_cost"), F.greatest(FROM, "_from").alias(FROM), F.least(TO, "_to").alias(TO)).filter(
        (F.col(FROM) < F.col(TO)) & (F.col("total_cost") < 0))


def just_synced(df: DataFrame, failing: Column) -> DataFrame:
    """The failing rows, on the night of their sync only."""
    synced = F.to_date("_extracted_at")
    x = df.filter(failing).withColumns({FROM: F.greatest(FROM, synced), TO: F.least(TO, F.date_add(synced, 1))})
    return x.filter(F.col(FROM) < F.col(TO))


def late_conversations(stg_messages: DataFrame, stg_conversations: DataFrame) -> DataFrame:
    """Messages dated before their conversation, on the nights that see both rows; the unknown conversation is exempt."""
    conv = stg_conversations.filter(F.col("id") != C.UNKNOWN_CONVERSATION).select(
        F.col("conversation_sk").alias("_sk"), F.col("created_at").alias("_created"), F.col(FROM).alias("_from"), F.col(TO).alias("_to"))
    x = stg_messages.join(conv, (F.col("conversation_sk") == F.col("_sk")) & (F.col("created_at") < F.col("_created")))
    x = x.select("id", F.greatest(FROM, "_from").alias(FROM), F.least(TO, "_to").alias(TO))
    return x.filter(F.col(FROM) < F.col(TO))


def nightly_checks(m: NightlyModels) -> list[Check]:
    """The checks of the nightly report over models with nights.

    Left out are the two sums that the fact's own arithmetic makes true.
    """
    imputed = lambda time: F.col(time) == F.col("_extracted_at")
    assertions = {
        "assert_message_order": ("stg_messages", late_conversations(m.stg_messages, m.stg_conversations)),
        "assert_conversation_time_fallback": ("stg_conversations", just_synced(m.stg_conversations, imputed("created_at"))),
        "assert_message_time_fallback": ("stg_messages", just_synced(m.stg_messages, imputed("created_at"))),
        "assert_model_time_fallback": ("stg_models", just_synced(m.stg_models, imputed("updated_at"))),
        "assert_user_time_fallback": ("stg_users", just_synced(m.stg_users, imputed("start_of_newest_plan"))),
        "assert_token_bounds": ("raw_messages", just_synced(m.raw["raw_messages"], K.bad_token_counts())),
        "assert_price_range": ("stg_models", just_synced(m.stg_models, K.price_out_of_range())),
        "assert_sentinel_integrity": ("stg_models", m.stg_models.filter(K.altered_unknown_model())),
        "assert_plan_interval": ("stg_users", just_synced(m.stg_users, K.plan_ends_before_start())),
    }
    out = K.source_check_list(m.raw, m.newest_price_list) + K.staging_check_list(m) + K.mart_check_list(m)
    for c in out:
        if c.name == "expression:fct_messages.total_cost>=0":
            c.df = negative_costs(m.fact, m.dim_models)
    return out + [Check(name, "assertion", table, df, warn_if=C.ASSERTION_THRESHOLDS[name][0],
                        error_if=C.ASSERTION_THRESHOLDS[name][1]) for name, (table, df) in assertions.items()]


def _entries(c: Check) -> list[tuple[DataFrame, bool, Column]]:
    """What a check counts: a table, whether it is the one compared with, and the value counted (NULL: not counted)."""
    one = F.lit("")
    if c.kind == "not_null":
        return [(c.df, False, F.when(F.col(c.column).isNull(), one))]
    if c.kind == "expression":
        return [(c.df, False, F.when(~c.expr, one))]
    if c.kind == "assertion":
        return [(c.df, False, one)]
    if c.kind == "equal_rowcount":
        return [(c.df, False, one), (c.other, True, one)]
    if c.kind == "accepted_values":
        return [(c.df, False, F.when(~F.col(c.column).isin(c.values), F.col(c.column)))]
    if c.kind == "relationships":
        return [(c.df, False, F.col(c.column)), (c.parent, True, F.col(c.parent_column))]
    return [(c.df, False, F.col(c.column))]


def nightly_failures(checks: list[Check], end: dt.date) -> DataFrame:
    """(check_name, build_date, failures) for each check and each night before ``end`` on which it fails.

    Equal values that come and go on the same nights are counted before the shuffle.
    """
    tables: dict[int, DataFrame] = {}
    counted: dict[int, list[Column]] = defaultdict(list)
    for c in checks:
        for df, other, value in _entries(c):
            tables[id(df)] = df
            counted[id(df)].append(F.struct(F.lit(c.name).alias("check_name"), F.lit(other).alias("other"),
                                            value.cast("string").alias("value")))
    parts = [tables[t].select(*NIGHTS, F.explode(F.array(*entries)).alias("e")).select(*NIGHTS, "e.*")
             .filter(F.col("value").isNotNull()).groupBy("check_name", "other", "value", *NIGHTS).agg(F.count(F.lit(1)).alias("n"))
             for t, entries in counted.items()]
    steps = F.array(F.struct(F.col(FROM).alias("night"), F.col("n")), F.struct(F.col(TO).alias("night"), (-F.col("n")).alias("n")))
    changes = reduce(DataFrame.unionByName, parts).select("check_name", "other", "value", F.explode(steps).alias("s"))
    changes = changes.groupBy("check_name", "value", F.col("s.night").alias("night")).agg(
        F.sum(F.when(~F.col("other"), F.col("s.n")).otherwise(0)).alias("n"),
        F.sum(F.when(F.col("other"), F.col("s.n")).otherwise(0)).alias("others"))

    by_value = Window.partitionBy("check_name", "value").orderBy("night")
    now = changes.select("check_name", "value", "night", F.sum("n").over(by_value).alias("n"), F.sum("others").over(by_value).alias("others"))
    of_kind = lambda kind: F.col("check_name").isin([c.name for c in checks if c.kind == kind])
    failing = (F.when(of_kind("unique"), (F.col("n") > 1).cast("bigint"))
               .when(of_kind("accepted_values"), (F.col("n") > 0).cast("bigint"))
               .when(of_kind("relationships"), F.when(F.col("others") == 0, F.col("n")).otherwise(0))
               .when(of_kind("equal_rowcount"), F.abs(F.col("n") - F.col("others")))
               .otherwise(F.col("n")))
    now = now.withColumn("failing", failing)
    steps = now.select("check_name", "night", (F.col("failing") - F.lag("failing", 1, 0).over(by_value)).alias("step"))
    totals = steps.filter(F.col("step") != 0).groupBy("check_name", "night").agg(F.sum("step").alias("step"))
    by_check = Window.partitionBy("check_name").orderBy("night")  # one row a night at most
    totals = totals.select("check_name", "night", F.sum("step").over(by_check).alias("failures"),
                           F.coalesce(F.lead("night").over(by_check), F.lit(end)).alias("until"))
    totals = totals.filter((F.col("failures") > 0) & (F.col("night") < F.lit(end)))
    return totals.select("check_name", F.explode(F.sequence("night", F.date_sub("until", 1))).alias("build_date"), "failures")


def published_version_history(spark: SparkSession, store: TableStore, folder: str, first: dt.date, last: dt.date) -> DataFrame:
    """One row per night and mart: whether that night's build published it, what readers saw then, and what blocked it.

    A mart is blocked by an error in a check of its own or of anything it is built from. Readers then keep the version of
    the last night that published it. The outcome is stored as ``checks/published_versions``.
    """
    models = NightlyModels(spark, folder, store, first, last)
    checks = nightly_checks(models)
    blocks = [(c.name, mart, c.error_if) for mart in PUBLISH_LINEAGE for c in checks if c.table in lineage(mart) and c.error_if is not None]
    blocks = spark.createDataFrame(blocks, "check_name string, table_name string, error_if bigint")
    errors = nightly_failures(checks, models.end).join(F.broadcast(blocks), "check_name").filter(F.col("failures") >= F.col("error_if"))
    errors = errors.groupBy("build_date", "table_name").agg(
        F.array_join(F.array_sort(F.collect_list("check_name")), ",").alias("blocking_checks"))
    nights = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("build_date"))
    builds = nights.select("build_date", F.explode(F.array(*map(F.lit, PUBLISH_LINEAGE))).alias("table_name"))
    published = F.col("blocking_checks").isNull()
    so_far = Window.partitionBy("table_name").orderBy("build_date")
    out = builds.join(errors, ["build_date", "table_name"], "left").select(
        "build_date", "table_name", F.when(published, "published").otherwise("blocked").alias("status"),
        F.last(F.when(published, F.col("build_date")), ignorenulls=True).over(so_far).alias("visible_build_date"), "blocking_checks")
    with shuffles_for(spark, models.stg_messages.count(), MESSAGES_PER_TASK):
        store.overwrite("checks/published_versions", out)
    return store.read("checks/published_versions")
