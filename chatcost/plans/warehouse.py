"""Lazy wiring of every model over one folder of raw tables.

A :class:`Warehouse` builds each model on first use and hands out the same
DataFrame afterwards, so that a query names the models it needs and Spark
plans them as one job. ``before`` cuts every raw table at a sync time, which
gives the warehouse as it stood right after the syncs up to then.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chatcost.plans import marts, staging
from chatcost.plans.snapshot import model_price_history
from chatcost.sources.ingest import land_append_dedup, land_keyed, land_keyed_for_staging, newest_sync
from chatcost.session import configure
from chatcost.sources.raw import RawTables


class Warehouse:
    """Models over one raw folder.

    With a ``store``, each model is written to it once when first used and
    read back from there: queries that read the same models many times (the
    check suites) then scan stored tables instead of recomputing the joins,
    and their lineage stays short.
    """

    def __init__(self, spark: SparkSession, folder: str, before=None, store=None):
        configure(spark)
        self.spark = spark
        self.folder = folder
        self.raw = RawTables(spark, folder, before)
        self.store = store

    def _keep(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        if self.store is None:
            return df
        self.store.overwrite(name, df, partition_by=partition_by)
        return self.store.read(name)

    # landing
    @cached_property
    def landed_messages(self) -> DataFrame:
        return land_append_dedup(self.raw["raw_messages"])

    @cached_property
    def landed_conversations(self) -> DataFrame:
        return land_append_dedup(self.raw["raw_conversations"])

    @cached_property
    def landed_message_reviews(self) -> DataFrame:
        return land_append_dedup(self.raw["raw_message_reviews"])

    @cached_property
    def current_models(self) -> DataFrame:
        return newest_sync(self.raw["raw_models"])

    # staging
    @cached_property
    def stg_users(self) -> DataFrame:
        return self._keep("stg_users", staging.stg_users(self.raw["raw_user_subscriptions"]))

    @cached_property
    def stg_plans(self) -> DataFrame:
        return self._keep("stg_plans", staging.stg_plans(self.raw["raw_plans"]))

    @cached_property
    def stg_models(self) -> DataFrame:
        return self._keep("stg_models", staging.stg_models(self.current_models))

    @cached_property
    def stg_conversations(self) -> DataFrame:
        return self._keep("stg_conversations", staging.stg_conversations(land_keyed(self.raw["raw_conversations"])))

    @cached_property
    def stg_messages(self) -> DataFrame:
        return self._keep("stg_messages", staging.stg_messages(land_keyed_for_staging(self.raw["raw_messages"])))

    @cached_property
    def stg_app_reviews(self) -> DataFrame:
        return self._keep("stg_app_reviews", staging.stg_app_reviews(self.raw["raw_app_reviews"]))

    @cached_property
    def stg_message_reviews(self) -> DataFrame:
        return self._keep("stg_message_reviews", staging.stg_message_reviews(self.raw["raw_message_reviews"]))

    # history and marts
    @cached_property
    def model_history(self) -> DataFrame:
        return model_price_history(self.raw["raw_models"])

    @cached_property
    def dim_models(self) -> DataFrame:
        return self._keep("dim_models", marts.dim_models(self.model_history))

    @cached_property
    def dim_users(self) -> DataFrame:
        return self._keep("dim_users", marts.dim_users(self.stg_users, self.stg_plans, self.stg_app_reviews))

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)

    @cached_property
    def priced_messages(self) -> DataFrame:
        """The fact without users and reviews."""
        return marts.priced_messages(self.stg_messages, self.dim_models)

    @cached_property
    def fact(self) -> DataFrame:
        return self._keep("fct_messages", marts.fct_messages(self.stg_messages, self.stg_conversations,
                                                             self.dim_models, self.stg_message_reviews),
                          partition_by="date_key")
