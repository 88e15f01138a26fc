"""Erase what deleted accounts left in the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.operators.incremental import erase_rows, high_water_mark
from chatcost.sources.ingest import LAND_PART
from chatcost.sources.store import TableStore


def deleted_users(conversations: DataFrame, users: DataFrame) -> DataFrame:
    """User ids named by a conversation older than the copy of all accounts, which doesn't have them.

    Ids that only newer conversations name may be new sign-ups. An empty copy proves no deletion.
    """
    copied_at = high_water_mark(users, "_extracted_at")
    named = conversations.filter(F.col("_extracted_at") < F.lit(copied_at).cast("timestamp_ntz")).select("user_id")
    accounts = users.select(F.col("id").alias("user_id"))
    return named.filter(F.col("user_id").isNotNull()).distinct().join(accounts, "user_id", "left_anti")


def erase_deleted_users(store: TableStore, users: DataFrame) -> None:
    """Erase the conversations of deleted users, their messages and the reviews of these messages.

    The landed tables are ``landed/raw_conversations``, ``landed/raw_messages`` and ``landed/raw_message_reviews``.
    Conversations go last: they tell which users and messages to erase, so a run that starts again after a
    failure finds everything that is left. Afterwards no older version that this store object wrote keeps erased rows;
    versions written by other runs aren't touched and have to be removed by their owner.
    """
    conversations, messages = store.read("landed/raw_conversations"), store.read("landed/raw_messages")

    def keep(name: str, keys: DataFrame) -> DataFrame:
        store.overwrite(f"erasure/{name}", keys.distinct())
        return store.read(f"erasure/{name}")

    user_ids = keep("users", deleted_users(conversations, users))
    conversation_ids = keep("conversations", conversations.join(user_ids, "user_id", "left_semi").select(
        F.col("id").alias("conversation_id")))
    message_ids = keep("messages", messages.join(conversation_ids, "conversation_id", "left_semi").select("id"))
    erase_rows(store, "landed/raw_message_reviews", message_ids, "message_id", LAND_PART)
    erase_rows(store, "landed/raw_messages", conversation_ids, "conversation_id", LAND_PART)
    erase_rows(store, "landed/raw_conversations", user_ids, "user_id", LAND_PART)
    for name, keys in {"users": user_ids, "conversations": conversation_ids, "messages": message_ids}.items():
        store.write_empty(f"erasure/{name}", keys.schema)
    store.remove_old_versions()
