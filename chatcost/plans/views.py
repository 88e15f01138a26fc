"""The staging models as SQL views over the raw tables.

A view is stored as its SQL text and resolved on each read, so it lists the raw files anew and shows rows that have landed
since it was created. The staged rows equal those of ``plans.staging``; they are never stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatcost.schemas import RAW
from chatcost.session import configure, raw_path
from chatcost.sources.ingest import DIGESTED_TEXTS

# {table} stands for a scan of a raw table, {newest_table} for its newest row per id.
STAGING_VIEWS = {
    "stg_users": """
        SELECT user_id, md5(user_id) AS user_sk, coalesce(plan_id, 'unknown_plan') AS newest_plan_id,
               began AS start_of_newest_plan, end_time AS end_of_newest_plan, _extracted_at
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY began DESC, plan_id DESC NULLS FIRST, id DESC) AS place
              FROM (SELECT *, coalesce(start_time, _extracted_at) AS began FROM {raw_user_subscriptions})
              WHERE user_id IS NOT NULL AND (end_time IS NULL OR end_time >= began))
        WHERE place = 1
        UNION ALL
        SELECT 'unknown_user', md5('unknown_user'), 'unknown_plan', TIMESTAMP_NTZ '1900-01-01 00:00:00',
               TIMESTAMP_NTZ '9999-12-31 23:59:59', TIMESTAMP_NTZ '1900-01-01 00:00:01'""",
    "stg_plans": """
        SELECT id, plan_type FROM {raw_plans} WHERE plan_type IN ('Free', 'Basic', 'Ultra')
        UNION ALL SELECT 'unknown_plan', 'unknown_plan_type'""",
    "stg_models": """
        SELECT id, md5(id || ' - ' || date_format(coalesce(updated_at, _extracted_at), 'yyyy-MM-dd HH:mm:ss.SSSSSS')) AS model_sk,
               coalesce(provider, id) AS provider, coalesce(is_active, false) AS is_active,
               coalesce(updated_at, _extracted_at) AS updated_at,
               CAST(coalesce(prompt_price_per_1k, 0) AS DECIMAL(10,5)) AS prompt_price_per_1k,
               CAST(coalesce(completion_price_per_1k, 0) AS DECIMAL(10,5)) AS completion_price_per_1k, _extracted_at
        FROM {raw_models} WHERE _extracted_at = (SELECT max(_extracted_at) FROM {raw_models})
        UNION ALL
        SELECT 'unknown_model', md5('unknown_model'), 'unknown_provider', false, TIMESTAMP_NTZ '1900-01-01 00:00:00',
               CAST(0 AS DECIMAL(10,5)), CAST(0 AS DECIMAL(10,5)), TIMESTAMP_NTZ '1900-01-01 00:00:01'""",
    "stg_conversations": """
        SELECT id, md5(id) AS conversation_sk, md5(coalesce(user_id, 'unknown_user')) AS user_sk,
               coalesce(created_at, _extracted_at) AS created_at, _extracted_at
        FROM {newest_raw_conversations}
        UNION ALL
        SELECT 'unknown_conversation', md5('unknown_conversation'), md5('unknown_user'), TIMESTAMP_NTZ '1900-01-01 00:00:00',
               TIMESTAMP_NTZ '1900-01-01 00:00:01'""",
    "stg_messages": """
        SELECT id, md5(coalesce(conversation_id, 'unknown_conversation')) AS conversation_sk,
               coalesce(model_id, 'unknown_model') AS model_id, prompt_tokens, completion_tokens, is_error,
               user_prompt IS NOT NULL AS is_user_prompt, user_file_url IS NOT NULL AS is_user_uploaded_file,
               model_answer_file_url IS NOT NULL AS is_model_answer_file, model_answer_text IS NOT NULL AS is_model_answer_text,
               coalesce(created_at, _extracted_at) AS created_at, _extracted_at
        FROM {newest_raw_messages}
        WHERE prompt_tokens > 0 AND completion_tokens >= 0
          AND is_error = (model_answer_text IS NULL AND model_answer_file_url IS NULL)""",
    "stg_app_reviews": """
        SELECT md5(coalesce(user_id, 'unknown_user')) AS user_sk, coalesce(rating, 3) AS latest_rating
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY coalesce(created_at, _extracted_at) DESC, id DESC) AS place
              FROM {raw_app_reviews} WHERE rating IS NULL OR rating BETWEEN 1 AND 5)
        WHERE place = 1""",
    "stg_message_reviews": """
        SELECT id, message_id, rating, category AS review_category
        FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY coalesce(created_at, _extracted_at) DESC, id DESC) AS place
              FROM {raw_message_reviews}
              WHERE message_id IS NOT NULL AND rating IN ('like', 'dislike', '1_star', '5_star')
                AND category IN ('Speed', 'Relevance', 'Formatting', 'Accuracy'))
        WHERE place = 1""",
}


def _scan(folder: str, table: str) -> str:
    """The raw table's files as a subquery, with the declared column types. Texts that only need to be there are digests."""
    cols = [f"CAST({f'md5({f.name})' if f.name in DIGESTED_TEXTS else f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in RAW[table].fields]
    return f"(SELECT {', '.join(cols)} FROM parquet.`{raw_path(folder, table)}`)"


def _newest(folder: str, table: str) -> str:
    """The landed row of each id: newest event, then newest sync, ties by every column."""
    order = ["created_at", "_extracted_at", *RAW[table].fieldNames()]
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in order)}) "
            f"AS place FROM {_scan(folder, table)} WHERE id IS NOT NULL) WHERE place = 1)")


def create_staging_views(spark: SparkSession, folder: str) -> list[str]:
    """Create or replace the seven staging views of a folder of raw tables in the session, and return their names."""
    configure(spark)
    tables = {t: _scan(folder, t) for t in RAW}
    tables |= {f"newest_{t}": _newest(folder, t) for t in ("raw_conversations", "raw_messages")}
    for name, query in STAGING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.format(**tables)}")
    return list(STAGING_VIEWS)


def staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create the staging views, and count the rows that each of them shows."""
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("view_name"), "n_rows")
              for name in create_staging_views(spark, folder)]
    return reduce(DataFrame.unionByName, counts)
