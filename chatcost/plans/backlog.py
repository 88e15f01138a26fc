"""Several sync days staged in one pass, for daily fact runs that catch up.

Staging ranks every synced copy of a message, conversation and review. A run that has many days to load would do that anew
for each of them. Here it is done once: every staged message carries the nights on which it is the newest copy, with the
review and user known then, so a day's run reads just its late-data window as that day saw it. Prices aren't
joined here; each day takes them from the history that it has stored.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatcost.functions.dates import date_key
from chatcost.operators.incremental import since
from chatcost.operators.nights import FROM, NIGHTS, TO, newest_by_night, visible_left_join
from chatcost.plans import marts, staging
from chatcost.plans.snapshot import apply_model_syncs, sync_digests
from chatcost.schemas import FACT_COLUMNS
from chatcost.sources.ingest import land_keyed, land_keyed_for_staging
from chatcost.sources.store import TableStore

STAGED = "backlog/staged_messages"
# Most rows that one task merges in a day's run. A shuffle takes longer than the merge of so few.
ONE_TASK_ROWS = 100_000
PART, STAGED_PART = "date_key", "_staged_date_key"


class Backlog:
    """The messages of all syncs up to the day ``last``, staged once and stored by the day they were written.

    ``raw`` maps table names to every row synced until then, and ``sync_day`` gives the day of a row's sync.
    """

    def __init__(self, store: TableStore, raw, sync_day: Column, last: dt.date):
        self.store, self.last = store, last
        self._ran: tuple = (None, None)  # day and cutoff of the run before
        self._priced: tuple | None = None
        self._histories: dict = {}
        self._ahead = ThreadPoolExecutor(1)
        self._prices: tuple = (None, None)  # the newest history and its files
        end = last + dt.timedelta(days=1)
        latest = partial(newest_by_night, night=sync_day, end=end)
        messages = staging.stg_messages(land_keyed_for_staging(raw["raw_messages"], latest=latest), NIGHTS).drop("_extracted_at")
        conversations = staging.stg_conversations(land_keyed(raw["raw_conversations"], latest=latest), NIGHTS)
        # The unknown conversation is there on all nights.
        conversations = conversations.withColumns({FROM: F.coalesce(FROM, F.lit("0001-01-01").cast("date")), TO: F.coalesce(TO, F.lit(end))})
        reviews = staging.stg_message_reviews(raw["raw_message_reviews"], latest, NIGHTS).withColumnsRenamed(
            {"rating": "message_rating", "review_category": "message_review_category"})
        staged = visible_left_join(messages, reviews, "id", "message_id", ["message_rating", "message_review_category"])
        staged = visible_left_join(staged, conversations, "conversation_sk", "conversation_sk", ["user_sk"])
        store.overwrite(STAGED, staged.withColumn(PART, date_key("created_at")), partition_by=PART)
        self._note_days(store.read(STAGED))
        self.price_syncs = sync_digests(raw["raw_models"].withColumn("_day", sync_day))

    def close(self) -> None:
        """Stop applying prices ahead; call it when the run ends or fails."""
        self._ahead.shutdown(wait=True, cancel_futures=True)

    def _note_days(self, staged: DataFrame) -> None:
        """Note when each partition has rows to see and how many, and which older partitions a message may leave on a day; a few rows for each day."""
        seen = staged.groupBy(PART).agg(F.min(FROM), F.max(TO), F.count(F.lit(1))).collect()
        self._seen = {r[0]: (r[1], r[2]) for r in seen}
        self._rows = {r[0]: r[3] for r in seen}
        dates = staged.groupBy("id").agg(F.collect_set(F.struct(FROM, PART)).alias("new")).filter(F.size("new") > 1)
        moves = dates.select(F.explode("new").alias("new"), F.col("new").alias("old")).select("new", F.explode("old").alias("old"))
        moves = moves.filter((F.col(f"old.{PART}") < F.col(f"new.{PART}")) & (F.col(f"old.{FROM}") < F.col(f"new.{FROM}")))
        self._left: dict[dt.date, set] = defaultdict(set)
        for r in moves.select(f"new.{FROM}", f"old.{PART}").distinct().collect():
            self._left[r[0]].add(r[1])

    def fact_since(self, day: dt.date, cutoff: dt.datetime | None, history: DataFrame) -> DataFrame:
        """The fact over the messages from a cutoff on (None: all), as the syncs up to a day have them, at the prices of a stored history."""
        if self._priced is None or self._priced[0] is not history:  # planned once for each version of the history
            staged = self.store.read(STAGED).withColumnRenamed(PART, STAGED_PART)
            self._priced = history, marts.priced_messages(staged, marts.dim_models(history), sized=True, also=[*NIGHTS, STAGED_PART])
        first = 0 if cutoff is None else int(cutoff.strftime("%Y%m%d"))
        parts = [k for k, (begin, end) in self._seen.items() if k >= first and begin <= day < end]
        seen = (F.col(FROM) <= F.lit(day)) & (F.col(TO) > F.lit(day)) & since(F.col("created_at"), cutoff)
        return self._priced[1].filter(F.col(STAGED_PART).isin(parts) & seen).select(*FACT_COLUMNS)

    def history(self, day: dt.date, raw_models: Callable[[dt.date], DataFrame], name: str) -> DataFrame:
        """The price history as of a day. The days after it are applied meanwhile, each stored as a version of its own."""
        if not self._histories:
            days = [day + dt.timedelta(days=i) for i in range((self.last - day).days + 1)]
            for d in days:
                self._histories[d] = self._ahead.submit(self._apply_prices, d, raw_models, name)
        return self._histories[day].result()

    def _apply_prices(self, day: dt.date, raw_models: Callable[[dt.date], DataFrame], name: str) -> DataFrame:
        history = apply_model_syncs(self.store, name, raw_models(day), [s for s in self.price_syncs if s["day"] <= day])
        files = set(history.inputFiles())
        if files != self._prices[1]:
            self._prices = history, files
        return self._prices[0]

    def few_rows(self, day: dt.date, cutoff: dt.datetime, older: list[int]) -> bool:
        """Whether one task can merge a day's window and the stored rows of its partitions, which hold no more rows than were staged there."""
        first = int(cutoff.strftime("%Y%m%d"))
        rows = sum(n for k, n in self._rows.items() if (k >= first or k in older) and self._seen[k][0] <= day)
        return 2 * rows <= ONE_TASK_ROWS

    def older_partitions(self, day: dt.date, cutoff: dt.datetime) -> list[int]:
        """Partitions before the window that may hold a stored message which is in the window now.

        Those are messages that a sync since the run before moved to a later date. After the first run here, or when the
        window reaches further back than before, all syncs count.
        """
        since, reached = self._ran
        again = since is None or since >= day or cutoff < reached
        self._ran = day, cutoff
        first = int(cutoff.strftime("%Y%m%d"))
        return sorted({k for d, left in self._left.items() if d <= day and (again or d > since) for k in left if k < first})


class BacklogDay:
    """One day of a backlog: the raw tables as synced up to it, and its late-data window already staged.

    ``synced_by`` returns the raw tables as synced up to a day.
    """

    def __init__(self, backlog: Backlog, synced_by: Callable, day: dt.date):
        self.backlog, self.synced_by, self.day = backlog, synced_by, day

    def __getitem__(self, name: str) -> DataFrame:
        return self.synced_by(self.day)[name]

    def history(self, name: str) -> DataFrame:
        return self.backlog.history(self.day, lambda day: self.synced_by(day)["raw_models"], name)

    def fact_since(self, cutoff: dt.datetime | None, history: DataFrame) -> DataFrame:
        return self.backlog.fact_since(self.day, cutoff, history)

    def older_partitions(self, cutoff: dt.datetime) -> list[int]:
        return self.backlog.older_partitions(self.day, cutoff)

    def few_rows(self, cutoff: dt.datetime, older: list[int]) -> bool:
        return self.backlog.few_rows(self.day, cutoff, older)
