"""Streaming jobs over viewer actions. Delivery is at least once, so duplicates can arrive at any time."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from clipgauge.functions.periods import (
    minutes_interval,
    hour_start,
    time_bucket,
    week_start,
)
from clipgauge.operators.sequences import (
    LIKE,
    LIKE_WITHIN_MINUTES,
    SESSION_GAP_MINUTES,
    WATCH,
    sessionize,
    match_watches_to_likes,
)
from clipgauge.operators.skew import HotKeys, find_hot_keys, salted_join
from clipgauge.plans.viewers import get_viewer_names
from clipgauge.sources.reuse import cached, checkpoint
from clipgauge.sources.sinks import write_snapshot
from clipgauge.sources.stored_table import StoredTable
from clipgauge.sources.tables import SCHEMAS, load_table
from clipgauge.streaming.job import StreamJob, get_weekly_partitions

LATE_AFTER_MINUTES = 120


def _get_action_log(
    job: StreamJob, schema: str = SCHEMAS["viewer_actions"]
) -> StoredTable:
    return job.weekly_table("actions", schema, coalesce("acted_at", "received_at"))


def _get_new_actions(batch_df: DataFrame, action_log: StoredTable) -> DataFrame:
    """Deduplicate the batch and drop logged actions. Duplicates are exact, so only the batch's weeks are scanned."""
    logged_df = action_log.read(action_log.partitions_of(batch_df))
    return batch_df.dropDuplicates(["action_id"]).join(
        logged_df, "action_id", "left_anti"
    )


class ActivityJoinJob(StreamJob):
    """Stores deduplicated actions, enriched with user names from a snapshot of ``viewers`` taken at job start."""

    def __init__(
        self, spark: SparkSession, viewers: DataFrame, out_dir: str | None = None
    ):
        super().__init__(spark, out_dir)
        self._names = checkpoint(
            get_viewer_names(viewers).withColumn("known_user", lit(True))
        )
        self._activity = _get_action_log(
            self, f"{SCHEMAS['viewer_actions']}, known_user boolean, user_name string"
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        hot_keys = find_hot_keys(batch_df, "user_id")
        enriched_df = salted_join(
            _get_new_actions(batch_df, self._activity),
            self._names,
            "user_id",
            "left",
            hot_keys,
        )
        self._activity.append(enriched_df.fillna({"known_user": False}), load_id)

    def result(self) -> DataFrame:
        output_cols = [
            "action_id",
            "user_id",
            "known_user",
            "user_name",
            "action_type",
            "action_date",
            "video_id",
        ]
        return self._activity.read().select(*output_cols)


class _NewActionsJob(StreamJob):
    """Base class for jobs that log processed actions and incrementally update ``table`` from new ones.

    The table is partitioned by the weeks of its ``time_columns``.
    """

    schema: str
    time_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.log = _get_action_log(self)
        partition_key = concat_ws(
            "_", *(week_start(col(name)) for name in self.time_columns)
        )
        self.table = StoredTable(spark, self.path("result"), self.schema, partition_key)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        if not self.table.has_load(load_id):
            # Commit the log first. If the batch then fails, the retry recovers its new actions from the last write.
            self.log.append(_get_new_actions(batch_df, self.log), load_id)
            self.update(self.log.last_written(), load_id)

    def result(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def update(self, new_df: DataFrame, load_id: str) -> None:
        """Process newly logged actions not seen in any earlier batch. Must end with a single commit to ``table``."""


class HourlyActionsJob(_NewActionsJob):
    """Counts on-time and late actions per hour and type, and copies late and undated ones to ``set_aside``.

    An action is late if it was received more than two hours after its event time, regardless of its batch.
    """

    schema = "hour_start timestamp_ntz, action_type string, on_time_actions bigint, late_actions bigint"
    time_columns = ("hour_start",)

    def update(self, new_df: DataFrame, load_id: str) -> None:
        is_late = col("received_at") > col("acted_at") + minutes_interval(
            LATE_AFTER_MINUTES
        )
        reason = when(col("acted_at").isNull(), "undated").when(is_late, "late")
        flagged_df = new_df.withColumn("reason", reason).dropna(subset="reason")
        write_snapshot(flagged_df, self.path("set_aside", f"load={load_id}"))

        increments_df = new_df.dropna(subset="acted_at").select(
            hour_start(col("acted_at")).alias("hour_start"),
            "action_type",
            (~is_late).cast("bigint").alias("on_time_actions"),
            is_late.cast("bigint").alias("late_actions"),
        )
        self.table.upsert(self._add_up(increments_df), self._add_up, load_id)

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("on_time_actions", "late_actions"))
        return counts_df.groupBy("hour_start", "action_type").agg(*sums)


class ViewerSessionsJob(_NewActionsJob):
    """Maintains each viewer's sessions, including open ones. A late action may merge two sessions.

    Time is bucketed into slots the length of the session gap, so an action can only affect sessions in its own
    slot or the two adjacent ones. Each batch recomputes only those sessions from the log.
    """

    schema = (
        "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "num_actions bigint, num_watches bigint, num_videos bigint"
    )
    time_columns = ("started_at", "ended_at")

    _SPAN = ["user_id", "started_at", "ended_at"]
    _VISIT = ["user_id", "slot"]

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.dropna(subset=["user_id", "acted_at"])

    def update(self, new_df: DataFrame, load_id: str) -> None:
        new_spans_df = new_df.select("user_id", "acted_at", "acted_at").toDF(
            *self._SPAN
        )
        affected_slots_df = (
            self._by_slot(new_spans_df, margin=1).select(*self._VISIT).distinct()
        )
        overlapping_df = self._by_slot(self._in_weeks_of(new_df)).join(
            affected_slots_df, self._VISIT, "left_semi"
        )

        with cached(
            overlapping_df.select(*self._SPAN).distinct()
        ) as affected_sessions_df:
            weeks = self.table.partitions_of(affected_sessions_df)
            unchanged_df = self.table.read(weeks).join(
                affected_sessions_df, self._SPAN, "left_anti"
            )
            actions_df, hot_keys = self._logged_during(
                affected_sessions_df.union(new_spans_df)
            )
            with cached(actions_df):
                self.table.replace(
                    weeks,
                    unchanged_df.unionByName(sessionize(actions_df, hot=hot_keys)),
                    load_id,
                )

    def _logged_during(self, spans_df: DataFrame) -> tuple[DataFrame, HotKeys]:
        """Return the logged actions in the slots covered by the spans, along with the hot (user, slot) keys."""
        log_df = self.log.read(
            get_weekly_partitions(spans_df, col("started_at"), col("ended_at"))
        )
        df = log_df.select(
            "user_id",
            "acted_at",
            "action_type",
            "video_id",
            self._slot("acted_at").alias("slot"),
        )
        hot_keys = find_hot_keys(df, self._VISIT)
        covered_slots_df = self._by_slot(spans_df).select(*self._VISIT).distinct()
        return (
            salted_join(df, covered_slots_df, self._VISIT, "left_semi", hot_keys),
            hot_keys,
        )

    def _in_weeks_of(self, new_df: DataFrame) -> DataFrame:
        """Read the stored sessions that overlap any week within one session gap of a new action."""
        session_gap = minutes_interval(SESSION_GAP_MINUTES)
        weeks = get_weekly_partitions(
            new_df, col("acted_at") - session_gap, col("acted_at") + session_gap
        )
        bounds = {name: name.split("_") for name in self.table.partitions()}
        return self.table.read(
            name
            for name, (start, end) in bounds.items()
            if any(start <= w <= end for w in weeks)
        )

    def _by_slot(self, spans_df: DataFrame, margin: int = 0) -> DataFrame:
        """Explode each span into one row per ``slot`` it covers, plus ``margin`` slots on each side."""
        slots = sequence(
            self._slot("started_at") - margin, self._slot("ended_at") + margin
        )
        return spans_df.withColumn("slot", explode(slots))

    @staticmethod
    def _slot(time_col: str) -> Column:
        return time_bucket(col(time_col), SESSION_GAP_MINUTES)


class WatchToLikeJob(_NewActionsJob):
    """Matches each watch to the like that follows it within an hour, regardless of arrival order.

    Each batch recomputes matches from the log for its (user, video) pairs in the affected weeks. New actions can
    only move a match to an earlier like, so existing and new matches are merged by keeping the earliest.
    """

    schema = (
        "watch_id bigint, user_id bigint, video_id string, watched_at timestamp_ntz, "
        "like_id bigint, liked_at timestamp_ntz"
    )
    time_columns = ("watched_at",)

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.filter(col("action_type").isin(WATCH, LIKE)).dropna(
            subset=["user_id", "video_id", "acted_at"]
        )

    def update(self, new_df: DataFrame, load_id: str) -> None:
        join_keys = ["user_id", "video_id"]
        match_window = minutes_interval(LIKE_WITHIN_MINUTES)
        weeks = get_weekly_partitions(
            new_df, col("acted_at") - match_window, col("acted_at") + match_window
        )
        log_df = self.log.read(weeks).select(
            *join_keys, "action_id", "action_type", "acted_at"
        )
        with cached(
            salted_join(
                log_df, new_df.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        ) as actions_df:
            self.table.upsert(
                match_watches_to_likes(actions_df), self._earliest_like, load_id
            )

    @staticmethod
    def _earliest_like(matches_df: DataFrame) -> DataFrame:
        watch_cols = ["watch_id", "user_id", "video_id", "watched_at"]
        like_struct = when(col("like_id").isNotNull(), struct("liked_at", "like_id"))
        return (
            matches_df.groupBy(*watch_cols)
            .agg(F.min(like_struct).alias("like"))
            .select(*watch_cols, "like.*")
        )


def run_stream_activity_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed actions and store them with each viewer's name."""
    return ActivityJoinJob(
        spark, load_table(spark, data_dir, "viewers"), out_dir
    ).backfill(data_dir, "viewer_actions")


def run_stream_hourly_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count streamed actions per hour and type, copying late and undated ones to a side output."""
    return HourlyActionsJob(spark, out_dir).backfill(data_dir, "viewer_actions")


def run_stream_viewer_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group every viewer's streamed actions into viewing sessions."""
    return ViewerSessionsJob(spark, out_dir).backfill(data_dir, "viewer_actions")


def run_stream_watch_to_like(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match every streamed watch with the like that follows it within an hour."""
    return WatchToLikeJob(spark, out_dir).backfill(data_dir, "viewer_actions")
