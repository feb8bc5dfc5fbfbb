"""Incremental per-user action profile over an action log that arrives as files.

New action files land in a folder; a Structured Streaming query keeps, per user, the
count of each action type and the latest time of each type (the inputs of the batch
``type_counts``, ``type_recency`` and ``last_time_by_type`` features) without rereading
old files.

* The state is one row per user in Spark's state store, updated by a streaming
  ``groupBy(userid).agg(...)``; partial aggregation runs inside each input task first, so a
  user holding a large share of a micro-batch is combined before the shuffle.
* Each micro-batch's changed users are appended to a changelog table (Parquet, one folder
  per batch id) through ``foreachBatch``; the current profile is the newest row of each user,
  resolved by ``current_profile`` with one aggregate.
* Progress lives in a checkpoint folder on shared storage, so a lost executor or a restarted
  query resumes from the last committed batch and the batch-id guard makes rewrites of a
  replayed batch idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.ordered import ACTIONS, EventSpec
from ..functions.stats import count_when
from ..sources.tables import SCHEMAS


def action_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming reader of the Parquet action files landing in ``folder`` (declared schema)."""
    reader = spark.readStream.schema(SCHEMAS["app_actions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def running_profile(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Per user: actions of each type (NULL when none) and latest time of each type.

    Works on a batch or a streaming DataFrame; on a stream it is a stateful aggregate.
    Exact repeated rows (same user, type and time with a new ``seq``) are counted, as in
    the batch counts.
    """
    t = F.col(spec.kind)
    return ev.groupBy(spec.key).agg(
        *[count_when(t == k).alias(f"type_{k}_count") for k in spec.domain],
        *[F.max(F.when(t == k, F.col(spec.time))).alias(f"type_{k}_last_time") for k in spec.domain],
        F.max(spec.time).alias("last_time"))


def start_profile_stream(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                         available_now: bool = True, spec: EventSpec = ACTIONS) -> StreamingQuery:
    """Start the incremental profile: new files under ``source`` update the per-user state and
    the changed users of every micro-batch are appended to ``changelog`` under ``batch_id=N``.

    ``checkpoint`` must be on storage every executor and the driver can reach. With
    ``available_now`` the query processes what has landed and stops, which suits a
    scheduled job; otherwise it runs until stopped.
    """
    profile = running_profile(action_stream(spark, source), spec)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Overwriting one batch folder makes a replayed batch (after a failure) idempotent.
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(changelog, f"batch_id={batch_id}")))

    writer = (profile.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_profile(spark: SparkSession, changelog: str, spec: EventSpec = ACTIONS) -> DataFrame:
    """The profile as of the newest committed batch: for each user the row of its latest batch."""
    log = spark.read.parquet(changelog)
    value_cols = [c for c in log.columns if c not in (spec.key, "batch_id")]
    newest = F.max_by(F.struct(*value_cols), F.col("batch_id"))
    return log.groupBy(spec.key).agg(newest.alias("_p")).select(spec.key, *[F.col(f"_p.{c}").alias(c)
                                                                            for c in value_cols])


def by_type(profile: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """The profile with one row per user and action type that the user has."""
    kinds = F.array(*[F.struct(F.lit(k).alias(spec.kind), F.col(f"type_{k}_count").alias("actions"),
                               F.col(f"type_{k}_last_time").alias("last_time")) for k in spec.domain])
    return profile.select(spec.key, F.inline(kinds)).filter(F.col("actions").isNotNull())


def profile_of_arrivals(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Take in the action files under ``source`` that ``work`` has not seen yet and return the profile by type.

    ``work`` keeps the progress and the changelog, so a stopped job goes on where it was.
    """
    changelog = os.path.join(work, "changelog")
    start_profile_stream(spark, source, changelog, os.path.join(work, "progress")).awaitTermination()
    return by_type(current_profile(spark, changelog))
