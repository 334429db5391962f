"""Reports over the scheduled load runs (``pipeline_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paths import RAW_PREFIX

STATUSES = ("Succeeded", "Failed", "Cancelled", "InProgress")


def run_path(year: str = "p_year", month: str = "p_month", file_name: str = "p_source_file"):
    """The landed path a run loads: raw/sales/year=<p_year>/month=<p_month>/<p_source_file>."""
    return F.concat(F.lit(RAW_PREFIX + "/year="), F.col(year), F.lit("/month="), F.col(month), F.lit("/"), F.col(file_name))


def _latest_first():
    return F.struct(F.col("started_at").alias("s"), F.col("run_id").alias("r"))


def run_status_by_period(runs: DataFrame) -> DataFrame:
    """Per period: run outcomes, files involved and files whose latest run did not succeed."""
    per_file = runs.groupBy("p_year", "p_month", "p_source_file").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES],
        F.max_by("status", _latest_first()).alias("last_status"),
        F.max("trigger_time").alias("last_trigger"),
    )
    return per_file.groupBy("p_year", "p_month").agg(
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("Succeeded").cast("bigint").alias("succeeded"),
        F.sum("Failed").cast("bigint").alias("failed"),
        F.sum("Cancelled").cast("bigint").alias("cancelled"),
        F.sum("InProgress").cast("bigint").alias("in_progress"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(~F.coalesce(F.col("last_status") == "Succeeded", F.lit(False))).cast("bigint").alias("files_not_succeeded"),
        F.max("last_trigger").alias("last_trigger"),
    )


def run_failures_by_activity(runs: DataFrame) -> DataFrame:
    """Per failing step: failures, distinct paths, first and last failure and the latest message."""
    failed = runs.filter(F.col("status") == "Failed")
    return failed.groupBy("failed_activity").agg(
        F.count(F.lit(1)).cast("bigint").alias("failures"),
        F.count_distinct(run_path()).cast("bigint").alias("files"),
        F.min("started_at").alias("first_failure"),
        F.max("started_at").alias("last_failure"),
        F.max_by("message", _latest_first()).alias("last_message"),
    )


def pending_loads(landing_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Main-feed paths whose latest delivery has no successful run started after it landed."""
    latest = landing_files.filter(F.col("feed") == "pos_export").groupBy("file_path").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    by_path = runs.select(run_path().alias("file_path"), "status", "started_at", "run_id")
    joined = latest.join(by_path, "file_path", "left")
    after = F.col("started_at") > F.col("delivered_at")
    agg = joined.groupBy("file_path", "delivered_at").agg(
        F.count_if(after).cast("bigint").alias("tries"),
        F.count_if(after & (F.col("status") == "Succeeded")).alias("_ok"),
        F.max_by(F.when(after, F.col("status")), F.when(after, _latest_first())).alias("last_status"),
    )
    return agg.filter(F.col("_ok") == 0).select("file_path", "delivered_at", "tries", "last_status")


def concurrent_runs(runs: DataFrame) -> DataFrame:
    """Per UTC day on which any run was active: its runs, the most at the same instant, and the first such instant.

    A run is active from its start up to, but not including, its end; one without an end is
    active to the end of the day of the latest start.  Starts and ends at the same instant are
    added up before the sweep over a day, so the sweep reads one row for each instant.
    """
    latest = F.date_add(F.max("started_at").cast("date"), 1).cast("timestamp").alias("open_end")
    spans = runs.crossJoin(F.broadcast(runs.agg(latest))).select(  # one row
        F.col("started_at").alias("start"), F.coalesce("ended_at", "open_end").alias("end")
    ).where("end > start")
    days = F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("interval 1 microsecond")))
    daily = spans.withColumn("day", F.explode(days)).withColumn("start", F.greatest("start", F.col("day").cast("timestamp")))
    moves = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("more")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("more")))
    changes = daily.select("day", F.explode(moves).alias("move")).where(F.to_date("move.at") == F.col("day"))
    instants = changes.groupBy("day", "move.at").agg(F.sum("move.more").alias("more"), F.count_if(F.col("move.more") == 1).alias("started"))
    active = F.sum("more").over(Window.partitionBy("day").orderBy("at"))
    return instants.withColumn("active", active).groupBy("day").agg(
        F.sum("started").alias("runs"),
        F.max("active").alias("peak_runs"),
        F.min_by("at", F.struct((-F.col("active")).alias("n"), "at")).alias("peak_at"),
    )
