"""Streaming upsert of completion deliveries and the national bachelor's totals.

The current state is split by year and by a hash of the institution. A
micro-batch is merged into the parts that it has rows for (latest ``loaded_at``
per programme key, ties to larger counts); other parts aren't read or written, and
earlier deliveries are never read again.

Each part has two slots. A merge reads the part and writes the slot that isn't
in use, and the slot with the higher number counts. Numbers go on from what is stored, so
the state also outlives a query checkpoint that was lost or made anew. A merge that is stopped leaves
the part as it was, and one that is repeated gives the same rows, so the query can be
stopped and restarted at any point. Source offsets are kept in the query checkpoint.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import strip_edges
from cohortlens.plans import completions
from cohortlens.sources.sinks import write_parquet
from cohortlens.streaming.sources import make_folder, stream_home, stream_table

JOB = "completions_state"
#: Parts of a year. Tables written with another number can't be continued.
PARTS = 16
COLUMNS = [*completions.KEY, *completions.REVISION_ORDER]
STATE_SCHEMA = ("unitid long, cipcode string, majornum int, awlevel int, loaded_at timestamp_ntz, ctotalt long, "
                "ctotalw long, ctotalm long, batch long, year int, part int, slot int")


def _paths(home: str) -> dict[str, str]:
    return {"checkpoint": f"{home}/checkpoint", "current": f"{home}/current", "totals": f"{home}/bachelor_totals"}


def _slots(spark: SparkSession, home: str, wanted: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored rows of the ``wanted`` parts, and the newest slot of each part with its number (``batch``)."""
    rows = spark.read.schema(STATE_SCHEMA).parquet(_paths(home)["current"])
    rows = rows if wanted is None else rows.where(wanted)
    return rows, rows.groupBy("year", "part").agg(F.max("batch").alias("batch"), F.max_by("slot", "batch").alias("slot"))


def apply_batch(spark: SparkSession, batch: DataFrame, home: str) -> None:
    """Merge one micro-batch of deliveries into the parts of the current state that it touches."""
    make_folder(spark, _paths(home)["current"])
    part = F.pmod(F.hash("unitid"), F.lit(PARTS)).alias("part")
    rows = batch.where(F.col("cipcode").isNotNull()).withColumn("cipcode", strip_edges(F.col("cipcode"))) \
        .select(*COLUMNS, part).persist()
    try:
        # At most PARTS entries for each year.
        touched = rows.groupBy("year").agg(F.collect_set("part").alias("parts")).collect()
        if not touched:
            return
        wanted = reduce(or_, [F.col("year").eqNullSafe(F.lit(r["year"])) & F.col("part").isin(r["parts"]) for r in touched])
        stored, newest = _slots(spark, home, wanted)
        # A slot that was replaced holds older revisions only, which lose against the newer ones.
        merged = completions.latest_per_key(rows.unionByName(stored.select(*COLUMNS, "part")),
                                            [*completions.KEY, "part"], completions.REVISION_ORDER)
        used = F.broadcast(newest.select(F.col("year").alias("_year"), F.col("part").alias("_part"), F.col("slot").alias("_slot"),
                                         F.col("batch").alias("_batch")))
        placed = merged.join(used, F.col("year").eqNullSafe(F.col("_year")) & (F.col("part") == F.col("_part")), "left")
        write_parquet(placed.select(*COLUMNS, (F.coalesce("_batch", F.lit(-1)) + 1).cast("long").alias("batch"), "part",
                                    F.coalesce(1 - F.col("_slot"), F.lit(0)).alias("slot")).repartition("year", "part"),
                      _paths(home)["current"], ["year", "part", "slot"])
    finally:
        rows.unpersist()


def run(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Run the stream over everything delivered so far, stop (available-now
    trigger) and sum the totals of the current state. Returns the job folder."""
    home = stream_home(spark, JOB, data_dir)
    source = stream_table(spark, data_dir, completions.TABLE, max_files_per_trigger)
    query = (source.writeStream
             .foreachBatch(lambda df, _: apply_batch(spark, df, home))
             .option("checkpointLocation", _paths(home)["checkpoint"])
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    make_folder(spark, _paths(home)["current"])
    write_parquet(completions.bachelor_totals_of(current_state(spark, home)), _paths(home)["totals"], ["year"], whole=True)
    return home


def current_state(spark: SparkSession, home: str) -> DataFrame:
    """The latest revision of every programme key."""
    rows, newest = _slots(spark, home)
    live = F.broadcast(newest.select(F.col("year").alias("_year"), F.col("part").alias("_part"), F.col("slot").alias("_slot")))
    # One row for each part of a year, so the broadcast side stays small.
    return rows.join(live, F.col("year").eqNullSafe(F.col("_year")) & (F.col("part") == F.col("_part"))
                     & (F.col("slot") == F.col("_slot")), "left_semi").select(
        "unitid", "year", "cipcode", "majornum", "awlevel", "ctotalt", "ctotalw", "ctotalm", "loaded_at")


def totals(spark: SparkSession, home: str) -> DataFrame:
    return spark.read.parquet(_paths(home)["totals"]).select(
        F.col("year").cast("int"), "track", "CTOTALT", "CTOTALW", "pct_women")


def completions_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table after streaming every delivery."""
    return current_state(spark, run(spark, data_dir))


def completions_stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """National bachelor's totals per year and track over current revisions."""
    return totals(spark, run(spark, data_dir))
