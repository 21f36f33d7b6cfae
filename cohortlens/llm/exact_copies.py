"""Exact deduplication with an extendible-hash index on shared files.

Every text has a hash key, and a directory deals keys to buckets by their leading
bits. An overfull bucket is split by one more bit, which doubles the directory where
needed. Each text is sent to the task that owns its bucket. There, texts with one key
form a chain and are compared byte by byte: equal ones become one entry, different
ones stay apart.

Bits can't split a bucket that is full of copies of one text. Its rows are dealt to
several lanes, each with an owner of its own, and the lanes' few entries are compared
once more. So a text that a third of all rows share burdens no single task.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored

#: Buckets that each shuffle task owns on average, so that their sizes even out.
TASK_BUCKETS = 4
#: Leading key bits that the directory starts with, and that it grows to at most:
#: it never has more than 2 ** 18 rows, which bounds its broadcast.
FIRST_DEPTH = 6
LAST_DEPTH = 18


def normalised(text: str | Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _cell() -> Column:
    return F.expr(f"shiftrightunsigned(key, {64 - LAST_DEPTH})")


def bucket_directory(keys: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    """For every leading bit pattern in use (``cell``), its ``bucket`` and into how many
    ``lanes`` that is dealt, from the ``key`` of each row.

    A bucket is the shortest prefix that has at most ``bucket_rows`` rows, by default
    an even share of all rows for ``TASK_BUCKETS`` buckets a task. It is numbered by
    its prefix with a one in front, so numbers of different depths don't clash.
    """
    cells = stored(keys.groupBy(_cell().alias("cell")).agg(F.count("*").alias("n")), "key-cells")
    if bucket_rows is None:
        total = cells.agg(F.sum("n")).first()[0] or 0
        tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Four cells at least, so that only copies overfill a bucket of the last depth.
        bucket_rows = -(-total // min(TASK_BUCKETS * tasks, 2 ** (LAST_DEPTH - 2))) or 1
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(FIRST_DEPTH), F.lit(LAST_DEPTH)))).withColumn(
        "bucket", F.expr(f"shiftleft(1L, depth) + shiftright(cell, {LAST_DEPTH} - depth)"))
    held = levels.groupBy("bucket").agg(F.ceil(F.sum("n") / bucket_rows).alias("lanes"))
    return (levels.join(held, "bucket").where((F.col("lanes") == 1) | (F.col("depth") == LAST_DEPTH))
            .groupBy("cell").agg(F.min("bucket").alias("bucket"), F.min_by("lanes", "bucket").alias("lanes")))


def _entries(rows: DataFrame, by: list[str], size: Column) -> DataFrame:
    """One entry for each different text in the chain of a key."""
    first = F.coalesce(F.min_by("keep_row", "keep_id"), F.min("keep_row"))
    return rows.groupBy(*by, "key", "text").agg(F.min("keep_id").alias("keep_id"), first.alias("keep_row"), size.alias("group_size"))


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row: str | None = None,
                bucket_rows: int | None = None) -> DataFrame:
    """Write the index of all texts and return it: ``bucket``, ``key``, ``text_sha256``,
    ``keep_id``, ``keep_row`` and ``group_size``, with one row per different text.

    ``keep_id`` is the smallest id among a text's rows, null only if all are null.
    ``keep_row`` is the value of column ``row`` (by default the id) in one row with that
    id. An empty table gives an empty index.
    """
    texts = docs.select(F.col(doc_id).alias("keep_id"), F.col(row or doc_id).alias("keep_row"), normalised(text).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    directory = F.broadcast(bucket_directory(texts.select("key"), bucket_rows))
    owned = (texts.withColumn("cell", _cell()).join(directory, "cell")
             .withColumn("lane", F.pmod(F.xxhash64("keep_row"), "lanes")).repartition("bucket", "lane"))
    checksum = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    columns = ["bucket", "key", "text_sha256", "keep_id", "keep_row", "group_size"]
    # Only entries of lanes still need their texts.
    found = stored(_entries(owned, ["bucket", "lane", "lanes"], F.count("*")).select(
        "*", checksum).withColumn("text", F.when(F.col("lanes") > 1, F.col("text"))), "text-index")
    across = _entries(found.where("lanes > 1"), ["bucket", "text_sha256"], F.sum("group_size"))
    return found.where("lanes = 1").select(columns).union(across.select(columns))


def label_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: its id, ``keep_id`` (the row of the same text that
    stays), ``group_size``, ``kept`` and ``text_sha256``.

    Rows that repeat the id that stays are all marked as kept.
    """
    index = build_index(docs, doc_id, text).select("key", "text_sha256", "keep_id", "group_size")
    plain = normalised(text)
    keys = docs.select(F.col(doc_id), F.xxhash64(plain).alias("key"),
                       F.sha2(plain.cast("binary"), 256).alias("text_sha256"))
    return keys.join(index, ["key", "text_sha256"]).select(
        doc_id, "keep_id", "group_size", F.col(doc_id).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each distinct text, one with the smallest id, with all columns.

    Rows are told apart by a number of their own, so of a row that was delivered twice
    one stays, and two texts under one id both do.
    """
    number = "row_number"
    while number in map(str.lower, docs.columns):
        number += "_"
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-rows")
    keep = build_index(rows, doc_id, text, number).select("keep_row")
    return rows.join(keep, rows[number] == keep["keep_row"], "left_semi").drop(number)


def label_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another, over the whole table."""
    return label_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
