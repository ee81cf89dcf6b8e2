"""Shared tables of the corpus jobs: scratch folders, written steps, labelled samples, sorted shards."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.session import ensure_checkpoint_dir

# Cells into which ``in_order`` divides the span of a key to find even cuts, and at least an overfull cell.
CELLS = 20_000
LEAST_CELLS = 64


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path in the shared checkpoint folder, which driver and executors can all reach."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them again.

    Later steps then start from files, so a lost executor costs no earlier work and a step with side
    effects runs once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_batches(spark: SparkSession, most: str = "4m") -> None:
    """Bound the bytes of a batch that Spark hands to Python, whatever the length of the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)


def in_order(df: DataFrame, key: str, size: Column, shard_bytes: int, together: bool = True) -> DataFrame:
    """Rows in rising order of an integer key, dealt to partitions of about ``shard_bytes`` each.

    The span of the keys is divided into equal cells, and overfull cells are divided again until each is
    small or holds a single key; the cuts lie between cells.  Rows without a key come first, placed by a
    hash of their values.  So the cuts follow from the rows alone, and the same rows give the same
    shards.  Only equal rows without a key that exceed a shard are spread at random, and without
    ``together`` also rows that share a key.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    missing, number = F.col(key).isNull(), F.col("_at").cast("decimal(20,0)")
    dealt = df.withColumn("_at", F.when(missing, F.xxhash64(*df.columns)).otherwise(F.col(key).cast("long")))
    dealt = dealt.withColumn("_cell", F.when(missing, 0).otherwise(1))
    wide, cells, used = [(0, -(1 << 63), (1 << 63) - 1), (1, low or 0, high or 0)], [], 2
    while wide:
        parts, spans = max(LEAST_CELLS, CELLS // len(wide)), []
        for cell, first, last in wide:
            spans.append((cell, first, (last - first) // parts + 1, used))
            used += parts
        table = df.sparkSession.createDataFrame(spans, "_cell int, _low long, _width long, _first int")
        inner = F.col("_first") + F.floor((number - F.col("_low")) / F.col("_width")).cast("int")
        dealt = dealt.join(F.broadcast(table), "_cell", "left")
        weights = dealt.where("_first IS NOT NULL").groupBy(missing.alias("missing"), inner.alias("cell")).agg(
            F.sum(F.coalesce(size, F.lit(0)) + 1).alias("weight"), F.min("_at").alias("first"), F.max("_at").alias("last")
        ).collect()
        dealt = dealt.withColumn("_cell", F.coalesce(inner, "_cell")).drop("_low", "_width", "_first")
        wide = []
        for row in weights:
            if row["weight"] > shard_bytes // 4 and row["first"] < row["last"]:
                wide.append((row["cell"], row["first"], row["last"]))
            else:
                cells.append(row)
    shards, passed = [], 0
    for row in sorted(cells, key=lambda row: (not row["missing"], row["first"])):
        start, passed = passed // shard_bytes, passed + row["weight"]
        spread = row["first"] == row["last"] and (row["missing"] or not together)
        shards.append((row["cell"], start, (passed - 1) // shard_bytes - start + 1 if spread else 1))
    places = {shard: i for i, shard in enumerate(dict.fromkeys(s + i for _, s, count in shards for i in range(count)))}
    table = df.sparkSession.createDataFrame(
        [(cell, places[start], count) for cell, start, count in shards], "_cell int, _shard int, _count int"
    )
    any_of = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("_count")).cast("int")
    shard = F.col("_shard") + F.when(F.col("_count") > 1, any_of).otherwise(0)
    dealt = dealt.join(F.broadcast(table), "_cell").withColumn("_shard", shard)
    dealt = dealt.repartitionById(max(1, len(places)), F.col("_shard"))
    return dealt.select(*df.columns).sortWithinPartitions(F.col(key).asc_nulls_first())


def join_groups(rows: DataFrame, groups: DataFrame, key: str, copies: str, large: int = 20_000) -> DataFrame:
    """Each row with the columns of its group, which ``groups`` holds once, with its number of rows.

    The groups of more than ``large`` rows go to every task, so that no key fills one task; there can
    be only one of them for that many rows.
    """
    few = F.broadcast(groups.where(F.col(copies) > large))
    rest = rows.join(few.select(key), key, "left_anti").join(groups.where(F.col(copies) <= large), key)
    return rows.join(few, key).unionByName(rest)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[str, int]]:
    """At most ``most`` labelled texts, picked by a hash of their id, for fitting a classifier.

    Ids whose CRC-32 (of the id as text) leaves 2 on division by 4 are held out for evaluation and
    never picked.  The ids are picked from the labels alone; only their texts reach the driver.
    """
    ids = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("wanted_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    rows = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("wanted_label").alias("y")).collect()
    return [(row["text"] or "", row["y"]) for row in sorted(rows, key=lambda row: row["doc_id"])]


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def shared_file(uri: str, mode: str) -> pa.NativeFile:
    """Open a file of a shared folder (local, HDFS, S3 or another store that Arrow knows) in a task."""
    store, path = fs.FileSystem.from_uri(uri)
    if mode == "rb":
        return store.open_input_file(path)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)
