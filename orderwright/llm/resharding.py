"""Move a sharded corpus to new shard capacities while moving as few bytes as possible.

The transfers between shards are a minimum-cost flow over old shard sizes and new capacities, a
graph as small as the number of shards. Spark measures the rows, lays the rows of every old shard
out in a fixed order, and cuts that order where the flow says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwright.llm.tables import read_table
from orderwright.session import new_job_folder, save_step

SHARDS = 16
BLOCK_ROWS = 100_000


def min_cost_transfers(sizes: list[int], capacities: list[int],
                       cost: list[list[int]] | None = None) -> list[list[int]]:
    """Bytes to send from each old shard to each new one, at the least total cost.

    Capacities must add up to the sizes. By default a byte costs nothing where it stays and 1
    elsewhere. Repeatedly sends as much as fits along a cheapest path of the residual graph, in
    which earlier transfers can be taken back.
    """
    if sum(sizes) != sum(capacities):
        raise ValueError("capacities must add up to the sizes")
    old, new = range(len(sizes)), range(len(capacities))
    cost = cost or [[int(i != j) for j in new] for i in old]
    flow = [[0 for _ in new] for _ in old]
    supply, demand = list(sizes), list(capacities)
    while any(supply):
        reach = [0 if supply[i] else None for i in old]  # cheapest way to each shard so far
        into: list[tuple[int, int] | None] = [None for _ in new]
        back: list[int | None] = [None for _ in old]
        changed = True
        while changed:
            changed = False
            for i in old:
                for j in new:
                    if reach[i] is not None and (into[j] is None or reach[i] + cost[i][j] < into[j][0]):
                        into[j] = (reach[i] + cost[i][j], i)
                        changed = True
                    if flow[i][j] and into[j] is not None and (
                            reach[i] is None or into[j][0] - cost[i][j] < reach[i]):
                        reach[i], back[i] = into[j][0] - cost[i][j], j
                        changed = True
        end = min((j for j in new if demand[j]), key=lambda j: into[j][0])
        path, j = [], end
        while True:
            i = into[j][1]
            path.append((i, j, 1))
            if back[i] is None:
                break
            path.append((i, back[i], -1))
            j = back[i]
        amount = min([supply[i], demand[end], *(flow[a][b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a][b] += sign * amount
        supply[i] -= amount
        demand[end] -= amount
    return flow


def reshard(rows: DataFrame, capacities: list[int] | int = SHARDS) -> DataFrame:
    """Give every row a new shard; rows need doc_id, size (positive bytes) and old_shard (from 0).

    ``capacities`` lists the bytes of each new shard, or says how many equal ones there are.
    Rows move whole, so new shards first miss their capacity by part of a row; a second, much smaller
    transfer of the smallest rows evens that out. Adds shard and slot, a gapless number from 0 in
    each shard.
    """
    first = _transfer(rows, capacities, small_last=False)
    second = _transfer(first.withColumnRenamed("old_shard", "origin").withColumnRenamed("shard", "old_shard"),
                       capacities, small_last=True)
    return _number(second.drop("old_shard").withColumnRenamed("origin", "old_shard"))


def _transfer(rows: DataFrame, capacities: list[int] | int, small_last: bool) -> DataFrame:
    """Add the shard that the cheapest transfers give each row.

    Old shards keep the first rows and send the last: the smallest ones, or else any.
    """
    scale = F.floor(F.log2("size")) if small_last else F.lit(0)
    rows = save_step(rows.withColumn("scale", scale.cast("int")), "measured-rows")
    kinds = rows.groupBy("old_shard", "scale").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"))
    kinds = kinds.collect()  # at most 63 scales in each shard
    sizes = [0] * (1 + max((k.old_shard for k in kinds), default=0))
    for k in kinds:
        sizes[k.old_shard] += k.bytes
    if isinstance(capacities, int):
        total, n = sum(sizes), capacities
        capacities = [total * (j + 1) // n - total * j // n for j in range(n)]
    plan = []
    for i, sent in enumerate(min_cost_transfers(sizes, capacities)):
        order = sorted((j for j, b in enumerate(sent) if b), key=lambda j: j != i)
        ends = [sum(sent[j] for j in order[:k + 1]) for k in range(len(order))]
        plan.append((i, order, ends[:-1]))
    spark = rows.sparkSession
    plan = F.broadcast(spark.createDataFrame(plan, "old_shard int, targets array<int>, ends array<long>"))
    # Blocks keep the numbering of a shard out of one task, also where most rows have one size.
    spread = F.broadcast(spark.createDataFrame(
        [(k.old_shard, k.scale, 1 + k.n // BLOCK_ROWS) for k in kinds], "old_shard int, scale int, blocks long"))
    block = ["old_shard", "scale", "block"]
    rows = (rows.join(spread, ["old_shard", "scale"])
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")).drop("blocks"))
    before = Window.partitionBy("old_shard").orderBy(F.desc("scale"), "block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*block).agg(F.sum("size").alias("bytes"))
              .select(*block, F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start")))
    within = [F.desc("size")] if small_last else [F.xxhash64("doc_id")]
    inside = Window.partitionBy(*block).orderBy(*within, "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # A row belongs where its middle byte falls.
    placed = (rows.withColumn("end", F.sum("size").over(inside)).join(starts, block).join(plan, "old_shard")
              .withColumn("middle", F.col("start") + F.col("end") - F.col("size") / 2)
              .withColumn("shard", F.expr("targets[size(filter(ends, e -> e <= middle))]")))
    return placed.drop("start", "end", "middle", "targets", "ends", "scale", "block")


def _number(rows: DataFrame) -> DataFrame:
    """Add slot; blocks are numbered on their own, after the rows of the blocks before."""
    sizes = {r.shard: r.n for r in rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    blocks = 1 + max(sizes.values(), default=0) // BLOCK_ROWS
    placed = save_step(rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))), "placed-rows")
    part = ["shard", "block"]
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))
             .select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    nth = F.row_number().over(Window.partitionBy(*part).orderBy("doc_id"))
    return (placed.withColumn("nth", nth - 1).join(first, part)
            .withColumn("slot", (F.col("first") + F.col("nth")).cast("long")).drop("first", "nth", "block"))


def rewrite_affected_files(spark: SparkSession, stored: str, moves: DataFrame, target: str,
                           key: str = "doc_id", schema: str | None = None) -> DataFrame:
    """Write the Parquet files that change when rows move, and list the old files that stay valid.

    ``stored`` holds folders shard=0, shard=1, ...; ``moves`` has the key and shard, once for each
    row. Only files that lose a row are read back and written anew below ``target``, in the same
    layout. Returns the paths of the other files. Nothing in ``stored`` is changed. Name the ``schema``
    where it may hold no file to take it from.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    rows = reader.parquet(stored).withColumnRenamed("shard", "old_shard")
    rows = rows.select("*", F.col("_metadata.file_path").alias("path"))
    moved = rows.select(key, "old_shard", "path").join(moves.select(key, "shard"), key)
    changed = moved.where("shard != old_shard").select("path").distinct()
    changed = save_step(changed, "changed-files")
    (rows.join(changed, "path", "left_semi").join(moves.select(key, "shard"), key)
     .drop("old_shard", "path").write.partitionBy("shard").option("compression", "zstd").parquet(target))
    return rows.select("path").distinct().join(changed, "path", "left_anti")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread documents filed by source over 16 shards of nearly equal bytes.

    The documents are stored in a folder for each shard, and the files that lose a row are written anew.
    A null text has no bytes; every row takes one more. Returns the size, checksum and new shard of each
    document as the files then hold them, its slot, and the shard its source was filed under.
    """
    folder = new_job_folder(spark, "resharded-documents")
    stored, target = f"{folder}/filed", f"{folder}/resharded"
    filed = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(SHARDS)).cast("int")
    # Ids of documents may repeat or be missing, so each stored row has a number of its own.
    (read_table(spark, data_dir, "documents")
     .select("doc_id", "text", F.monotonically_increasing_id().alias("row_id"), filed.alias("shard"))
     .write.partitionBy("shard").option("compression", "zstd").parquet(stored))
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    schema = "doc_id long, text string, row_id long, shard int"
    rows = spark.read.schema(schema).parquet(stored)
    moves = save_step(reshard(rows.select("doc_id", "row_id", size, F.col("shard").alias("old_shard"))), "moves")
    unchanged = rewrite_affected_files(spark, stored, moves, target, "row_id", schema)
    same = [r.path for r in unchanged.collect()]  # names of files only
    held = spark.read.schema(schema).parquet(target)
    if same:
        held = held.unionByName(spark.read.schema(schema).option("basePath", stored).parquet(*same))
    return held.select("row_id", "shard", size, F.crc32(text).alias("text_crc32")).join(
        moves.select("row_id", "doc_id", "slot", "old_shard"), "row_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")
