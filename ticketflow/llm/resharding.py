"""Resharding: change the number and sizes of shards while moving few bytes.

The planner sees blocks, not rows: the rows of one old shard whose sizes lie
within a factor of two. A minimum-cost flow sends each block's rows to the new
shards, where a row that stays in its shard costs nothing and one that moves
costs its bytes. Row counts of the new shards differ by one at most. Rows find
their shard by their number within their block, and affected shard files are
rewritten.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.storage import chunk_of, chunk_offsets, stored
from ticketflow.session import table, work_folder

SHARDS = 40
#: Bytes that a stored row takes beside its text.
ROW_OVERHEAD = 16
#: Rows that one task numbers at a time.
ROWS_PER_CHUNK = 4_000


def minimum_cost_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Send all of `supply` into `capacity` at the least total `cost`.

    Successive cheapest paths over the residual graph between sources and
    sinks. Totals of supply and capacity must be equal. Returns the whole
    numbers sent from each source to each sink.
    """
    flow = np.zeros(cost.shape, dtype=np.int64)
    supply, capacity = supply.astype(np.int64), capacity.astype(np.int64)
    while supply.any():
        source_at = np.where(supply > 0, 0.0, np.inf)
        sink_from = np.full(len(capacity), -1)
        source_from = np.full(len(supply), -1)
        sink_at = np.full(len(capacity), np.inf)
        while True:  # shortest distances, all edges at once
            reach = source_at[:, None] + cost
            best = reach.argmin(axis=0)
            nearer = reach[best, np.arange(len(capacity))] < sink_at - 1e-9
            if not nearer.any():
                break
            sink_at = np.where(nearer, reach[best, np.arange(len(capacity))], sink_at)
            sink_from = np.where(nearer, best, sink_from)
            back = np.where(flow > 0, sink_at - cost, np.inf)  # undo what was sent before
            best = back.argmin(axis=1)
            nearer = back[np.arange(len(supply)), best] < source_at - 1e-9
            source_at = np.where(nearer, back[np.arange(len(supply)), best], source_at)
            source_from = np.where(nearer, best, source_from)
        sink = int(np.where(capacity > 0, sink_at, np.inf).argmin())
        path, amount, at = [], capacity[sink], sink
        while True:
            source = int(sink_from[at])
            path.append((source, at, 1))
            if source_from[source] < 0:
                amount = min(amount, supply[source])
                break
            at = int(source_from[source])
            path.append((source, at, -1))
            amount = min(amount, flow[source, at])
        for i, j, sign in path:
            flow[i, j] += sign * amount
        supply[path[-1][0]] -= amount
        capacity[sink] -= amount
    return flow


def transfer_plan(blocks: list[tuple[int, int, int, int]], shards: int) -> list[tuple[int, ...]]:
    """Plan where the rows of every block go.

    `blocks` holds (old shard, size class, rows, bytes). Returns runs (old
    shard, size class, first row, last row, new shard, first slot), where rows
    are numbered within their block and slots within their new shard.
    """
    blocks = sorted(blocks)
    rows = np.array([b[2] for b in blocks], dtype=np.int64)
    each, more = divmod(int(rows.sum()), shards)
    held = np.bincount([b[0] for b in blocks if b[0] < shards], [b[2] for b in blocks if b[0] < shards], shards)
    capacity = np.full(shards, each)
    capacity[np.argsort(-held, kind="stable")[:more]] += 1  # the fullest shards keep one row more
    cost = np.array([[0.0 if b[0] == j else b[3] / b[2] for j in range(shards)] for b in blocks]).reshape(len(blocks), shards)
    flow = minimum_cost_flow(rows, capacity, cost)
    slots, runs = [0] * shards, []
    for block, sent in zip(blocks, flow.tolist()):
        first = 0
        for shard, n in enumerate(sent):
            if n:
                runs.append((*block[:2], first, first + n, shard, slots[shard]))
                first, slots[shard] = first + n, slots[shard] + n
    return runs


def reshard(docs: DataFrame, shards: int) -> DataFrame:
    """Assign the rows of `docs` (doc_id, text, old_shard) to `shards` new shards.

    Returns doc_id, text, old_shard, shard and slot, where slots count from 0
    without a gap in every shard and shards differ by one row at most. A null
    text has no bytes; an old shard beyond the new number is emptied. The
    number of old shards must be bounded, as the plan runs over them.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD
    rows = docs.select(
        "doc_id", "text", F.col("old_shard").cast("int").alias("old_shard"), F.floor(F.log2(size)).cast("int").alias("size_class")
    )
    block = ["old_shard", "size_class"]
    chunks = docs.count() // ROWS_PER_CHUNK + 1
    dealt = rows.withColumn("chunk", chunk_of(["doc_id", "text"], chunks))
    sizes = stored(dealt.groupBy(*block, "chunk").agg(F.count("*").alias("rows"), F.sum(size).alias("bytes")), "block-sizes")
    totals = sizes.groupBy(*block).agg(F.sum("rows"), F.sum("bytes")).collect()
    if not totals:
        return docs.select("doc_id", "text", "old_shard", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    plan = docs.sparkSession.createDataFrame(
        transfer_plan([tuple(r) for r in totals], shards),
        "old_shard int, size_class int, first long, last long, shard int, first_slot long",
    )
    place = F.row_number().over(Window.partitionBy(*block, "chunk").orderBy("doc_id", "text")) - 1
    number = F.col("chunk_start") + F.col("place")
    # Chunks in a range share a task, so a task writes to few shards.
    return (
        dealt.repartitionByRange(*block, "chunk")
        .withColumn("place", place)
        .join(chunk_offsets(sizes, block, "rows"), [*block, "chunk"])
        .join(F.broadcast(plan), block)  # at most shards x (old shards x size classes) runs
        .where((number >= F.col("first")) & (number < F.col("last")))
        .select("doc_id", "text", "old_shard", "shard", (F.col("first_slot") + number - F.col("first")).alias("slot"))
    )


def changed_shards(assigned: DataFrame) -> list[int]:
    """The shards that lose or gain rows; at most the old and the new ones."""
    moved = assigned.where("shard <> old_shard")
    ends = moved.select(F.explode(F.array("old_shard", "shard")).alias("shard")).distinct()
    return sorted(r["shard"] for r in ends.collect())


def write_shards(assigned: DataFrame, folder: str, only: list[int] | None = None) -> DataFrame:
    """Write `folder`/shard=N and read all shards back.

    With `only`, such as `changed_shards`, the other shards' files in `folder`
    stay as they are; `assigned` must not be read from `folder` then. Shards of
    `only` that hold no rows any more are overwritten by empty ones.
    """
    rows = assigned if only is None else assigned.where(F.col("shard").isin(only))
    rows.write.partitionBy("shard").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)
    if only:
        filled = {r["shard"] for r in rows.select("shard").distinct().collect()}
        for shard in set(only) - filled:  # as many as the old shards at most
            assigned.limit(0).drop("shard").write.mode("overwrite").parquet(f"{folder}/shard={shard}")
    return assigned.sparkSession.read.schema(assigned.schema).parquet(folder)


def resharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents, stored by source until now, into 40 shards of equal row counts."""
    docs = table(spark, folder, "documents")
    old = F.pmod(F.crc32(F.coalesce(F.col("source"), F.lit("")).cast("binary")), F.lit(SHARDS))
    files = write_shards(reshard(docs.select("doc_id", "text", old.alias("old_shard")), SHARDS), work_folder(spark, "shards"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return files.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
