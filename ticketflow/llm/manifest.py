"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a language form a tree in the order of their
ids, and the languages form a tree above, whose top is the root. Every
FANOUT nodes share a parent.

The leaves of a tree are dealt into aligned stretches, and one builder per
stretch appends its nodes to a log in postorder, each as soon as its subtree is
complete. Nothing but digests is kept in the log: the place of a node follows
from the sizes of the subtrees before it, so the siblings on the way from a row
to the root are read by address. The tops of the stretches are the leaves of
the next stretches, until one node is left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.exact_dedup import normalised
from ticketflow.llm.storage import stored
from ticketflow.session import table

#: Children of a node.
FANOUT = 8
#: Levels that one builder completes, above its leaves.
LEVELS = 4
#: Columns that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PATH = "array<struct<at:int,others:string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(columns: list[F.Column]) -> F.Column:
    """The digest of a row: of each value its length in bytes and its text, `-` for null."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def in_order(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of every `tree` from 0 in the order of `order`, as `place`.

    Rows are dealt into ranges, so a tree of any size is spread over tasks; a
    range starts where those before it end.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranges.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("id")), "ordered-nodes")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("held"))
    starts = stored(sizes.select("tree", "part", "first", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start")), "range-starts")
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("start") + F.col("id") - F.col("first")).drop("part", "id", "first", "start")


def postorder(leaves: int, levels: int = 0) -> list[np.ndarray]:
    """The places in the log of all nodes of a tree, level by level from its leaves.

    `levels` is the least number of levels above the leaves. Before a node stand
    the nodes below it, those of earlier subtrees, and of the levels above it only
    what was complete before its subtree began.
    """
    counts = [leaves]
    while counts[-1] > 1 or len(counts) <= levels:
        counts.append(-(-counts[-1] // FANOUT))
    places = []
    for level, count in enumerate(counts):
        index = np.arange(count)
        place = np.full(count, -1)
        for other, n in enumerate(counts):
            if other <= level:
                place += np.minimum((index + 1) * FANOUT ** (level - other), n)
            else:
                place += index // FANOUT ** (other - level)
        places.append(place)
    return places


def build_log(leaves: list[str], levels: int = 0) -> list[str]:
    """The digests of a tree in the order in which its nodes are completed.

    It has at least `levels` levels above its leaves.
    """
    log: list[str] = []
    waiting: list[list[str]] = [[]]  # per level, nodes without a parent

    def append(node: str, level: int) -> None:
        log.append(node)
        if level == len(waiting):
            waiting.append([])
        waiting[level].append(node)
        if len(waiting[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        append(digest("".join(run)), level + 1)

    for node in leaves:
        append(node, 0)
    # What is left over at the end closes from below; a lone top stays as it is.
    level = 0
    while level < len(waiting):
        above = any(waiting[level + 1 :])
        if waiting[level] and (above or len(waiting[level]) > 1 or level < levels):
            close(level)
        level += 1
    return log


def log_paths(stretch: dict, levels: int) -> list[list[dict]]:
    """For every leaf of a stretch its siblings, level by level: how many stand before it, and their digests."""
    log, leaves = stretch["log"], stretch["leaves"]
    log = [log[i : i + 64] for i in range(0, len(log), 64)]
    paths: list[list[dict]] = [[] for _ in range(leaves)]
    for level, places in enumerate(postorder(leaves, levels if stretch["stretch"] else 0)[:-1]):
        nodes = [log[p] for p in places.tolist()]
        below = FANOUT**level
        for index in range(len(nodes)):
            start = index - index % FANOUT
            others = "".join(nodes[start:index]) + "".join(nodes[index + 1 : start + FANOUT])
            step = {"at": index - start, "others": others}
            for path in paths[index * below : (index + 1) * below]:
                path.append(step)
    return paths


def fold(node: str, path: list[dict]) -> str:
    """The top that a node and the siblings on its way lead to."""
    for step in path:
        cut = 64 * step["at"]
        node = digest(step["others"][:cut] + node + step["others"][cut:])
    return node


def stretch_log(nodes: pa.Table, levels: int) -> pa.Table:
    """The log of one stretch. A stretch beside others has all its levels, so that their tops are alike."""
    nodes = nodes.sort_by("place")
    log = build_log(nodes["node"].to_pylist(), levels if nodes["stretch"][0].as_py() else 0)
    columns = {"tree": nodes["tree"][:1], "stretch": nodes["stretch"][:1], "leaves": [len(nodes)], "log": ["".join(log)]}
    return pa.table(columns, pa.schema([("tree", pa.string()), ("stretch", pa.int64()), ("leaves", pa.int32()), ("log", pa.string())]))


def with_stretch(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("stretch", F.floor(F.col("place") / FANOUT**levels))


def build_trees(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Logs of the trees over `nodes` (tree, place, node), from the lowest stretches up to one per tree.

    Each has tree, stretch, leaves, log and top, the digest of the stretch.
    """
    built = []
    while True:
        dealt = with_stretch(nodes.select("tree", "place", "node"), levels)
        logs = dealt.groupBy("tree", "stretch").applyInArrow(lambda t: stretch_log(t, levels), "tree string, stretch long, leaves int, log string")
        built.append(stored(logs.withColumn("top", F.substring("log", -64, 64)), "tree-logs"))
        if built[-1].where("stretch > 0").isEmpty():
            return built
        nodes = built[-1].select("tree", F.col("stretch").alias("place"), F.col("top").alias("node"))


def node_paths(nodes: pa.Table, logs: pa.Table, levels: int) -> pa.Table:
    """The way from every node of a stretch to the root, through what lies `above` the stretch: name, above."""
    found = logs.to_pylist()[0]
    paths = log_paths(found, levels)
    ways = [paths[p % FANOUT**levels] + found["above"] for p in nodes["place"].to_pylist()]
    return pa.table({"name": nodes["name"], "above": pa.array(ways, logs.schema.field("above").type)})


def ways_up(nodes: DataFrame, logs: DataFrame, levels: int) -> DataFrame:
    """The way to the root of `nodes` (tree, place, name): name, above."""
    kind = nodes.schema["name"].dataType.simpleString()
    return with_stretch(nodes, levels).groupBy("tree", "stretch").cogroup(logs.groupBy("tree", "stretch")).applyInArrow(
        lambda a, b: node_paths(a, b, levels), f"name {kind}, above {PATH}"
    )


def logs_with_ways(built: list[DataFrame], above: DataFrame | None, levels: int) -> DataFrame:
    """The lowest logs of `build_trees`, each with its way to the root as `above`.

    `above` (name, above) leads on from the top of each tree; without it the
    tops are the root.
    """
    logs = built[-1]
    if above is None:
        logs = logs.withColumn("above", F.array().cast(PATH))
    else:
        logs = logs.join(above.withColumnRenamed("name", "tree"), "tree")
    for lower in reversed(built[:-1]):
        named = lower.select("tree", F.col("stretch").alias("place"), F.struct("tree", "stretch").alias("name"))
        ways = ways_up(named, logs, levels)
        logs = lower.join(ways.select("name.tree", "name.stretch", "above"), ["tree", "stretch"])
    return logs


def prove(rows: pa.Table, logs: pa.Table, levels: int) -> pa.Table:
    """The proof of every row of a stretch, and the root that its presented leaf leads to."""
    found = logs.to_pylist()[0]
    paths = log_paths(found, levels)
    proofs, folded = [], []
    shared = "".join(step["others"] for step in found["above"])
    for place, presented in zip(rows["place"].to_pylist(), rows["presented"].to_pylist()):
        path = paths[place % FANOUT**levels]
        proofs.append(digest("".join(step["others"] for step in path) + shared))
        folded.append(fold(presented, path + found["above"]))
    return pa.table({
        "doc_id": rows["doc_id"], "leaf": rows["node"], "tree": rows["tree"],
        "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
    })


def manifest(docs: DataFrame, presented: F.Column | None = None, levels: int = LEVELS) -> DataFrame:
    """One row per row of `docs`: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    `docs` has the columns FIELDS; others are ignored. `presented` is the text
    that is checked against the manifest, by default the stored one: its leaf
    and the siblings of the stored row are folded to `folded_root`, and
    `verified` tells whether that is the root. Nulls and empty texts have leaves
    of their own, rows that repeat a doc_id are ordered by their leaves, and an
    empty table has no root.
    """
    columns = [F.col(c) for c in FIELDS]
    node = leaf(columns)
    if presented is not None:
        seen = leaf([*columns[:-1], presented])
        seen = F.when(presented.eqNullSafe(F.col("text")), node).otherwise(seen)
    # The trees of the languages sort with null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    rows = stored(docs.select("doc_id", tree.alias("tree"), node.alias("node"), (node if presented is None else seen).alias("presented")), "leaves")
    placed = stored(in_order(rows, ["doc_id", "node"]), "placed-leaves")
    trees = build_trees(placed, levels)
    subroots = trees[-1].select("tree", F.col("top").alias("subroot"))

    names = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("node"))
    languages = stored(in_order(names, ["name"]), "placed-trees")
    forest = build_trees(languages, levels)
    top = forest[-1].first()  # the only row
    root = F.lit(top.top if top else None).cast("string")
    above = ways_up(languages.select("tree", "place", "name"), logs_with_ways(forest, None, levels), levels)

    logs = stored(logs_with_ways(trees, above, levels), "logs-with-ways")
    kind = docs.schema["doc_id"].dataType.simpleString()
    proven = with_stretch(placed, levels).groupBy("tree", "stretch").cogroup(logs.groupBy("tree", "stretch")).applyInArrow(
        lambda a, b: prove(a, b, levels), f"doc_id {kind}, leaf string, tree string, proof_sha256 string, folded_root string"
    )
    return proven.join(subroots, "tree").select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every third text lost its capitals."""
    docs = table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.when(F.col("text").isNotNull(), normalised(F.col("text")))
    return manifest(docs, F.when(changed, lowered).otherwise(F.col("text")))
