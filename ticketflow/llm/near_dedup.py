"""Near-duplicate documents: word shingles, bottom-k sketches, exact similarity.

A document's set holds its distinct runs of five words. The smallest values of
one hash function over the set are its sketch. Documents that share values of
their sketches meet in inverted lists; an estimate over the union of two
sketches drops pairs that are far apart, and the full sets decide the rest.

Copies are compared once, as one class. A document enters only the lists of its
rarest values, which any document similar enough shares, so a passage that many
documents quote does not bring them together. The members of a list are first
compared with its hub, the one that holds the fewest values of its own; that settles
groups of any size in one pass. What the hubs leave apart is compared block by block,
and a block sends on only the links that join components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.components import components
from ticketflow.llm.shingles import set_column, shingle_sets
from ticketflow.llm.storage import stored
from ticketflow.session import table

WORDS = 5
#: Documents are linked when 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: Values in a sketch.
SKETCH = 64
#: Share of sketch values that similar documents have in common at least; 3.7 standard errors below the mean of pairs at the limit.
IN_COMMON = 0.55
#: Shingles in a block of documents that meets other blocks in one task, on average.
BLOCK_SHINGLES = 200_000
#: Estimates below this rule a pair out; that is over four standard errors below SIMILAR.
ESTIMATE = 50
#: Sets up to this size have only similar sets that fit a sketch whole.
WHOLE = SKETCH * SIMILAR // 100


def sketches(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, digest of the set, and its sketch in ascending order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), s[:SKETCH].copy()) for s in shingle_sets(batch["text"], WORDS)]
            sizes, digests, smallest = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), set_column(list(smallest))],
                ["doc_id", "n_shingles", "digest", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """The whole shingle set of every document: node, shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part["doc_id"], set_column(list(shingle_sets(part["text"], WORDS)))], ["node", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(read, "node long, shingles array<long>")


def inverted_lists(nodes: DataFrame) -> DataFrame:
    """The lists each node belongs to: value, node, n_shingles, alone.

    `nodes` has node, n_shingles and sketch. Similar documents share at least
    IN_COMMON of their sketch values, so they share one of the rarest that are
    left when that many are set aside. Of a set of up to WHOLE shingles exactly
    those are set aside that a similar one must hold, so short texts that are only
    nearly similar do not meet.
    Values that a single node has need no list; `alone` counts them.
    """
    values = nodes.select("node", "n_shingles", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    shared = stored(values.groupBy("value").count().where("count > 1"), "shared-values")
    rarest_first = Window.partitionBy("node").orderBy("count", "value")
    listed = values.join(shared, "value").withColumn("rank", F.row_number().over(rarest_first)).withColumn(
        "alone", F.col("held") - F.count("*").over(Window.partitionBy("node"))
    )
    in_common = F.when(F.col("held") <= WHOLE, F.ceil(F.col("held") * SIMILAR / 100)).otherwise(F.floor(F.col("held") * IN_COMMON))
    return listed.where(F.col("rank") + F.col("alone") <= F.col("held") - in_common + 1).select("value", "node", "n_shingles", "alone")


def verified(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar: first by their sketches, then by their full sets."""
    near = pairs
    for end in ("a", "b"):
        near = near.join(nodes.select(F.col("node").alias(end), F.col("sketch").alias(f"sketch_{end}")), end)
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    in_both = F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b"))
    near = near.where(F.size(in_both) * 100 >= F.size(union) * ESTIMATE).select("a", "b")
    for end in ("a", "b"):
        near = near.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    near = near.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return near.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * SIMILAR).select("a", "b")


def _comparable(x: F.Column, y: F.Column) -> F.Column:
    """Whether sets of these sizes can be similar at all."""
    return F.least(x, y) * 100 >= F.greatest(x, y) * SIMILAR


def block_links(block: pa.Table) -> pa.Table:
    """Links (a, b) between similar documents, enough to join all components of `block` that similar pairs connect.

    `block` has node, component and shingles. Each document outside the most
    frequent component is compared with those of other components: by their
    sketches, and where these have enough in common by the full sets.
    """
    nodes, component = block["node"].to_numpy(), block["component"].to_numpy().copy()
    sets = block["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    # Codes keep the order of the hashes, so a set's first codes are its sketch.
    hashes, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    parts = np.split(codes, ends[:-1])
    sketch = np.full((len(nodes), SKETCH), len(hashes))
    for row, part in zip(sketch, parts):
        row[: len(part)] = part[:SKETCH]
    held = np.minimum(sizes, SKETCH)
    ids, counts = np.unique(component, return_counts=True)
    main = ids[counts.argmax()]
    marked = np.zeros(len(hashes) + 1, bool)
    links = []
    for x in range(len(nodes)):
        if component[x] == main:
            continue
        open_ = (component != component[x]) & ((component == main) | (np.arange(len(nodes)) > x))
        open_ &= np.minimum(sizes, sizes[x]) * 100 >= np.maximum(sizes, sizes[x]) * SIMILAR
        others = np.flatnonzero(open_)
        marked[parts[x][:SKETCH]] = True
        common = np.count_nonzero(marked[sketch[others]], axis=1)
        others = others[common >= np.floor(np.minimum(held[others], held[x]) * IN_COMMON)]
        marked[parts[x]] = True
        for y in others:
            if component[y] == component[x]:
                continue
            shared = np.count_nonzero(marked[parts[y]])
            if shared * 100 >= (sizes[x] + sizes[y] - shared) * SIMILAR:
                links.append((nodes[x], nodes[y]))
                gone, stays = (component[y], component[x]) if component[x] == main else (component[x], component[y])
                component[component == gone] = stays
        marked[parts[x]] = False
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def link_lists(lists: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Components of similar nodes that meet in `lists`: node, component.

    Lists with the same hub are one neighbourhood, as the many values of one
    passage have nearly the same members. A neighbourhood that comparisons with
    its hub leave in several components is dealt into blocks, of which every two
    meet in one task.
    """
    hub = F.min(F.struct("alone", F.xxhash64("node"), "node", F.col("n_shingles").alias("size"))).alias("hub")
    hubs = stored(lists.groupBy("value").agg(hub), "hubs")
    around = stored(lists.join(hubs, "value").select("hub.node", "hub.size", F.col("node").alias("member"), "n_shingles")
                    .toDF("hub", "hub_size", "node", "n_shingles").distinct(), "neighbourhoods")
    pairs = around.where((F.col("hub") != F.col("node")) & _comparable(F.col("n_shingles"), F.col("hub_size")))
    pairs = pairs.select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
    links = stored(verified(stored(pairs, "hub-pairs"), nodes, sets), "hub-links")
    found = components(links)

    placed = stored(around.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    apart = placed.groupBy("hub").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"),
    ).where("low <> high AND members > 2").select("hub", "blocks")
    block = F.pmod(F.xxhash64("node"), "blocks")
    dealt = placed.join(apart, "hub").select(
        "hub", "node", "component", "blocks", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    ).where("block <> other OR blocks = 1")
    dealt = dealt.select("hub", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "node", "component")
    more = stored(dealt.join(sets, "node").groupBy("hub", "one", "two").applyInArrow(block_links, "a long, b long"), "block-links")
    return found if more.isEmpty() else components(links.unionByName(more))


def near_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    `docs` has doc_id and text; other columns are ignored. Null texts and texts
    without words have no shingles and link with nothing; of every component
    the document with the smallest id is kept. Rows that repeat a doc_id are one
    document.
    """
    read = stored(sketches(docs), "sketches")
    classes = stored(read.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node")), "set-classes")
    nodes = stored(
        read.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")
        .select(F.col("doc_id").alias("node"), "n_shingles", "sketch"),
        "set-nodes",
    )
    lists = stored(inverted_lists(nodes), "inverted-lists")
    meeting = lists.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(full_sets(docs.select("doc_id", "text").join(meeting, "doc_id", "left_semi")), "full-sets")
    found = link_lists(lists, nodes, sets)
    placed = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return read.select("doc_id", "n_shingles", "digest").join(stored(placed, "class-components"), "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of every near-duplicate group; all columns stay."""
    dropped = stored(near_groups(docs).where("NOT kept").select(F.col("doc_id").alias("dropped_id")), "near-copies")
    return docs.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left_anti")


def document_near_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_groups(table(spark, folder, "documents"))
