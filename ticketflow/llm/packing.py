"""Best-fit packing of tokenized documents into training sequences.

The plan needs only how many pieces there are of each length, so best-fit runs
over a histogram of at most `SEQUENCE` lengths, whatever the number of
documents. The plan is a list of runs: the pieces of one length with numbers
from `first` to `last` take equal places in consecutive sequences. Each piece
then finds its place by its number within its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.storage import number_within, stored
from ticketflow.llm.tokenizing import tokenizer_file, word_tokens
from ticketflow.session import table

#: Tokens in a training sequence.
SEQUENCE = 2048
#: Closes every document.
END = (0).to_bytes(4, "little")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
RUN_SCHEMA = "length long, first long, last long, per_sequence long, sequence_start long, offset_start long"


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, ids: bool = False) -> DataFrame:
    """Tokenize documents and cut those longer than `size` tokens.

    Returns doc_id, piece, start, length, ids_crc32 and, when `ids` is set, the
    token ids themselves as `ids` (little-endian 32-bit integers). A null text
    is empty and becomes a piece of one closing token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = tokens.encode(text.as_py() or "") + END
                for piece, at in enumerate(range(0, len(data), 4 * size)):
                    part = data[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)][: 6 if ids else 5],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 6 if ids else 5],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA + ", ids binary" * ids)


def best_fit_runs(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, ...]]:
    """Plan places for `counts[length]` pieces of every length, longest first.

    Every piece goes into the open sequence with the least room that still
    holds it, or into a new one. Sequences with equal room are filled together.
    """
    runs: list[tuple[int, ...]] = []
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, how many)
    rooms: list[int] = []  # sorted keys of open_
    made = 0

    def leave(room: int, start: int, n: int) -> None:
        if room and n:
            if not open_[room]:
                bisect.insort(rooms, room)
            open_[room].append((start, n))

    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                start, n = open_[room].pop()
                if not open_[room]:
                    rooms.pop(at)
            else:
                room, start, n = size, made, -(-left // (size // length))
                made += n
            each = room // length
            full = min(n, left // each)
            for first, k, per in ((start, full, each), (start + full, int(full < n and left > full * each), left - full * each)):
                if k:
                    runs.append((length, placed, placed + k * per, per, first, size - room))
                    placed += k * per
                    leave(room - per * length, first, k)
            used = full + int(full < n and left > full * each)
            leave(room, start + used, n - used)
            left = counts[length] - placed
    return runs


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Give every piece a `sequence_id` and its `offset` there.

    `pieces` is a stored table with doc_id, piece, ids_crc32 and length (1 to
    `size`); other columns stay. Sequences are filled without gaps from offset
    0. An empty table packs into no sequences.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(best_fit_runs(counts, size), RUN_SCHEMA)
    numbered = number_within(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "number")
    nth = F.col("number") - F.col("first")
    # The plan's size depends on `size` alone, never on the number of documents.
    return (
        numbered.join(F.broadcast(plan), "length")
        .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
        .withColumn("sequence_id", F.col("sequence_start") + F.floor(nth / F.col("per_sequence")))
        .withColumn("offset", F.col("offset_start") + nth % F.col("per_sequence") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with its place."""
    return pack(stored(tokenized_pieces(docs, tokenizer), "token-pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
