"""Running totals of the summaries, kept up to date by the stream itself.

The counts of all keys live in Spark's state store. After every micro-batch the
totals that it changed are stored under its id, so the totals are current at once,
without compacting partial tables. Now and then a micro-batch stores all totals,
and readers start from the last that did.

The number of tasks that hold the state is that of `spark.sql.shuffle.partitions` at
the first start. With more keys than fit executor memory, set
`spark.sql.streaming.stateStore.providerClass` to Spark's RocksDB provider before it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketflow.operators.messages import admitted_tickets
from ticketflow.operators.summaries import all_summaries
from ticketflow.schemas import SUMMARIES
from ticketflow.session import matching_paths
from ticketflow.streaming.summaries import start_batches

#: All totals are stored again after this many micro-batches.
WHOLE_EVERY = 100


def _batches(spark: SparkSession, base: str, kind: str) -> list[int]:
    """Finished micro-batches under `base` that stored `changed` or `whole` totals."""
    found = matching_paths(spark, f"{base}/totals/{kind}/batch_id=*/_SUCCESS")
    return sorted(int(re.search(r"/batch_id=(\d+)/", path)[1]) for path in found)


def _latest(totals: DataFrame) -> DataFrame:
    # Counts only grow, so the latest total of a key is its largest.
    keys = [f.name for f in SUMMARIES.fields if f.name != "count"]
    return totals.groupBy(*keys).agg(F.max("count").alias("count"))


def read_totals(spark: SparkSession, base: str, upto: int | None = None) -> DataFrame:
    """The totals after the last micro-batch, or after micro-batch `upto`: summary, its keys and count."""
    changed, whole = ([b for b in _batches(spark, base, kind) if upto is None or b <= upto] for kind in ("changed", "whole"))
    first = whole[-1] if whole else -1
    paths = [f"{base}/totals/whole/batch_id={b}" for b in whole[-1:]]
    paths += [f"{base}/totals/changed/batch_id={b}" for b in changed if b > first]
    if not paths:
        return spark.createDataFrame([], SUMMARIES)
    return _latest(spark.read.schema(SUMMARIES).parquet(*paths))


def start_totals_stream(
    spark: SparkSession,
    messages: DataFrame,
    base: str,
    *,
    names: list[str] | None = None,
    trigger: dict | None = None,
    whole_every: int = WHOLE_EVERY,
) -> StreamingQuery:
    """Start counting the valid messages of a stream into running totals under `base`.

    `names` selects summaries (all eight by default) and must stay the same over
    restarts, as the state is kept. A micro-batch that runs again replaces what it
    stored. Folders of batches before the last in `totals/whole` are no longer read.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{base}/totals/changed/batch_id={batch_id}")
        if batch_id % whole_every == whole_every - 1:
            # An earlier run of this batch may have stored all totals; it is not read here.
            before = read_totals(changed.sparkSession, base, batch_id - 1)
            stored = changed.sparkSession.read.schema(SUMMARIES).parquet(f"{base}/totals/changed/batch_id={batch_id}")
            _latest(before.unionByName(stored)).write.mode("overwrite").parquet(f"{base}/totals/whole/batch_id={batch_id}")

    totals = all_summaries(admitted_tickets(messages), names)
    return start_batches(spark, totals, write, f"{base}/totals", f"{base}/_checkpoints/totals", trigger, mode="update")
