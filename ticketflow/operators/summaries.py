"""The eight ticket summaries and the compactions that merge their partials.

Each summary keeps the tickets that have its keys and counts them per key.
Tickets are never de-duplicated and keys compare exactly (case, spaces and
leading zeros matter). A streaming job appends one set of summary rows per
micro-batch (the partials), so a key repeats across batches; compaction sums
the partials back to one row per key. For any split of the tickets into
batches, compacting the union of per-batch summaries equals the summary of
all tickets.

All of it is `groupBy().agg()` on built-in expressions: Spark aggregates each
partition before the shuffle, so a hot key (one fleet plate, one state) costs
one row per partition on the wire, never a skewed task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ticketflow import schemas as s
from ticketflow.functions import canonical_color, month_name, present

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def checked_int(total: Column, what: str = "count") -> Column:
    """A 64-bit total narrowed to INT, failing rather than wrapping on overflow."""
    return F.when(total.between(_INT_MIN, _INT_MAX), total.cast("int")).otherwise(
        F.raise_error(F.lit(f"{what} exceeds the 32-bit range"))
    )


@dataclass(frozen=True)
class Summary:
    """One summary: which tickets it keeps, its keys, and where it is stored."""

    name: str
    partial_table: str
    output_table: str
    schema: StructType
    keep: Callable[[], Column]
    keys: Callable[[], dict[str, Column]]

    @property
    def key_names(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != "count"]

    @property
    def int_count(self) -> bool:
        return isinstance(self.schema["count"].dataType, IntegerType)


def _year() -> Column:
    return F.col("violationDate.year")


def _dated() -> Column:
    return F.col("violationDate").isNotNull()


SUMMARIES: dict[str, Summary] = {
    spec.name: spec
    for spec in [
        Summary(
            "state", "state_partials", "state-table", s.STATE_TABLE,
            keep=lambda: present(F.col("registrationState")) & _dated(),
            keys=lambda: {"year": _year(), "state": F.col("registrationState")},
        ),
        Summary(
            "month", "month_partials", "year-month-table", s.MONTH_TABLE,
            keep=lambda: _dated() & F.col("violationDate.month").between(1, 12),
            keys=lambda: {"year": _year(), "month": month_name(F.col("violationDate.month"))},
        ),
        Summary(
            "time", "time_partials", "violation-time-table", s.TIME_TABLE,
            keep=lambda: _dated() & F.col("violationTime").isNotNull(),
            keys=lambda: {
                "year": _year(),
                "hour": F.col("violationTime.hour"),
                "minute": F.col("violationTime.minutes"),
            },
        ),
        Summary(
            "location_reason", "location_reason_partials", "location-reason-table",
            s.LOCATION_REASON_TABLE,
            keep=lambda: present(F.col("violationData.location"))
            & present(F.col("violationData.description")),
            keys=lambda: {
                "location": F.col("violationData.location"),
                "reason": F.col("violationData.description"),
            },
        ),
        Summary(
            "location", "location_partials", "year-location-table", s.LOCATION_TABLE,
            keep=lambda: present(F.col("violationData.location")) & _dated(),
            keys=lambda: {"year": _year(), "location": F.col("violationData.location")},
        ),
        Summary(
            "precinct_squad", "precinct_squad_partials", "precinct-squad-table",
            s.PRECINCT_SQUAD_TABLE,
            # The issuing officer's precinct, not the violation's; 0 counts.
            keep=lambda: F.col("issueData.precinct").isNotNull(),
            keys=lambda: {
                "precinct": F.col("issueData.precinct"),
                "squad": F.coalesce(F.col("issueData.squad"), F.lit("")),
            },
        ),
        Summary(
            "make", "make_partials", "car-make-table", s.MAKE_TABLE,
            keep=lambda: present(F.col("vehicle.make")),
            keys=lambda: {"car_make": F.col("vehicle.make")},
        ),
        Summary(
            "color", "color_partials", "car-color-table", s.COLOR_TABLE,
            keep=lambda: present(F.col("vehicle.color")),
            keys=lambda: {"car_color": canonical_color(F.col("vehicle.color"))},
        ),
    ]
}

# The compacted table that totals location and reason partials per reason.
REASON_OUTPUT = "reason-table"


def _count_column(spec: Summary, total: Column) -> Column:
    return (checked_int(total) if spec.int_count else total.cast("bigint")).alias("count")


def summarize(tickets: DataFrame, name: str) -> DataFrame:
    """One summary over a ticket table (batch or streaming), one row per key."""
    spec = SUMMARIES[name]
    keys = spec.keys()
    return (
        tickets.where(spec.keep())
        .groupBy(*[c.alias(n) for n, c in keys.items()])
        .agg(F.count(F.lit(1)).alias("n"))
        .select(*spec.key_names, _count_column(spec, F.col("n")))
    )


def summary_rows(names: list[str], more: list[Column]) -> list[Column]:
    """For each summary the row that a ticket gives it, or NULL: summary, keys and the columns `more`."""
    rows = []
    for name in names:
        spec = SUMMARIES[name]
        keys = spec.keys()
        fields = [F.lit(name).alias("summary")] + [
            (keys[k] if k in keys else F.lit(None)).cast(t).alias(k) for k, t in s.SUMMARY_KEYS
        ]
        rows.append(F.when(spec.keep(), F.struct(*fields, *more)))
    return rows


def all_summaries(tickets: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Several summaries in one pass over the tickets, as one table.

    Each ticket emits one row per summary it qualifies for, tagged with the
    summary name and with NULL for key columns that summary lacks; one
    aggregation then counts every summary at once. Spark combines rows within
    each partition first, so the shuffle carries one row per key per partition
    and the tickets are read once, not eight times. Counts are BIGINT.
    """
    rows = summary_rows(list(names or SUMMARIES), [])
    # A summary that does not keep the ticket gives a row of NULLs. Dropping it
    # afterwards keeps the whole step inside generated code.
    return (
        tickets.select(F.inline(F.array(*rows)))
        .where(F.col("summary").isNotNull())
        .groupBy("summary", *dict(s.SUMMARY_KEYS))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def accounted_summaries(tagged: DataFrame, names: list[str] | None = None) -> DataFrame:
    """The summaries of `tagged_tickets`, and what became of every message, in one pass.

    Beside the rows of `all_summaries` there is one row per topic partition with
    the number of its counted messages, and one per message that does not
    validate, with its raw value. `last_offset` is the highest offset of these.
    """
    origin = dict(s.MESSAGE_KEYS)
    nothing = [F.lit(None).cast(t).alias(k) for k, t in s.SUMMARY_KEYS]
    aside = ~F.col("valid")
    account = F.struct(
        F.when(aside, s.QUARANTINED).otherwise(s.COUNTED).alias("summary"), *nothing, "topic", "partition",
        F.when(aside, F.col("offset")).alias("offset"), "value", F.col("offset").alias("read"),
    )
    no_message = [F.lit(None).cast(t).alias(k) for k, t in [*origin.items(), ("read", "bigint")]]
    rows = summary_rows(list(names or SUMMARIES), no_message)
    return (
        tagged.select(F.inline(F.array(*rows, account)))
        .where(F.col("summary").isNotNull())
        .groupBy("summary", *dict(s.SUMMARY_KEYS), *origin)
        .agg(F.count(F.lit(1)).alias("count"), F.max("read").alias("last_offset"))
    )


def split_summary(summaries: DataFrame, name: str) -> DataFrame:
    """One summary's rows from an `all_summaries` table, in its own schema."""
    spec = SUMMARIES[name]
    return summaries.where(F.col("summary") == name).select(
        *spec.key_names, _count_column(spec, F.col("count"))
    )


def compact(partials: DataFrame, name: str) -> DataFrame:
    """Merge a summary's partial rows into one row per key, summing counts.

    Extra columns such as `batch_id` are ignored; rows stored twice count
    twice. Compacting a compacted table changes nothing. The month count stays
    INT and a total beyond its range is an error.
    """
    spec = SUMMARIES[name]
    return (
        partials.groupBy(*spec.key_names)
        .agg(F.sum("count").alias("total"))
        .select(*spec.key_names, _count_column(spec, F.col("total")))
    )


def rollup_reasons(location_reason_partials: DataFrame) -> DataFrame:
    """Total location and reason partial counts per reason, over all locations."""
    return location_reason_partials.groupBy(F.col("reason").alias("description")).agg(
        F.sum("count").cast("bigint").alias("count")
    )


def compact_all(partials: DataFrame) -> DataFrame:
    """Merge all-summary partial rows to one row per summary and key (BIGINT counts)."""
    keys = ["summary", *dict(s.SUMMARY_KEYS)]
    return partials.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))


def to_summary_rows(table: DataFrame, name: str) -> DataFrame:
    """One summary's table (its own schema) in the all-summary layout."""
    spec = SUMMARIES[name]
    return table.select(
        F.lit(name).alias("summary"),
        *[
            (F.col(k) if k in spec.key_names else F.lit(None)).cast(t).alias(k)
            for k, t in s.SUMMARY_KEYS
        ],
        F.col("count").cast("bigint").alias("count"),
    )


def output_rows(partials: DataFrame) -> DataFrame:
    """Compact all-summary partial rows into the rows of the nine output tables.

    Each partial row feeds the output of its summary; location and reason rows
    also feed the reason table (reasons summed over locations). One
    aggregation builds every output, keyed by `output_table` with NULL for
    key columns a table lacks. Counts are BIGINT in every output.
    """
    output_keys = dict(s.OUTPUT_KEYS)

    def row(table: Column, keys: dict[str, Column]) -> Column:
        return F.struct(
            table.alias("output_table"),
            *[keys.get(k, F.lit(None)).cast(t).alias(k) for k, t in output_keys.items()],
            F.col("count").cast("bigint").alias("count"),
        )

    table_of = F.create_map(
        *[x for spec in SUMMARIES.values() for x in (F.lit(spec.name), F.lit(spec.output_table))]
    )
    own_table = F.try_element_at(table_of, F.col("summary"))
    candidates = F.array(
        F.when(own_table.isNotNull(), row(own_table, {k: F.col(k) for k, _ in s.SUMMARY_KEYS})),
        F.when(
            F.col("summary") == "location_reason",
            row(F.lit(REASON_OUTPUT), {"description": F.col("reason")}),
        ),
    )
    return (
        partials.select(F.inline(candidates))
        .where(F.col("output_table").isNotNull())
        .groupBy("output_table", *output_keys)
        .agg(F.sum("count").cast("bigint").alias("count"))
    )
