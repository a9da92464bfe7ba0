"""Ticket messages: JSON encoding, schema validation and decoding.

A message is a keyed record whose value is a ticket as a JSON object, keyed
by the plate id. Encoding omits NULL members and keeps '' as an empty string.
Validation parses the payload once into a VARIANT and checks every member's
JSON type against the ticket schema, so a number where a string belongs, a
missing required record or a wrongly cased name rejects the payload. Decoding
casts the same VARIANT to the ticket struct.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from ticketflow import schemas as s
from ticketflow.operators.materialize import select_once

def encoded_columns() -> dict[str, Column]:
    """Key and value of the message of a ticket."""
    ticket = F.struct(*[F.col(f.name) for f in s.TICKET.fields])
    return {"key": F.col("plateID"), "value": F.to_json(ticket, {"ignoreNullFields": "true"})}


def encode_messages(tickets: DataFrame) -> DataFrame:
    """Encode tickets as messages: key is the plate id, value the JSON ticket.

    NULL leaves and NULL optional records are omitted, '' stays '', integer
    leaves are JSON numbers. The five required records always appear, as {}
    when all their leaves are NULL. Text stays UTF-8.
    """
    return tickets.select(*[column.alias(name) for name, column in encoded_columns().items()])


def _shape_of(schema: StructType) -> str:
    """The schema with every leaf replaced by VARIANT, as a type string."""
    fields = []
    for f in schema.fields:
        inner = _shape_of(f.dataType) if isinstance(f.dataType, StructType) else "variant"
        fields.append(f"`{f.name}`: {inner}")
    return "struct<" + ", ".join(fields) + ">"


# The ticket's members located in one pass over a payload: records stay
# structs and every leaf stays an untyped VARIANT, so each leaf's JSON type
# can be checked without navigating the payload again. A record that is not
# an object comes back NULL.
_TICKET_SHAPE = _shape_of(s.TICKET)


def _kind(leaf: Column) -> Column:
    """JSON type name of a VARIANT leaf; VOID when absent or null."""
    return F.coalesce(F.schema_of_variant(leaf), F.lit("VOID"))


def _numeric(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def _whole(leaf: Column, dtype) -> Column:
    """A JSON number as a 32- or 64-bit integer: the fraction is cut, the rest wraps around.

    Of a number with more than 28 digits before the point nothing but 0 is left.
    """
    half = F.lit(Decimal(2 ** (31 if isinstance(dtype, IntegerType) else 63)))
    number = F.try_variant_get(leaf, "$", "decimal(38,9)")
    whole = (number - number % 1).cast("decimal(29,0)")
    wrapped = F.pmod(whole + half, half * 2) - half
    # Only for admitted tickets, whose integer members are numbers or absent.
    return F.when(_kind(leaf) != "VOID", F.coalesce(wrapped, F.lit(0)).cast(dtype))


def _leaf(leaf: Column, dtype, optional: bool) -> Column:
    """True when a VARIANT leaf has the JSON type of a schema leaf (or is
    absent or null, when `optional`). The type name is computed once."""
    kind = _kind(leaf)
    if isinstance(dtype, StringType):
        ok = F.when(kind == "STRING", True)
    elif isinstance(dtype, (IntegerType, LongType)):
        ok = F.when(_numeric(kind), True)
    else:
        raise TypeError(f"no JSON check for {dtype}")
    if optional:
        ok = ok.when(kind == "VOID", True)
    return ok.otherwise(False)


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


# Follows the payload inside an array, so that nothing else can.
_END = "end-of-payload-6d0c4b1e"


def _enclosed(value: Column) -> Column:
    """The payload and an end mark as a VARIANT array; NULL unless it is UTF-8 text.

    The JSON parser stops after the first value it reads. Inside an array, text
    that holds anything but one value moves or breaks the mark.
    """
    text = value.cast("string")
    usable = value.isNotNull() & F.is_valid_utf8(text) & ~F.contains(text, F.lit(_END))
    return F.when(usable, F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))))


def _enclosed_payload(enclosed: Column) -> Column:
    """The one JSON value before the end mark, else NULL."""
    alone = F.try_variant_get(enclosed, "$[1]", "string") == _END
    return F.when(alone, F.try_variant_get(enclosed, "$[0]", "variant"))


def _payload(value: Column) -> Column:
    """The payload as a VARIANT when it is UTF-8 text of one JSON value, else NULL."""
    return _enclosed_payload(_enclosed(value))


def _shape(payload: Column) -> Column:
    return F.try_variant_get(payload, "$", _TICKET_SHAPE)


def fits_ticket_schema(shape: Column, payload: Column) -> Column:
    """True when a payload fits the ticket schema, given its `_shape`.

    summonsNumber and plateID must be strings; the five required records must
    be objects (possibly empty); every other known member that is present and
    not null must have its leaf's JSON type (a string, or any number for an
    integer leaf); violationDate and violationTime, when present and not
    null, must be objects with two numbers. Names are case-sensitive
    and unknown members are ignored. Never NULL.
    """
    checks = [
        shape.isNotNull(),
        _leaf(shape["summonsNumber"], StringType(), optional=False),
        _leaf(shape["plateID"], StringType(), optional=False),
    ]
    for f in s.TICKET.fields:
        if f.name in ("summonsNumber", "plateID"):
            continue
        member = shape[f.name]
        if f.name in s.REQUIRED_RECORDS:
            checks.append(member.isNotNull())
            checks.extend(
                _leaf(member[leaf.name], leaf.dataType, optional=True)
                for leaf in f.dataType.fields
            )
        elif f.name in s.OPTIONAL_RECORDS:
            leaves = _all(
                [_leaf(member[leaf.name], leaf.dataType, optional=False) for leaf in f.dataType.fields]
            )
            # NULL here is an absent or null member, or one that is no object.
            absent = _kind(F.try_variant_get(payload, f"$.{f.name}", "variant")) == "VOID"
            checks.append(F.when(member.isNull(), absent).otherwise(leaves))
        else:
            checks.append(_leaf(member, f.dataType, optional=True))
    return F.coalesce(_all(checks), F.lit(False))


def valid_payload(value: Column) -> Column:
    """True when a raw payload (binary or text) holds a ticket that fits the schema.

    For single use; jobs over many rows parse each payload once with
    `parsed_messages` and test the parsed columns with `fits_ticket_schema`.
    """
    payload = _payload(value)
    return fits_ticket_schema(_shape(payload), payload)


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Messages with `payload` (a VARIANT) and `shape` columns, computed once per row.

    `payload` is NULL when the value is NULL, not UTF-8, or not a single JSON
    value; `shape` holds the payload's members located by the ticket schema.
    Validity filters and decoding read these columns instead of re-parsing
    the text for every member they inspect.
    """
    columns = [F.col(c) for c in messages.columns]
    enclosed = select_once(messages, *columns, _enclosed(F.col("value")).alias("enclosed"))
    parsed = select_once(enclosed, *columns, _enclosed_payload(F.col("enclosed")).alias("payload"))
    return select_once(
        parsed, *[F.col(c) for c in parsed.columns], _shape(F.col("payload")).alias("shape")
    )


def _valid_column() -> Column:
    return fits_ticket_schema(F.col("shape"), F.col("payload"))


def _ticket_ddl(schema: StructType) -> str:
    return schema.simpleString()


def _as_ticket(v: Column) -> Column:
    return F.try_variant_get(v, "$", _ticket_ddl(s.TICKET))


def decode_payload(value: Column) -> Column:
    """The payload cast to the ticket struct; unknown members are dropped."""
    return _as_ticket(_payload(value))


def _ticket_leaves() -> list[Column]:
    """The ticket's columns from `payload` cast to a ticket `t`, with numbers the cast cannot hold from `shape`."""

    def value(of: Column, shape: Column, dtype) -> Column:
        if isinstance(dtype, StringType):
            return of
        if not isinstance(dtype, StructType):
            return F.coalesce(of, _whole(shape, dtype))
        leaves = [value(of[f.name], shape[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(of.isNotNull(), F.struct(*leaves))

    return [value(F.col("t")[f.name], F.col("shape")[f.name], f.dataType).alias(f.name) for f in s.TICKET.fields]


def validate_messages(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset and whether its payload is valid."""
    return parsed_messages(messages).select("partition", "offset", _valid_column().alias("valid"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode every message value into a ticket row (no validation)."""
    return messages.select(decode_payload(F.col("value")).alias("t")).select("t.*")


def tagged_tickets(messages: DataFrame) -> DataFrame:
    """Every message with `valid` and its place in the log, and the ticket of the valid ones.

    Adds topic, partition and offset, as far as they are there, and for messages
    that do not validate the raw `value` to the ticket's columns, which are NULL
    for them. So one pass can
    count the tickets and set the other messages aside.
    """
    place = [c for c in ("topic", "partition", "offset") if c in messages.columns]
    valid = F.col("valid")
    checked = select_once(parsed_messages(messages), *place, "value", "shape", "payload", _valid_column().alias("valid"))
    tickets = checked.select(*place, "value", "valid", "shape", F.when(valid, _as_ticket(F.col("payload"))).alias("t"))
    leaves = [F.when(valid, leaf).alias(f.name) for leaf, f in zip(_ticket_leaves(), s.TICKET.fields)]
    return tickets.select(*place, F.when(~valid, F.col("value")).alias("value"), "valid", *leaves)


def admitted_tickets(messages: DataFrame) -> DataFrame:
    """Tickets decoded from the messages whose payloads validate; repeats kept."""
    return (
        parsed_messages(messages)
        .where(_valid_column())
        .select("shape", _as_ticket(F.col("payload")).alias("t"))
        .select(*_ticket_leaves())
    )


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payloads fail validation: partition, offset and raw value."""
    return (
        parsed_messages(messages)
        .where(~_valid_column())
        .select("partition", "offset", F.col("value").cast("string").alias("value"))
    )
