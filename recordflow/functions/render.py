"""Format records for log and console output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    unix_millis,
    when,
)

from recordflow.functions.columns import ColumnOrName, as_column
from recordflow.functions.documents import as_string, is_object, member
from recordflow.functions.text import pad_left, to_text

# Output templates. Downstream scripts depend on the exact wording.
PRODUCED_LINE = "Produced event to topic {}: key = {} value = {}"
PRODUCED_FIELD_BYTES = 12
CONSUMED_LINE = "Consumed event from topic {}: key = {} value = {}"
DELIVERED_LINE = "Order {} delivered to {} [{}] at offset {}"
CHAT_LINE = "{}: {}"
CHAT_MISSING = "undefined"


def _format_template(template: str, *values: ColumnOrName) -> Column:
    """Substitute a value for each ``{}`` placeholder. Return null if any value is null."""
    first, *rest = template.split("{}")
    parts = [lit(first)]
    for value, literal in zip(values, rest, strict=True):
        parts += [as_column(value).cast("string"), lit(literal)]
    return concat(*parts)


def _text_or_empty(col_name: str) -> Column:
    return coalesce(to_text(col_name), lit(""))


def format_produced_line() -> Column:
    """Format the producer log line for a record, padding the key and value for alignment."""
    key = pad_left(_text_or_empty("record_key"), PRODUCED_FIELD_BYTES)
    value = pad_left(_text_or_empty("record_value"), PRODUCED_FIELD_BYTES)
    return _format_template(PRODUCED_LINE, "topic", key, value)


def format_consumed_line() -> Column:
    """Format the consumer log line for a record."""
    return _format_template(
        CONSUMED_LINE,
        "topic",
        _text_or_empty("record_key"),
        _text_or_empty("record_value"),
    )


def format_delivered_line(order_id: ColumnOrName) -> Column:
    """Format the delivery report for an order."""
    return _format_template(
        DELIVERED_LINE, order_id, "topic", "partition_id", "record_offset"
    )


def format_record_block(
    message_number: ColumnOrName,
    *,
    show_time: bool = False,
    empty_is_absent: bool = False,
) -> Column:
    """Format a record as a numbered multiline block, omitting null fields.

    ``empty_is_absent`` also omits an empty key or payload. ``show_time`` adds the producer
    timestamp in epoch milliseconds.
    """

    def decode_field(col_name: str) -> Column:
        return (
            nullif(to_text(col_name), lit("")) if empty_is_absent else to_text(col_name)
        )

    return concat_ws(
        "\n",
        _format_template("Received message #{}", message_number),
        _format_template("  Topic: {}", "topic"),
        _format_template("  Partition: {}", "partition_id"),
        _format_template("  Offset: {}", "record_offset"),
        _format_template(
            "  Timestamp: {}", unix_millis("record_ts") if show_time else lit(None)
        ),
        _format_template("  Key: {}", decode_field("record_key")),
        _format_template("  Payload: {}", decode_field("record_value")),
    )


def format_chat_line(document: ColumnOrName) -> Column:
    """Format a parsed chat payload as ``USER: MESSAGE``. Return null if it is not an object."""
    user, message = (
        coalesce(as_string(member(document, name)), lit(CHAT_MISSING))
        for name in ("user", "message")
    )
    return when(is_object(document), _format_template(CHAT_LINE, user, message))
