"""Sale message codec and strict wall-clock time parsing.

A sale is one UTF-8 JSON object with five fields.  Decoding uses a fixed
schema, so a missing, null or wrongly typed field is null on its own and a
message that is not an object decodes to all-null fields while keeping its
row.  The same expressions serve batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions.json_objects import STRICT, is_json_object
from lumbung.operators.columns import encode_json, multiply_columns

SALES_TOPIC = "store-transactions"
SALE_SCHEMA = "transaction_id INT, product STRING, price INT, quantity INT, timestamp STRING"
SALE_FIELDS = ["transaction_id", "product", "price", "quantity", "timestamp"]
WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _null_sale() -> Column:
    types = [part.strip().split(" ", 1) for part in SALE_SCHEMA.split(",")]
    return F.struct(*[F.lit(None).cast(dtype).alias(name) for name, dtype in types])


def decode_sale(value: Column) -> Column:
    """Struct of the five sale fields from a binary JSON message; never null.

    ``from_json`` returns a null struct for an empty message.  The coalesce
    makes that an all-null struct, and also keeps Spark's JSON rewrite (which
    assumes a non-null struct for non-null text) from applying.
    """
    text = value.cast("string")
    return F.coalesce(F.when(is_json_object(text), F.from_json(text, SALE_SCHEMA, STRICT)), _null_sale())


def decode_sales(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep ``keep`` columns of each message and add the five decoded fields."""
    keep = keep if keep is not None else ["partition", "offset"]
    sale = decode_sale(F.col("value"))
    return messages.select(*keep, *[sale[f].alias(f) for f in SALE_FIELDS])


def encode_sale() -> Column:
    """UTF-8 JSON bytes of the five sale fields; null fields are written as JSON null."""
    return encode_json(SALE_FIELDS)


def revenue(price: Column, quantity: Column) -> Column:
    """``price * quantity`` as an exact 64-bit integer; null when either is null."""
    return multiply_columns(price, quantity)


def event_instant(text: Column) -> Column:
    """The instant whose UTC wall clock is ``text`` read strictly as ``yyyy-MM-dd HH:mm:ss``.

    Any other form (slashes, a ``T``, a zone offset, an impossible date)
    gives null.  Reading the text as UTC keeps the result independent of the
    session time zone, so hour windows align to the wall clock.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(WALL_CLOCK_FORMAT + " xxx"))


def wall_clock_time(text: Column) -> Column:
    """``text`` read strictly as ``yyyy-MM-dd HH:mm:ss`` as a timestamp without zone."""
    return F.when(event_instant(text).isNotNull(), F.to_timestamp_ntz(text, F.lit(WALL_CLOCK_FORMAT)))


def instant_to_wall_clock(instant: Column) -> Column:
    """The UTC wall clock of an instant, as a timestamp without zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
