"""Reads JSON messages whose fields change type between senders into typed columns, losing no value.

Each line of a folder's text files is one message.  Messages are parsed into
VARIANT values, so no type is needed beforehand; which fields there are and what
they hold is then found from all messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.columns import col
from tableprep.sources.readers import read_text
from tableprep.sources.storage import cut_lineage

_NUMBER = "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def parse_messages(lines: DataFrame) -> DataFrame:
    """Adds ``message`` to lines of text in ``value``: the parsed object, or NULL for anything else."""
    parsed = F.try_parse_json("value")
    return lines.withColumn("message", F.when(F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT")), parsed))


def field_types(messages: DataFrame) -> dict[str, str]:
    """The fields of all messages with their types; ``variant`` for a field that comes in several.

    Whole numbers and others together are ``double``.  A JSON null says nothing
    about a field's type.
    """
    fields = messages.sparkSession.sql(
        "SELECT f.key, schema_of_variant(f.value) AS type FROM {messages}, LATERAL variant_explode(message) AS f", messages=messages.select("message")
    ).where("type <> 'VOID'")
    kind = F.when(F.col("type") == "BIGINT", "bigint").when(F.col("type").rlike(_NUMBER), "double")
    kind = kind.when(F.col("type") == "STRING", "string").when(F.col("type") == "BOOLEAN", "boolean").otherwise("variant")
    kinds = fields.groupBy("key").agg(F.collect_set(kind).alias("kinds")).collect()
    numbers = {"bigint", "double"}
    return {r["key"]: r["kinds"][0] if len(r["kinds"]) == 1 else "double" if set(r["kinds"]) == numbers else "variant" for r in sorted(kinds)}


def typed_columns(messages: DataFrame, types: dict[str, str]) -> DataFrame:
    """Adds a column for each field; one that a message leaves out is NULL."""
    return messages.withColumns({name: _field(F.col("message"), name, kind) for name, kind in types.items()})


def _field(message: Column, name: str, kind: str) -> Column:
    mark = '"' if "'" in name else "'"
    return F.try_variant_get(message, f"$[{mark}{name}{mark}]", kind)


def number_in_any_form(value: Column, inner: str) -> tuple[Column, Column]:
    """A VARIANT that is a number, a text holding one or an object with one in ``inner``: the number, and which form it has."""
    form = F.schema_of_variant(value)
    named = F.when(form.rlike(_NUMBER), "number").when(form == "STRING", "text").when(F.startswith(form, F.lit("OBJECT")), "object")
    return F.coalesce(F.try_variant_get(value, "$", "double"), _field(value, inner, "double")), named


def event_messages(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Event messages as ``event_id``, ``event_type``, ``amount`` and ``amount_form``.

    A line that is no whole object, or whose amount holds no number, is written
    to ``quarantine`` unchanged, so no value is lost.
    """
    messages = cut_lineage(parse_messages(read_text(spark, folder)), "messages")
    # These have a column even if no message holds them; the amount may come in any form.
    types = {"id": "bigint", "type": "string"} | field_types(messages) | {"amount": "variant"}
    amount, form = number_in_any_form(F.col("amount"), "net")
    read = typed_columns(messages, types).withColumns({"number": amount, "form": form})
    unread = F.col("message").isNull() | (F.col("amount").isNotNull() & F.col("number").isNull())
    read.where(unread).select("value").write.text(quarantine)
    return read.where(~unread).select(col("id").alias("event_id"), col("type").alias("event_type"), F.col("number").alias("amount"), F.col("form").alias("amount_form"))
