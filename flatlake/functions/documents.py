"""Strict JSON parsing that rejects partially parsed documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_unparsed"}


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct. Return null if it is malformed or does not match ``schema``.

    On its own, ``from_json`` returns partial results on error and ignores trailing content. To detect both,
    the input is wrapped in an envelope with an end marker that the parser must reach.
    """

    def is_fully_parsed(envelope: Column) -> Column:
        return (
            envelope["_unparsed"].isNull()
            & envelope["ended"]
            & (F.size(envelope["objects"]) == 1)
        )

    wrapped = F.concat(F.lit('{"objects":['), text, F.lit('],"ended":true}'))
    parsed = F.from_json(
        wrapped,
        f"objects array<struct<{schema}>>, ended boolean, _unparsed string",
        STRICT_JSON,
    )
    return F.get(F.get(F.filter(F.array(parsed), is_fully_parsed), 0)["objects"], 0)
