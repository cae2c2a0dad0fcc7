"""Telling well-formed JSON objects from other text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column) -> Column:
    """True if the whole text is one well-formed JSON object; false for anything else and for null.

    Spark's parsers stop at the end of the first value.  So the text is read
    twice: as the only element of an array and as the only field of an object.
    Whatever follows the object breaks at least one of the two.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", STRICT)
    named = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "map<string,map<string,string>>", STRICT)
    alone = (F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & (F.size(named) == 1) & named["v"].isNotNull()
    return F.coalesce(alone, F.lit(False))
