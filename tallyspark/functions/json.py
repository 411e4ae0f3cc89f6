"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def single_object(text: Column) -> Column:
    """The JSON object that ``text`` consists of, as a variant; null for anything else.

    Text after the object, a second object, single quotes, arrays and bare values
    all give null.  The text is read as the only element of a list, because a
    parser left to itself stops after the first value.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first, second = (F.try_variant_get(wrapped, f"$[{i}]", "variant") for i in (0, 1))
    return F.when(F.schema_of_variant(first).startswith("OBJECT") & second.isNull(), first)
