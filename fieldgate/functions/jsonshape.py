"""Telling whether a text is exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def is_json_object(text: Column) -> Column:
    """True iff the text is one well-formed JSON object with nothing but white space around it.

    Spark's parser stops after the first value.  Set into an array with one
    more element, a text keeps two elements only if it is a single value, so
    `{...} x` and `{...}{...}` fail; NULL is no object.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _STRICT)
    return F.coalesce(F.json_object_keys(text).isNotNull() & (F.size(listed) == 2), F.lit(False))
