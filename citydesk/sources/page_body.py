"""Reading the body of an API page: a JSON array of request objects.

Every raw field becomes text.  Strings are decoded; numbers, nested objects and arrays keep the
text that they have in the body.  Fields that the raw table lacks are dropped.  Spark's own JSON
reader writes such values anew, which changes ``1.50`` to ``1.5``, and accepts text after the array.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from json.decoder import scanstring

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citydesk.schema import KEY, RAW_TEXT_COLUMNS

RECORDS = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]))
_ARROW_RECORDS = pa.list_(pa.struct([(c, pa.string()) for c in RAW_TEXT_COLUMNS]))

FACTS = T.StructType([T.StructField("records", T.IntegerType()), T.StructField("keyed", T.BooleanType())])
_ARROW_FACTS = pa.struct([("records", pa.int32()), ("keyed", pa.bool_())])

#: Bodies whose objects are in memory at the same time.
AT_ONCE = 16

_space = re.compile(r"[ \t\n\r]*").match
_value = json.JSONDecoder().raw_decode


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _fields_as_written(body: str) -> list[dict[str, str | None]]:
    """The objects of a valid body, with every value that is no string as it is written there."""
    past_space = lambda at: _space(body, at).end()
    found, at = [], past_space(past_space(0) + 1)
    while body[at] != "]":
        record, at = {}, past_space(at + 1)
        while body[at] != "}":
            name, at = scanstring(body, at + 1)
            start = past_space(past_space(at) + 1)
            value, at = _value(body, start)
            record[name] = value if value is None or isinstance(value, str) else body[start:at]
            at = past_space(at)
            if body[at] == ",":
                at = past_space(at + 1)
        found.append(record)
        at = past_space(at + 1)
        if body[at] == ",":
            at = past_space(at + 1)
    return found


def _clean(text: str | None) -> str | None:
    """Half a surrogate pair, which an escape can give, has no UTF-8 form and becomes '?'."""
    return text and text.encode("utf-8", "replace").decode()


def page_records(body: str | None) -> list[dict[str, str | None]] | None:
    """The objects' raw fields, or None unless the body is one JSON array of objects."""
    try:
        found = json.loads(body or "", parse_float=str, parse_int=str, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, list) or not all(isinstance(o, dict) for o in found):
        return None
    records = [{c: o.get(c) for c in RAW_TEXT_COLUMNS} for o in found]
    if any(not isinstance(v, str | None) for r in records for v in r.values()):
        records = [{c: o.get(c) for c in RAW_TEXT_COLUMNS} for o in _fields_as_written(body)]
    if "\\ud" in body or "\\uD" in body:
        records = [{c: _clean(v) for c, v in r.items()} for r in records]
    return records


def _each(bodies: pa.Array, read: Callable[[str | None], object], result: pa.DataType) -> pa.Array:
    """``read`` of each body.  The objects of a body take many times the memory of its text, so
    only those of a few bodies exist at once."""
    parts = [pa.array([read(b) for b in bodies.slice(at, AT_ONCE).to_pylist()], result) for at in range(0, len(bodies), AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], result)


@F.arrow_udf(RECORDS)
def parsed_records(bodies: pa.Array) -> pa.Array:
    """The records of each body; null unless it is one JSON array of objects."""
    return _each(bodies, page_records, _ARROW_RECORDS)


def _facts(body: str | None) -> dict[str, int | bool] | None:
    records = page_records(body)
    return None if records is None else {"records": len(records), "keyed": all(r[KEY] is not None for r in records)}


@F.arrow_udf(FACTS)
def body_facts(bodies: pa.Array) -> pa.Array:
    """How many records a body has and whether all have a key; null where it has none to read."""
    return _each(bodies, _facts, _ARROW_FACTS)
