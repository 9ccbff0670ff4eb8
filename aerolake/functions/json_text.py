"""JSON text helpers that need exact JSON types, run inside Spark tasks over Arrow batches.

Spark's variant type reads 1.0 as an integer-valued decimal and accepts
trailing text after a value, so the integer/number distinction and strict
parsing of contributed documents use Python's ``json`` module here. Each
helper handles one small document per row; Spark partitions the rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Top-level fields of a submission, in release order of the text fields.
SUBMISSION_FIELDS = ["registration_number", "transponder_code_hex", "airframe_id", "contributor_uuid",
                     "contributor_name", "creation_timestamp", "start_date", "end_date"]
ALLOWED_KEYS = SUBMISSION_FIELDS + ["tags"]

TAG_STRUCT = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("tag_pos", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("value_json", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("nested", T.BooleanType()),
])
ELEMENT_SCHEMA = T.StructType(
    [T.StructField("status", T.StringType()),        # ok, parse, not_container
     T.StructField("is_array", T.BooleanType()),
     T.StructField("n_elements", T.IntegerType()),
     T.StructField("pos", T.IntegerType()),
     T.StructField("is_object", T.BooleanType()),
     T.StructField("keys", T.ArrayType(T.StringType()))]
    + [f for name in SUBMISSION_FIELDS for f in (T.StructField(name, T.StringType()),
                                                 T.StructField(f"{name}__type", T.StringType()))]
    + [T.StructField("tags_type", T.StringType()),
       T.StructField("tags_json", T.StringType()),
       T.StructField("tags", T.ArrayType(TAG_STRUCT))]
)


# Types of parsed JSON values by the names that JSON Schema gives them.
TYPE_NAMES = {type(None): "null", bool: "boolean", int: "integer", float: "number", str: "string", list: "array",
              dict: "object"}


def compact(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _text(value):
    if value is None:
        return None
    return value if isinstance(value, str) else compact(value)


def _strict_loads(text: str):
    def reject_constant(name):
        raise ValueError(f"not JSON: {name}")
    return json.loads(text, parse_constant=reject_constant)


def parses(text) -> bool:
    if text is None:
        return False
    try:
        _strict_loads(text)
        return True
    except (ValueError, RecursionError):
        return False


def _element_row(pos, is_array, n, element) -> dict:
    row = {"status": "ok", "is_array": is_array, "n_elements": n, "pos": pos,
           "is_object": isinstance(element, dict)}
    if not isinstance(element, dict):
        row["keys"] = None
        return row
    row["keys"] = list(element.keys())
    for name in SUBMISSION_FIELDS:
        if name in element:
            row[name] = _text(element[name])
            row[f"{name}__type"] = TYPE_NAMES[type(element[name])]
    if "tags" in element:
        tags = element["tags"]
        row["tags_type"] = TYPE_NAMES[type(tags)]
        row["tags_json"] = compact(tags)
        if isinstance(tags, dict):
            row["tags"] = [
                {"tag": k, "tag_pos": i, "type": TYPE_NAMES[type(v)], "value_json": compact(v),
                 "size": len(v) if isinstance(v, (list, dict)) else None,
                 "nested": any(isinstance(x, (list, dict)) for x in (v.values() if isinstance(v, dict) else v))
                 if isinstance(v, (list, dict)) else False}
                for i, (k, v) in enumerate(tags.items())]
    return row


def document_rows(text) -> list[dict]:
    """Rows of one document: one per element, or one file-level row when it is unusable."""
    try:
        doc = _strict_loads(text) if text is not None else None
    except (ValueError, RecursionError):
        return [{"status": "parse"}]
    if text is None:
        return [{"status": "parse"}]
    if isinstance(doc, dict):
        return [_element_row(0, False, 1, doc)]
    if isinstance(doc, list):
        return [_element_row(i, True, len(doc), e) for i, e in enumerate(doc)]
    return [{"status": "not_container"}]


def _arrow_schema(key_fields: list[T.StructField]) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(T.StructType(key_fields + ELEMENT_SCHEMA.fields))


def explode_documents(df, key_cols: list[str], text_col: str):
    """One row per element of every JSON document in ``text_col``, with typed facts.

    Documents that do not parse, or whose top level is neither an object nor
    an array, give one row with status 'parse' or 'not_container'.
    """
    key_fields = [df.schema[c] for c in key_cols]
    out_schema = T.StructType(key_fields + ELEMENT_SCHEMA.fields)
    arrow_schema = _arrow_schema(key_fields)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            rows = []
            for i, text in enumerate(cols[text_col]):
                keys = {c: cols[c][i] for c in key_cols}
                for r in document_rows(text):
                    rows.append({**keys, **r})
            yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in rows], schema=arrow_schema)

    return df.select(*key_cols, text_col).mapInArrow(run, out_schema)


@F.pandas_udf(T.BooleanType())
def is_json(texts: pd.Series) -> pd.Series:
    """Whether each text parses as one strict JSON value."""
    return texts.map(parses)


@F.pandas_udf(T.StringType())
def stamped_batch_json(payload: pd.Series, uuid: pd.Series, name: pd.Series, now: pd.Series) -> pd.Series:
    """The accepted batch as stored: an array of its elements, each stamped with the
    contributor id, the name when given, and the creation time; keys sorted,
    two-space indent, non-ASCII escaped."""
    out = []
    for text, u, n, ts in zip(payload, uuid, name, now):
        doc = _strict_loads(text)
        items = doc if isinstance(doc, list) else [doc]
        stamped = []
        for item in items:
            item = dict(item)
            item["contributor_uuid"] = u
            if n is not None and not (isinstance(n, float) and pd.isna(n)):
                item["contributor_name"] = n
            item["creation_timestamp"] = ts
            stamped.append(item)
        out.append(json.dumps(stamped, sort_keys=True, indent=2))
    return pd.Series(out)
