"""Field profiling of schemaless sensor payloads, to detect schema drift."""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import ship_package, repartition_to_cores

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_PROFILE_ARROW_SCHEMA = pa.schema(
    {
        "field_path": pa.string(),
        "json_type": pa.string(),
        "occurrences": pa.int64(),
        "documents": pa.int64(),
        "first_seen": pa.timestamp("us"),
        "last_seen": pa.timestamp("us"),
    }
)
_PROFILE_DDL = (
    "field_path string, json_type string, occurrences bigint, documents bigint, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz"
)

# Matches a string literal, a sequence without quotes or brackets, or any single character.
_JSON_TOKEN_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[^"\[\]{}]+|.', re.DOTALL)


def profile_payload_fields(events: DataFrame) -> DataFrame:
    """Return one row per field path and JSON type found at any depth in Bronze event payloads.

    Invalid JSON payloads are skipped. Unpaired surrogates in field names remain escaped.

    Spark expressions cannot recurse, so documents are traversed in Python. Most share a few
    schemas, so tasks pre-aggregate each batch to one row per schema and field.
    """
    ship_package(events.sparkSession)
    return (
        repartition_to_cores(events.select("raw_payload", "loaded_at"))
        .mapInArrow(_profile_batches, _PROFILE_DDL)
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("documents").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        load_times_by_schema: dict[tuple, list[int]] = {}
        timestamps = batch["loaded_at"].cast(pa.int64()).to_pylist()
        for payload, timestamp in zip(
            batch["raw_payload"].to_pylist(), timestamps, strict=True
        ):
            try:
                document = _decode(payload or "")
            except json.JSONDecodeError:
                continue
            load_times_by_schema.setdefault(
                tuple(_iter_field_types(document)), []
            ).append(timestamp)
        rows = []
        for schema, load_times in load_times_by_schema.items():
            schema_stats = (len(load_times), min(load_times), max(load_times))
            for (path, json_type), count in Counter(schema).items():
                encoded_path = path.encode(errors="backslashreplace")
                rows.append(
                    (encoded_path, json_type, count * len(load_times), *schema_stats)
                )
        if rows:
            yield pa.record_batch(
                list(zip(*rows, strict=True)), schema=_PROFILE_ARROW_SCHEMA
            )


def _iter_field_types(document: object) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of every value below the root."""
    stack = [("$", document)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
        if path != "$":
            yield path, _JSON_TYPES[type(value)]


def _reject_json_constant(text: str) -> None:
    raise json.JSONDecodeError("not JSON", text, 0)


_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)


def _decode(text: str) -> object:
    try:
        return _DECODER.decode(text)
    except RecursionError:
        return _decode_iteratively(text)


def _decode_iteratively(text: str) -> object:
    """Decode deeply nested JSON without recursion.

    Each container is decoded at its closing bracket and replaced in its parent by a NaN
    placeholder, which cannot occur in valid JSON.
    """
    stack: list[tuple[list[str], list[object]]] = [([], [])]

    def pop_container() -> object:
        tokens, children = stack.pop()
        children.reverse()
        return json.loads(
            "".join(tokens), parse_int=float, parse_constant=lambda _: children.pop()
        )

    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token[0] != '"' and ("NaN" in token or "Infinity" in token):
            _reject_json_constant(token)
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = pop_container()
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(container)
    return pop_container()
