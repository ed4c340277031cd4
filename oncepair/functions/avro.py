"""Column functions for Avro-framed broker records of flat schemas.

A frame is one zero byte, a 4-byte big-endian schema id, then the Avro binary
body written in the writer schema's field order. Ints are zig-zag varints,
strings a zig-zag varint length then UTF-8 bytes, and a ``["null", T]`` union
a zig-zag branch index then the value.

Frame headers and encoding are plain Spark SQL expressions. Decoding walks
variable-length bodies, so it is a helper over Arrow batches: it reads one field
of all bodies of a schema at a time, never one record at a time. It handles flat
records of strings, ints and nullable unions of them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A frame header: the zero magic byte and a 4-byte schema id.
HEADER_BYTES = 5

# Bad-frame reasons, in the order they are checked.
BAD_MAGIC = "bad_magic"
TRUNCATED = "truncated"
UNKNOWN_SCHEMA = "unknown_schema"


def frame_schema_id(value: Column) -> Column:
    """Bytes 1 to 4 as a signed big-endian int, where the frame has a header."""
    raw = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    signed = F.when(raw >= F.lit(1 << 31), raw - F.lit(1 << 32)).otherwise(raw)
    has_header = (F.octet_length(value) >= HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    return F.when(has_header, signed.cast("int"))


def header_problem(value: Column) -> Column:
    """'bad_magic' or 'truncated' for a frame whose header is unusable, else null."""
    first = F.substring(value, 1, 1)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when((F.octet_length(value) > 0) & (first != F.unhex(F.lit("00"))),
                  F.lit(BAD_MAGIC))
            .when(F.octet_length(value) < HEADER_BYTES, F.lit(TRUNCATED)))


# --- writer schemas ---------------------------------------------------------------

_FIELDS_TYPE = T.StructType([T.StructField("fields", T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
])))])


def field_spec(schema_json: Column) -> Column:
    """A compact spec of a record schema: ``name:type`` per field, comma-joined.

    ``type`` is ``string`` or ``int``, prefixed with ``?`` for a
    ``["null", T]`` union, e.g. ``title:string,rating:?int``.
    """
    fields = F.from_json(schema_json, _FIELDS_TYPE)["fields"]
    def one(f: Column) -> Column:
        t = F.regexp_replace(f["type"], r'[\s"\[\]]', "")
        kind = F.regexp_replace(t, "^null,", "?")
        return F.concat(f["name"], F.lit(":"), kind)
    return F.array_join(F.transform(fields, one), ",")


def parse_spec(spec: str) -> list[tuple[str, str, bool]]:
    """Name, type and whether it may be null of each field; other types than the two fail."""
    out = []
    for part in spec.split(","):
        name, _, kind = part.partition(":")
        if kind.lstrip("?") not in ("string", "int"):
            raise ValueError(f"field {name!r} of spec {spec!r} is neither a string nor an int")
        out.append((name, kind.lstrip("?"), kind.startswith("?")))
    return out


def spec_of_json(schema_json: str) -> str:
    """The field spec of a schema given as JSON text (driver-side helper)."""
    parts = []
    for f in json.loads(schema_json)["fields"]:
        t = f["type"]
        if isinstance(t, list):
            parts.append(f"{f['name']}:{','.join(t).replace('null,', '?', 1)}")
        else:
            parts.append(f"{f['name']}:{t}")
    return ",".join(parts)


# --- decoding -----------------------------------------------------------------------

DECODED_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("other_fields", T.MapType(T.StringType(), T.StringType())),
])

# Reader field names by writer field name.
READER_FIELDS = {"title": "title", "rating": "rating", "movieId": "movie_id", "score": "score"}

# A 64-bit varint has at most ten bytes, and only one bit in the last.
_MOST_VARINT_BYTES = 10


class _Bodies:
    """Many bodies of one schema, read field by field: each step advances all bodies at once."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        limits = np.frombuffer(offsets, np.int64, len(bodies) + 1, bodies.offset * 8)
        self.data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        self.place, self.end = limits[:-1].copy(), limits[1:]
        self.ok = bodies.is_valid().to_numpy(zero_copy_only=False).copy()

    def varints(self, rows: np.ndarray) -> np.ndarray:
        """The next zig-zag varint of these bodies, 0 where a body is cut short."""
        found, live = np.zeros(len(rows), np.uint64), np.flatnonzero(self.ok[rows])
        for i in range(_MOST_VARINT_BYTES):
            inside = self.place[rows[live]] < self.end[rows[live]]
            self.ok[rows[live[~inside]]] = False
            live = live[inside]
            byte = self.data[self.place[rows[live]]]
            self.place[rows[live]] += 1
            found[live] |= (byte & 127).astype(np.uint64) << np.uint64(7 * i)
            more = byte > 1 if i == _MOST_VARINT_BYTES - 1 else byte >= 128
            live = live[more]
        self.ok[rows[live]] = False
        return (found >> np.uint64(1)).astype(np.int64) ^ -(found & np.uint64(1)).astype(np.int64)

    def strings(self, rows: np.ndarray) -> pa.Array:
        """The next length-prefixed string of these bodies."""
        length = self.varints(rows)
        fits = (length >= 0) & (length <= self.end[rows] - self.place[rows])
        self.ok[rows[~fits]] = False
        length = np.where(self.ok[rows], length, 0)
        limits = np.concatenate([[0], np.cumsum(length)])
        taken = np.repeat(self.place[rows] - limits[:-1], length) + np.arange(limits[-1])
        self.place[rows] += length
        texts = pa.Array.from_buffers(pa.large_binary(), len(rows), [
            None, pa.py_buffer(limits), pa.py_buffer(self.data[taken])])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # some text is not UTF-8
            return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())

    def field(self, kind: str, nullable: bool) -> pa.Array:
        """The next field of all bodies; null where the union's null branch is taken."""
        rows = np.arange(len(self.ok))
        if nullable:
            branch = self.varints(rows)
            self.ok &= (branch == 0) | (branch == 1)
            rows = np.flatnonzero(branch == 1)
        if kind == "string":
            values = self.strings(rows)
        else:
            number = self.varints(rows)
            self.ok[rows[(number < -2**31) | (number >= 2**31)]] = False
            values = pa.array(number.astype(np.int32))
        where = np.full(len(self.ok), -1)
        where[rows] = np.arange(len(rows))
        return values.take(pa.array(where, mask=where < 0))


def decode_columns(bodies: pa.Array, spec: list[tuple[str, str, bool]]) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Fields of many bodies by name, and which bodies could be read.

    A body cannot be read if it is null or cut short, or has an int of over 32
    bits; what its fields hold then means nothing.
    """
    left = _Bodies(bodies)
    fields = {name: left.field(kind, nullable) for name, kind, nullable in spec}
    return left.ok, fields


def decode_body(body: bytes, spec: list[tuple[str, str, bool]]) -> dict[str, object] | None:
    """Decode a single body by its field spec; None if it cannot be read."""
    ok, fields = decode_columns(pa.array([body], pa.binary()), spec)
    return {name: values[0].as_py() for name, values in fields.items()} if ok[0] else None


def _text_map(fields: dict[str, pa.Array], rows: int) -> pa.Array:
    """One map from field name to text for each row; null without fields."""
    kind = pa.map_(pa.string(), pa.string())
    if not fields:
        return pa.nulls(rows, kind)
    each = np.arange(rows * len(fields))
    values = pa.concat_arrays([v.cast(pa.string()) for v in fields.values()])
    return pa.MapArray.from_arrays(
        pa.array(np.arange(rows + 1, dtype=np.int32) * len(fields)), pa.array(list(fields) * rows),
        values.take(pa.array(each % len(fields) * rows + each // len(fields)))).cast(kind)


def _decoded(bodies: pa.Array, spec: str | None) -> pa.StructArray:
    """The bodies of one schema in the columns of ``DECODED_TYPE``; null but for `ok` where unreadable."""
    ok, fields = decode_columns(bodies, parse_spec(spec)) if spec else (np.zeros(len(bodies), bool), {})
    known = {READER_FIELDS[name]: fields.pop(name) for name in READER_FIELDS if name in fields}
    columns = [known.get(f.name, pa.nulls(len(bodies), pa.string() if f.dataType == T.StringType() else pa.int32()))
               for f in DECODED_TYPE.fields[1:-1]]
    columns = [pc.if_else(ok, c, None) for c in [*columns, _text_map(fields, len(bodies))]]
    return pa.StructArray.from_arrays([pa.array(ok), *columns], DECODED_TYPE.fieldNames())


@F.arrow_udf(DECODED_TYPE)
def decode_bodies(body: pa.Array, spec: pa.Array) -> pa.Array:
    """Decode framed bodies (header stripped) by their writer field specs.

    Reader fields come out typed; other writer fields (kept for re-encoding)
    come out as text in ``other_fields``.
    """
    specs = spec.dictionary_encode()
    which = specs.indices.fill_null(-1).to_numpy()
    order = np.argsort(which, kind="stable")
    body, parts = body.take(pa.array(order)), []
    for number in np.unique(which):
        begin, end = np.searchsorted(which[order], [number, number + 1])
        parts.append(_decoded(body.slice(begin, end - begin), specs.dictionary[number].as_py() if number >= 0 else None))
    if not parts:
        return _decoded(body, None)
    return pa.concat_arrays(parts).take(pa.array(np.argsort(order)))


# --- encoding -----------------------------------------------------------------------

def _byte_hex(v: Column) -> Column:
    return F.lpad(F.hex(v), 2, "0")


def zigzag_varint(n: Column) -> Column:
    """Avro int encoding of an int column: zig-zag, then a 1-5 byte varint."""
    x = n.cast("long")
    z = F.shiftleft(x, 1).bitwiseXOR(F.shiftright(x, 63))
    parts = []
    for i in range(5):
        cur = F.shiftright(z, 7 * i)
        more = F.shiftright(z, 7 * (i + 1)) > 0
        byte = F.when(more, cur.bitwiseAND(0x7F).bitwiseOR(0x80)).otherwise(cur.bitwiseAND(0x7F))
        present = F.lit(True) if i == 0 else (cur > 0)
        parts.append(F.when(present, _byte_hex(byte)).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def encode_string(s: Column) -> Column:
    return F.concat(zigzag_varint(F.octet_length(s)), F.encode(s, "UTF-8"))


def encode_field(value: Column, kind: str, nullable: bool) -> Column:
    enc = zigzag_varint(value) if kind == "int" else encode_string(value)
    if not nullable:
        return enc
    return F.when(value.isNull(), F.unhex(F.lit("00"))).otherwise(
        F.concat(F.unhex(F.lit("02")), enc))


def frame_header(schema_id: int) -> Column:
    return F.unhex(F.lit(f"00{schema_id & 0xFFFFFFFF:08X}"))


def encode_record(schema_id: int, spec: str, values: dict[str, Column]) -> Column:
    """A whole frame for one record: header, then each writer field in order.

    ``values`` maps writer field names to columns; fields it lacks are null.
    """
    parts = [frame_header(schema_id)]
    for name, kind, nullable in parse_spec(spec):
        col = values.get(name, F.lit(None).cast("int" if kind == "int" else "string"))
        parts.append(encode_field(col, kind, nullable))
    return F.concat(*parts)


def latest_schemas(registry: DataFrame, subjects: Sequence[str]) -> dict[str, tuple[int, str]]:
    """Highest-version schema id and field spec per subject.

    Brings one row per requested subject to the driver: the registry holds
    schemas, not data, and the encoder is built from them as literals.
    """
    rows = (registry.where(F.col("subject").isin(list(subjects)))
            .groupBy("subject")
            .agg(F.max_by(F.struct("schema_id", "schema_json"), "version").alias("s"))
            .collect())
    found = {r["subject"]: (r["s"]["schema_id"], spec_of_json(r["s"]["schema_json"]))
             for r in rows}
    missing = set(subjects) - set(found)
    if missing:
        raise ValueError(f"no schema registered for subjects {sorted(missing)}")
    return found
