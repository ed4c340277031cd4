"""Avro frames: fixed bytes, an independent decoder, round trips and bad frames."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oncepair.functions import avro
from oncepair.plans import wire
from oncepair.sources import logs

# Writer specs, values and the Avro binary bodies they must produce.
BODIES = [
    ("title:string,rating:?int", {"title": "Up", "rating": None}, "04557000"),
    ("title:string,rating:?int", {"title": "Up", "rating": 100}, "04557002C801"),
    ("rating:?int,title:string", {"rating": 100, "title": "Up"}, "02C801045570"),
    ("title:string,rating:?int", {"title": "Ż", "rating": 51}, "04C5BB0266"),
    ("movieId:string,score:int", {"movieId": "k", "score": 65}, "026B8201"),
    ("movieId:string,score:int", {"movieId": "k", "score": -1}, "026B01"),
    ("movieId:string,score:int", {"movieId": "", "score": 2147483647}, "00FEFFFFFF0F"),
]


@pytest.mark.parametrize("spec,values,body", BODIES)
def test_encode_gives_the_expected_body(spark, spec, values, body):
    kinds = {name: kind for name, kind, _ in avro.parse_spec(spec)}
    cols = {k: F.lit(v).cast(kinds[k]) for k, v in values.items()}
    frame = spark.range(1).select(avro.encode_record(7, spec, cols).alias("v")).first().v
    assert bytes(frame).hex().upper() == "0000000007" + body


@pytest.mark.parametrize("spec,values,body", BODIES)
def test_decode_gives_the_values_back(spec, values, body):
    assert avro.decode_body(bytes.fromhex(body), avro.parse_spec(spec)) == values


def test_short_body_does_not_decode():
    assert avro.decode_body(bytes.fromhex("0455"), avro.parse_spec("title:string")) is None
    assert avro.decode_body(b"", avro.parse_spec("score:int")) is None


def _one_by_one(body: bytes, spec):
    """A plain decoder of a single body, to compare with."""
    place, out = 0, {}

    def varint():
        nonlocal place
        value = shift = 0
        while True:
            byte = body[place]
            place += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                if value >= 2**64:
                    raise IndexError
                return (value >> 1) ^ -(value & 1)
            if shift == 70:
                raise IndexError
    try:
        for name, kind, nullable in spec:
            branch = varint() if nullable else 1
            if branch not in (0, 1):
                return None
            out[name] = varint() if branch else None
            if branch and kind == "int" and not -2**31 <= out[name] < 2**31:
                return None
            if branch and kind == "string":
                length = out[name]
                if not 0 <= length <= len(body) - place:
                    return None
                out[name] = body[place:place + length].decode("utf-8", "replace")
                place += length
    except IndexError:
        return None
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=14), st.sampled_from(
    [bytes.fromhex(body) for *_, body in BODIES] + [b"\x80" * 9 + b"\x02", b"\x80" * 9 + b"\x01", b"\x02" * 9])),
    min_size=1, max_size=12), st.sampled_from([spec for spec, *_ in BODIES] + ["a:?string,b:?int,c:string"]))
def test_columns_decode_as_single_bodies_do(bodies, spec):
    spec = avro.parse_spec(spec)
    # A slice, so that the bodies do not begin with their buffer.
    ok, fields = avro.decode_columns(pa.array([b"before", *bodies], pa.binary())[1:], spec)
    for i, body in enumerate(bodies):
        got = {name: values[i].as_py() for name, values in fields.items()} if ok[i] else None
        assert got == (None if body is None else _one_by_one(body, spec))


def _java_decode(spark, schema_json: str, body: bytes):
    """Decode with the Apache Avro library on the JVM, an independent decoder."""
    jvm = spark._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_json)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    dec = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
    try:
        rec = reader.read(None, dec)
    except Exception:
        return None
    out = {}
    for f in json.loads(schema_json)["fields"]:
        v = rec.get(f["name"])
        out[f["name"]] = v if v is None or isinstance(v, int) else str(v.toString())
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoding_matches_the_avro_library(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    wl, reg = logs.read_wire_log(spark, base), logs.read_schema_registry(spark, base)
    schemas = {r.schema_id: r.schema_json for r in reg.collect()}
    rows = wire.classify_frames(wl, reg).select(
        "value", "schema_id", "status", "title", "rating", "movie_id", "score").collect()
    checked = 0
    for r in rows:
        if r.status not in ("ok", avro.TRUNCATED) or r.schema_id not in schemas:
            continue
        java = _java_decode(spark, schemas[r.schema_id], bytes(r.value)[5:])
        if r.status == avro.TRUNCATED:
            assert java is None
            continue
        checked += 1
        assert java.get("title") == r.title
        assert java.get("rating") == r.rating
        assert java.get("movieId") == r.movie_id
        assert java.get("score") == r.score
    assert checked > 100


def test_encode_then_decode_is_the_identity(spark, sf0001):
    ml, rl = logs.read_movie_log(spark, sf0001), logs.read_rating_log(spark, sf0001)
    reg = logs.read_schema_registry(spark, sf0001)
    frames = wire.encode_records(ml, rl, reg).withColumn("timestamp_type", F.lit(0))
    decoded = wire.decode_records(frames, reg)
    want = logs.scan_movies(ml).select(
        F.lit("movies").alias("topic"), "partition", "offset", "key", "title", "rating",
        F.lit(None).cast("string").alias("movie_id"), F.lit(None).cast("int").alias("score"))
    want = want.unionByName(logs.scan_ratings(rl).select(
        F.lit("ratings").alias("topic"), "partition", "offset", "key",
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("int").alias("rating"),
        "movie_id", "score"))
    got = sorted(map(tuple, decoded.select(*want.columns).collect()), key=repr)
    assert got == sorted(map(tuple, want.collect()), key=repr)


def test_frames_at_the_latest_version_are_unchanged(spark, sf0001):
    wl, reg = logs.read_wire_log(spark, sf0001), logs.read_schema_registry(spark, sf0001)
    out = wire.reencode_frames(wl, reg)
    same = out.where(F.col("old_schema_id") == F.col("new_schema_id")).join(
        logs.distinct_positions(wl, ["topic", "partition", "offset"])
        .select("topic", "partition", "offset", F.col("value").alias("original")),
        ["topic", "partition", "offset"])
    assert same.count() > 0
    assert same.where(F.col("value") != F.col("original")).count() == 0


def _bad_wire(spark):
    # Made-up frames: a foreign text payload, a short header, an id never
    # registered, a body cut short, and one good frame.
    good = bytes.fromhex("00" + "00000065" + "04557000")
    rows = [
        (b"k1", b"hello", "movies", 0, 1),
        (b"k2", bytes.fromhex("0000"), "movies", 0, 2),
        (b"k3", bytes.fromhex("00" + "000003E7" + "04557000"), "movies", 0, 3),
        (b"k4", bytes.fromhex("00" + "00000065" + "0455"), "movies", 0, 4),
        (b"k5", good, "movies", 0, 5),
        (b"k6", None, "movies", 0, 6),
    ]
    data = [(k, v, t, p, o, None, 0, None) for k, v, t, p, o in rows]
    schema = "key binary, value binary, topic string, partition int, offset bigint, " \
             "ts timestamp, timestamp_type int, headers array<struct<key:string,value:binary>>"
    wl = spark.createDataFrame(data, schema).select(*logs.WIRE_LOG_SCHEMA.fieldNames())
    reg = spark.createDataFrame([(101, "movies-catalog.model.Movie", 1, json.dumps({
        "type": "record", "name": "Movie", "namespace": "catalog.model",
        "fields": [{"name": "title", "type": "string"},
                   {"name": "rating", "type": ["null", "int"], "default": None}]}))],
        logs.SCHEMA_REGISTRY_SCHEMA)
    return wl, reg


def test_bad_frames_are_quarantined_with_their_reason(spark):
    wl, reg = _bad_wire(spark)
    q = {r.offset: (r.reason, r.schema_id) for r in wire.quarantine_bad_frames(wl, reg).collect()}
    assert q == {1: ("bad_magic", None), 2: ("truncated", None),
                 3: ("unknown_schema", 999), 4: ("truncated", 101)}
    ok = wire.decode_records(wl, reg, on_bad_frame="quarantine").collect()
    assert sorted((r.offset, r.title, r.is_tombstone) for r in ok) == [
        (5, "Up", False), (6, None, True)]


def test_bad_frames_fail_the_run_by_default(spark):
    wl, reg = _bad_wire(spark)
    with pytest.raises(PySparkException, match="bad frame"):
        wire.decode_records(wl, reg).count()
