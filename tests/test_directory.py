"""Hotel messages: parsing, ids, quarantine, the current directory and topic reads."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from innkeep.operators import directory
from innkeep.schemas import MissingColumnsError, conform, BOOKING_SCHEMA
from innkeep.sources import json_schema, topic
from tests.rows import hotel_json, messages_df, record


def test_messages_parse_to_exact_ids(spark):
    m1 = hotel_json("8.10030E+12")
    m2 = hotel_json("8.20040E+12", name="Mill Inn", country="IE", city="Cork",
                    address="1 Mill Road", latitude="51.9", longitude="-8.5",
                    geohash="gc1z")
    df = directory.parse_hotels(messages_df(spark, [record(m1, offset=0), record(m2, offset=1)]))
    out = {r["offset"]: r for r in df.collect()}
    assert out[0]["id"] == 8100300000000 and out[1]["id"] == 8200400000000
    assert out[1]["city"] == "Cork" and out[0]["geohash"] == "u173"


@pytest.mark.parametrize("raw,expected", [
    ("7100200300401", 7100200300401), ("7.10020E+12", 7100200000000),
    ("7100200300603.0", 7100200300603), ("12.5", None), ("abc", None), ("", None),
    (7100200300704, 7100200300704), (None, None),
])
def test_exact_id(spark, raw, expected):
    df = directory.parse_hotels(messages_df(spark, [record(hotel_json(raw))]))
    assert df.first()["id"] == expected


def test_missing_fields_and_non_objects(spark):
    no_address = json.dumps({"Id": "5", "Name": "N", "Country": "ES", "City": "C",
                             "Latitude": "1", "Longitude": "2", "Geohash": "g"})
    lower_keys = json.dumps({"id": "6", "name": "n"})
    # Deliberately broken JSON, made up for the test.
    recs = [record(no_address, offset=0), record(lower_keys, offset=1),
            record('{"Id": "7", "Name": "tru', offset=2), record("[1, 2]", offset=3),
            record(None, offset=4, key="5")]
    rows = {r["offset"]: r for r in directory.parse_hotels(messages_df(spark, recs)).collect()}
    assert set(rows) == {0, 1, 2, 3}
    assert rows[0]["id"] == 5 and rows[0]["address"] is None and rows[0]["name"] == "N"
    assert rows[1]["id"] is None and rows[1]["name"] is None
    assert all(rows[i][c] is None for i in (2, 3) for c in ("id", "name", "country", "geohash"))


def test_quarantine_reasons(spark):
    recs = [record(hotel_json("1"), offset=0),
            record("not json at all", offset=1),
            record(hotel_json("1.5"), offset=2),
            record(hotel_json("2", name=None), offset=3),
            record(hotel_json("3", address=...), offset=4),
            record(None, offset=5)]
    out = {r["offset"]: r["reason"] for r in directory.quarantine_hotel_messages(messages_df(spark, recs)).collect()}
    assert out == {1: "not_json", 2: "bad_id", 3: "missing_key"}


def test_latest_versions_and_tombstones(spark):
    t = lambda h: dt.datetime(2017, 1, 1, h)
    recs = [
        record(hotel_json("1", name="Old"), partition=0, offset=0, timestamp=t(1)),
        record(hotel_json("1", name="New"), partition=1, offset=0, timestamp=t(2)),
        record(hotel_json("2", name="Gone"), partition=0, offset=1, timestamp=t(1)),
        record(None, partition=0, offset=2, key="2", timestamp=t(3)),
        record(hotel_json("3", name="Back"), partition=0, offset=3, timestamp=t(5)),
        record(None, partition=1, offset=1, key="3", timestamp=t(4)),
        record(None, partition=1, offset=2, key=None, timestamp=t(9)),
        record(hotel_json("4", name="P0"), partition=0, offset=4, timestamp=t(6)),
        record(hotel_json("4", name="P1"), partition=1, offset=3, timestamp=t(6)),
        record(hotel_json("1", name="Staging"), topic="hotel-directory-staging", timestamp=t(9)),
    ]
    out = {r["id"]: r["name"] for r in directory.latest_hotel_versions(messages_df(spark, recs)).collect()}
    assert out == {1: "New", 3: "Back", 4: "P1"}


def test_conflicting_versions_and_city_conflicts(spark):
    recs = [record(hotel_json("1", city="Lisbon"), offset=0), record(hotel_json("1", city=" lisbon "), offset=1),
            record(hotel_json("2"), offset=2), record(hotel_json("2"), offset=3),
            record(hotel_json("3", city="Paris", country="FR"), offset=4),
            record(hotel_json("4", city="Paris", country="US"), offset=5)]
    d = directory.hotel_directory(messages_df(spark, recs))
    conflicts = {r["id"]: (r["versions"], r["messages"]) for r in directory.conflicting_hotel_versions(d).collect()}
    assert conflicts == {1: (2, 2)}
    cities = {r["city"]: (r["countries"], r["country_list"]) for r in directory.city_name_conflicts(d).collect()}
    assert cities == {"Paris": (2, ["FR", "US"])}


def test_read_topic_bounds(spark):
    recs = [record(hotel_json(str(i)), partition=p, offset=o)
            for i, (p, o) in enumerate([(0, 0), (0, 3), (0, 7), (1, 1), (1, 2), (2, 5)])]
    recs.append(record(hotel_json("9"), topic="other", partition=0, offset=3))
    msgs = messages_df(spark, recs)
    got = lambda df: sorted((r["partition"], r["offset"]) for r in df.collect())
    assert got(topic.read_topic(msgs, "hotel-directory")) == [(0, 0), (0, 3), (0, 7), (1, 1), (1, 2), (2, 5)]
    assert got(topic.read_topic(msgs, "hotel-directory", starting={0: 1}, ending={0: 7, 1: 2})) == \
        [(0, 3), (1, 1), (2, 5)]
    assert [r["offset"] for r in topic.read_offset_range(msgs, "hotel-directory", 0, 7).collect()] == [0, 3]


def test_kafka_options():
    opts = topic.kafka_options("broker:9092", "hotels", starting={1: 5, 0: 2}, ending={0: 10}, partitions=[0, 1, 2])
    assert json.loads(opts["assign"]) == {"hotels": [0, 1, 2]} and opts["failOnDataLoss"] == "false"
    assert json.loads(opts["startingOffsets"]) == {"hotels": {"0": 2, "1": 5, "2": -2}}
    assert json.loads(opts["endingOffsets"]) == {"hotels": {"0": 10, "1": -1, "2": -1}}
    with pytest.raises(ValueError):
        topic.kafka_options("b", "hotels", starting={1: 5})
    assigned = topic.kafka_options("b", "hotels", partitions=[0])
    assert json.loads(assigned["assign"]) == {"hotels": [0]} and "subscribe" not in assigned
    assert assigned["startingOffsets"] == "earliest" and assigned["endingOffsets"] == "latest"


def test_read_from_commits(spark):
    recs = [record(hotel_json(str(i)), partition=p, offset=o)
            for i, (p, o) in enumerate([(0, 5), (0, 6), (0, 9), (1, 3), (1, 4), (2, 1)])]
    commits = spark.createDataFrame([
        ("g", "hotel-directory", 0, 6, dt.datetime(2017, 1, 2), None),
        ("g", "hotel-directory", 0, 9, dt.datetime(2017, 1, 1), None),
        ("g", "hotel-directory", 1, 0, dt.datetime(2017, 1, 1), "legacy"),
        ("other", "hotel-directory", 2, 99, dt.datetime(2017, 1, 1), None),
    ], "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string")
    read = topic.read_from_commits(messages_df(spark, recs), commits, "g", "hotel-directory")
    assert sorted((r["partition"], r["offset"]) for r in read.collect()) == [(0, 6), (0, 9), (1, 3), (1, 4), (2, 1)]
    nxt = {r["partition"]: r["committed_offset"] for r in topic.next_commits(read, "g", "hotel-directory").collect()}
    assert nxt == {0: 10, 1: 5, 2: 2}


def test_infer_schema_matches_spark_json_reader(spark):
    # Made-up messages for the test, one of them deliberately malformed.
    texts = ['{"Id": "1", "n": 1, "f": 1.5, "m": 2, "b": true, "o": {"x": 1}, "a": [1], "z": null}',
             '{"Id": 2, "n": 3, "f": 2, "m": "x", "b": false}', '{"broken"']
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    ours = {r["field"]: r["type"] for r in json_schema.infer_json_schema(df).collect()}
    theirs = spark.read.json(spark.sparkContext.parallelize(texts)).schema
    expected = {f.name: ("struct" if f.dataType.typeName() == "struct" else f.dataType.simpleString()
                         if f.dataType.typeName() != "array" else "array") for f in theirs.fields}
    expected = {k: ("bigint" if v == "bigint" else v) for k, v in expected.items()}
    assert ours == expected


def test_conform_binds_by_name_ignoring_case(spark):
    df = spark.createDataFrame([(1, "x")], "ID bigint, Extra string")
    with pytest.raises(MissingColumnsError):
        conform(df, BOOKING_SCHEMA)
    full = spark.range(1).selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name.upper()}`"
                                       for f in BOOKING_SCHEMA.fields], "1 AS extra")
    bound = conform(full, BOOKING_SCHEMA)
    assert bound.schema == BOOKING_SCHEMA


def test_read_json_column(spark):
    # Made-up messages for the test, one of them deliberately malformed.
    texts = ['{"Id": "1", "n": 1, "f": 1.5, "o": {"x": 1}}', '{"Id": "2", "n": 3}', '{"broken"']
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    table = json_schema.read_json_column(df)
    assert table.columns == ["Id", "_corrupt_record", "f", "n", "o"]
    rows = sorted(table.collect(), key=lambda r: r["Id"] or "")
    assert rows[0]["_corrupt_record"] == '{"broken"' and rows[0]["n"] is None
    assert (rows[1]["Id"], rows[1]["n"], rows[1]["f"]) == ("1", 1, 1.5)
    assert dict(table.dtypes)["n"] == "bigint"


def test_committed_offsets_for_a_stream(spark):
    commits = spark.createDataFrame([
        ("g", "hotel-directory", 0, 6, dt.datetime(2017, 1, 2), None),
        ("g", "hotel-directory", 0, 9, dt.datetime(2017, 1, 1), None),
        ("g", "hotel-directory", 3, 4, dt.datetime(2017, 1, 1), None),
        ("g", "hotel-directory", 3, 5, dt.datetime(2017, 1, 1), None),
        ("g", "other", 1, 1, dt.datetime(2017, 1, 1), None),
    ], "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string")
    offsets = topic.committed_offsets(commits, "g", "hotel-directory")
    assert offsets == {0: 6, 3: 5}
    opts = topic.kafka_options("b:9092", "hotel-directory", starting=offsets, partitions=[0, 1, 3])
    assert json.loads(opts["startingOffsets"]) == {"hotel-directory": {"0": 6, "1": -2, "3": 5}}


@pytest.mark.parametrize("text,id,latitude", [
    ('{"Id": 7, "Latitude": 41.50}', 7, "41.50"), ('{"Id": 1E2, "Latitude": "41.50"}', 100, "41.50"),
    ("{'Id': '6'}", None, None), ('{"Id": "6"} junk', None, None), ('{"Id": "6"} {"Id": "7"}', None, None),
    ('{"Id": 1E-19}', None, None), ('{"Id": "1.0000000000000000001"}', None, None), ('[{"Id": "6"}]', None, None),
])
def test_messages_are_read_exactly(spark, text, id, latitude):
    """Made-up messages: numbers stay as written, and only one whole JSON object is a hotel."""
    row = directory.parse_hotels(messages_df(spark, [record(text)])).first()
    assert (row["id"], row["latitude"]) == (id, latitude)


@pytest.mark.parametrize("text,id,latitude", [
    # Made-up messages; several are deliberately not one JSON object, or hold numbers written unusually.
    ('{"Id":"6"}]x', None, None), ('{"Id":"6"}}x', None, None), ('{"Id":"6"}{"Id":"7"}', None, None),
    ('{"X":{"Latitude":1.5},"Id":"6","Latitude":"41.50"}', 6, "41.50"),
    ('{"X":"\\"Latitude\\": 1.5,","Id":6,"Latitude":41.50}', 6, "41.50"),
    ('\n\t {"Id":"6","Latitude":4.0e1} \r\n', 6, "4.0e1"), ('{"Id":007.5,"Latitude":"1"}', None, None),
    ('{"Id":12345678901234567.0,"Latitude":-0.10}', 12345678901234567, "-0.10"),
])
def test_unusual_messages(spark, text, id, latitude):
    row = directory.parse_hotels(messages_df(spark, [record(text)])).first()
    assert (row["id"], row["latitude"]) == (id, latitude)


def test_ids_written_as_numbers_keep_their_literal(spark):
    recs = [record('{"Id":1E2}', offset=0), record('{"Id":12345678901234567.0}', offset=1), record('\n{"Id":"5"}', offset=2)]
    rows = directory.normalize_hotel_id(messages_df(spark, recs)).orderBy("offset").collect()
    assert [(r["raw_id"], r["id"]) for r in rows] == [("1E2", 100), ("12345678901234567.0", 12345678901234567), ("5", 5)]
    assert directory.quarantine_hotel_messages(messages_df(spark, recs)).where("reason = 'not_json'").count() == 0
