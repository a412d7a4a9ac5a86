import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadence.operators import events as ev
from cadence.sources.logs import LOG_SCHEMA, read_log
from tests.rule_statements import PLAYER_FIELDS, decode, load_strict, read_object, _INVALID


def _distinct_rows(path):
    rows = {}
    for r in pq.read_table(path).to_pylist():
        rows[(r["topic"], r["partition"], r["offset"])] = r
    return rows


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_player_fields_follow_the_parsing_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r["partition"], r["offset"]): r.asDict()
           for r in ev.parse_player_events(read_log(spark, data_dir, "player_log")).collect()}
    want = _distinct_rows(f"{data_dir}/player_log.parquet")
    assert len(got) == len(want)
    bad = []
    for (_t, p, o), raw in want.items():
        exp = read_object(raw["value"], PLAYER_FIELDS)
        row = got[(p, o)]
        for f in PLAYER_FIELDS:
            if exp[f] != row[f]:
                bad.append((p, o, f, exp[f], row[f]))
    assert not bad, bad[:10]


def test_listen_parse_keeps_one_row_per_record(spark, odd_dir):
    parsed = ev.parse_listen_events(read_log(spark, odd_dir, "listen_log"))
    want = _distinct_rows(f"{odd_dir}/listen_log.parquet")
    assert parsed.count() == len(want)
    ts = {(r["partition"], r["offset"]): (r["ts"], r["event_time"]) for r in
          parsed.select("partition", "offset", "ts", "event_time").collect()}
    for (p, o), (t, et) in ts.items():
        assert (t is None) == (et is None)
        if t is not None:
            assert int(et.timestamp()) == t


def _log(spark, values):
    rows = [(b"k", v, "t", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_payload_reasons(spark):
    # Payloads made up for this test, one per failure kind.
    values = [None, b"\xff\xfe{}", b"{'userId': '8'}", b'{"userId": "9"', b"[1]", b"null",
              b'{"userId": "7"}', b""]
    got = {r["offset"]: r["reason"] for r in ev.malformed_records(_log(spark, values)).collect()}
    assert got == {0: "null_value", 1: "invalid_utf8", 2: "invalid_json", 3: "invalid_json",
                   4: "not_object", 5: "not_object", 7: "invalid_json"}


def test_field_types(spark):
    # Payloads made up for this test.
    values = [b'{"userId": 7, "status": "200", "ts": 1740960518}',
              b'{"userId": "", "status": 1.5, "track_id": 99999999999}',
              b'{"userId": "a", "device": {"x": [1, 2]}, "sessionId": 3}',
              b'{"userId": true, "song": {"a": 1}, "artist": [1], "level": "true", "page": "[Live]"}']
    rows = {r["offset"]: r for r in ev.parse_listen_events(_log(spark, values)).collect()}
    assert rows[0]["userId"] == "7" and rows[0]["status"] is None and rows[0]["ts"] == 1740960518
    assert rows[1]["userId"] == "" and rows[1]["status"] is None and rows[1]["track_id"] is None
    assert rows[2]["userId"] == "a" and rows[2]["sessionId"] == 3
    assert rows[3]["userId"] is None and rows[3]["song"] is None and rows[3]["artist"] is None
    assert rows[3]["level"] == "true" and rows[3]["page"] == "[Live]"


def test_drop_malformed_and_quarantine_partition_the_log(spark, odd_dir):
    log = read_log(spark, odd_dir, "listen_log")
    good = {(r["partition"], r["offset"]) for r in ev.drop_malformed(log).collect()}
    bad = ev.malformed_records(log)
    bad_any = {(r["partition"], r["offset"]) for r in bad.where(F.col("reason") != "not_object").collect()}
    want = _distinct_rows(f"{odd_dir}/listen_log.parquet")
    assert not (good & bad_any)
    assert good | bad_any == {(p, o) for (_t, p, o) in want}
    for (_t, p, o), raw in want.items():
        assert ((p, o) in good) == (load_strict(decode(raw["value"])) is not _INVALID)


def test_decode_values(spark):
    values = [b"\xc3\xa9", b"\xff", b"", None]
    got = {r["offset"]: r["value_text"] for r in ev.decode_values(_log(spark, values)).collect()}
    assert got == {0: "é", 1: None, 2: "", 3: None}


def test_known_user_filter(spark, sf001):
    lis = ev.parse_listen_events(read_log(spark, sf001, "listen_log"))
    kept = ev.known_user_filter(lis)
    assert kept.where(F.col("userId").isNull() | (F.col("userId") == "")).count() == 0
    assert kept.count() == lis.where(F.col("userId").isNotNull() & (F.col("userId") != "")).count()


LISTEN_FIELDS = {"ts": "long", "auth": "str", "page": "str", "song": "str", "level": "str", "artist": "str",
                 "gender": "str", "method": "str", "status": "int", "userId": "str", "lastName": "str",
                 "location": "str", "track_id": "int", "firstName": "str", "sessionId": "int",
                 "userAgent": "str", "registration": "long", "itemInSession": "int"}


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_listen_fields_follow_the_parsing_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r["partition"], r["offset"]): r.asDict()
           for r in ev.parse_listen_events(read_log(spark, data_dir, "listen_log")).collect()}
    bad = []
    for (_t, p, o), raw in _distinct_rows(f"{data_dir}/listen_log.parquet").items():
        exp = read_object(raw["value"], LISTEN_FIELDS)
        for f in LISTEN_FIELDS:
            if exp[f] != got[(p, o)][f]:
                bad.append((p, o, f, exp[f], got[(p, o)][f]))
    assert not bad, bad[:10]


def test_text_after_a_document_is_invalid(spark):
    # Payloads made up for this test.
    values = [b'{"userId": "1"} trailing', b'{"userId": "2"}  \n', b'[1] x', b'7', b'"a" "b']
    got = {r["offset"]: r["reason"] for r in ev.malformed_records(_log(spark, values)).collect()}
    assert got == {0: "invalid_json", 2: "invalid_json", 3: "not_object", 4: "invalid_json"}
    kept = {r["offset"] for r in ev.drop_malformed(_log(spark, values)).collect()}
    assert kept == {1, 3}


def test_numbers_in_text_fields_read_as_written(spark):
    # Payloads made up for the test.
    cases = [('{"user_id": 1.50}', "1.50"), ('{"user_id":1e3}', "1e3"), ('{"user_id": 7}', "7"),
             ('{"user_id": "1.50"}', "1.50"), ('{"user_id": "a.b"}', "a.b"), ('{"user_id": -0.10, "x": 2.5}', "-0.10")]
    log = spark.createDataFrame([(None, bytearray(text.encode()), "t", 0, i, None) for i, (text, _) in enumerate(cases)],
                                LOG_SCHEMA)
    got = {r["offset"]: r["user_id"] for r in ev.parse_player_events(log).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_filter_on_a_field_parses_payloads_once(spark, sf001, capsys):
    events = ev.first_deliveries(read_log(spark, sf001, "listen_log"), ["page", "song", "userId"])
    capsys.readouterr()
    events.where("page = 'NextSong' and userId <> ''").explain()
    assert capsys.readouterr().out.count("from_json(") == 1
