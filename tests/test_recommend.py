import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadence.operators import recommend as rec
from cadence.operators.events import parse_player_events
from cadence.sources.catalog import load_catalog
from cadence.sources.logs import read_log
from tests.rule_statements import history_picks

CATALOG = [  # track_id, artist, price: the hand-built catalog of the rule's edge cases
    (1, "A", 1.99), (2, "A", 0.99), (3, "B", 0.99), (4, "B", 0.99), (5, "B", 0.99),
    (6, "C", 0.99), (7, "C", None), (8, "D", 0.99)]


def _catalog(spark):
    return spark.createDataFrame(
        [(t, f"track {t}", a, f"album of {a}", 200000, p) for t, a, p in CATALOG],
        "track_id long, track_name string, artist_name string, album_title string, "
        "track_length_ms int, unit_price double")


def _artist_of(track):
    return {t: a for t, a, _p in CATALOG}.get(track, "C")


def _events(spark, histories):
    rows = []
    offset = 0
    for user, actions in histories.items():
        for action, track in actions:
            rows.append((user, 0, offset, _artist_of(track), track, action))
            offset += 1
    return spark.createDataFrame(
        rows, "user_id string, partition int, offset long, artist_name string, track_id int, action_type string")


HAND_CASES = {
    "below": [("like", 2)] * 9,
    "basic": [("play", 2)] * 10,
    "seen": [("play", 1)] * 10,
    "exhausted": [("like", 8)] * 9 + [("play", 3)],
    "tie": [("play", 3)] * 5 + [("play", 2)] * 5,
    "nullprice": [("like", 6)] * 10,
    "nullfirst": [("like", 99)] * 10,
    "negative": [("skip", 2)] * 10,
    "sticky": [("play", 2)] + [("share", 2)] * 9 + [("dislike", 1)],
}
# user: (current pick, latest stored pick) as (track, score)
EXPECTED = {
    "basic": ((1, 10.0), (1, 10.0)),
    "seen": ((2, 10.0), (2, 10.0)),
    "exhausted": ((4, 1.0), (4, 1.0)),
    "tie": ((4, 5.0), (4, 5.0)),
    "nullprice": ((7, 30.0), (7, 30.0)),
    "nullfirst": ((7, 30.0), (7, 30.0)),
    "sticky": (None, (1, 1.0)),
}


@pytest.mark.parametrize("chunk", [rec.DEFAULT_CHUNK_EVENTS, 3])
def test_hand_cases(spark, chunk):
    uev = rec.user_events(_events(spark, HAND_CASES), block_size=4)
    cat = _catalog(spark)
    current = {r["user_id"]: (r["track_id"], r["score"]) for r in rec.recommend_current(uev, cat).collect()}
    history = rec.recommend_history(uev, cat, chunk_events=chunk)
    latest = {r["user_id"]: (r["track_id"], r["score"]) for r in rec.recommend_latest(history).collect()}
    assert current == {u: c for u, (c, _l) in EXPECTED.items() if c is not None}
    assert latest == {u: l for u, (_c, l) in EXPECTED.items()}
    prices = {r["user_id"]: r["unit_price"] for r in history.collect()}
    assert prices["nullprice"] == 0.0


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_history_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = parse_player_events(read_log(spark, data_dir, "player_log"))
    cat = load_catalog(spark, data_dir)
    ev_rows = [(r["user_id"], r["partition"], r["offset"], r["artist_name"], r["track_id"], r["action_type"])
               for r in events.collect()]
    cat_rows = [(r["track_id"], r["artist_name"], r["unit_price"]) for r in cat.collect()]
    want = history_picks(ev_rows, cat_rows)
    uev = rec.user_events(events, block_size=64)
    hist = rec.recommend_history(uev, cat, chunk_events=16)
    got = {(r["user_id"], r["n"]): (r["track_id"], r["artist_name"], int(r["score"])) for r in hist.collect()}
    assert got == want

    counts = {r["user_id"]: r["c"] for r in uev.groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    current = {r["user_id"]: r["track_id"] for r in rec.recommend_current(uev, cat).collect()}
    at_end = {u: t for (u, n), (t, _a, _s) in want.items() if n == counts[u]}
    assert current == at_end
    last = {}
    for (u, n), (t, _a, _s) in sorted(want.items()):
        last[u] = t
    assert {r["user_id"]: r["track_id"] for r in rec.recommend_latest(hist).collect()} == last


def test_artist_rank_and_candidates(spark, sf001):
    events = parse_player_events(read_log(spark, sf001, "player_log"))
    uev = rec.user_events(events)
    ranks = rec.artist_rank(uev).collect()
    by_user = {}
    for r in ranks:
        assert r["score"] > 0
        by_user.setdefault(r["user_id"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(-r["score"], r["first_n"]) for r in rows]
        assert keys == sorted(keys)
    cat = load_catalog(spark, sf001)
    cand = rec.candidate_tracks(uev, cat)
    unseen = rec.unseen_tracks(uev, cat)
    seen = {(r["user_id"], r["track_id"]) for r in uev.select("user_id", "track_id").collect()}
    c = {(r["user_id"], r["track_id"]) for r in cand.collect()}
    u = {(r["user_id"], r["track_id"]) for r in unseen.collect()}
    assert u == {p for p in c if p not in seen}


def test_unseen_candidates_are_not_moved_once_listed(spark, sf001, capsys):
    uev = rec.user_events(parse_player_events(read_log(spark, sf001, "player_log")))
    cat = load_catalog(spark, sf001)
    unseen = rec.unseen_tracks(uev, cat, part=3)
    assert sorted(unseen.collect()) == sorted(rec.candidate_tracks(uev, cat).join(
        uev.select("user_id", "track_id"), ["user_id", "track_id"], "left_anti").select(unseen.columns).collect())
    capsys.readouterr()
    rec.unseen_tracks(uev, cat).explain()
    last_join = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line or "Exchange" in line)
    assert "Inner" in last_join and "part" in last_join


def test_artist_tracks_by_price(spark, sf01):
    cat = load_catalog(spark, sf01)
    got = {r["artist_name"]: r["track_id"] for r in rec.artist_tracks_by_price(cat).collect()}
    best = {}
    for r in cat.collect():
        if r["artist_name"] is None:
            continue
        key = (0 if r["unit_price"] is None else 1, -(r["unit_price"] or 0), r["track_id"])
        if r["artist_name"] not in best or key < best[r["artist_name"]][0]:
            best[r["artist_name"]] = (key, r["track_id"])
    assert got == {a: t for a, (_k, t) in best.items()}
    tables = {t: pq.read_table(f"{sf01}/{t}.parquet").num_rows for t in ("tracks",)}
    assert cat.count() <= tables["tracks"]


def test_random_histories_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    artists = ["A", "B", "C", "D", "E", "Ünï", None]
    # Catalog made up for this test: tied and unknown prices, a namesake artist, a track-less name.
    catalog = []
    for t in range(1, 41):
        a = rnd.choice(artists[:5])
        price = rnd.choice([0.99, 0.99, 1.29, 1.99, None, 0.0])
        catalog.append((t, a, price))
    catalog.append((41, "Ünï", 0.99))
    actions = ["like", "play", "skip", "dislike", "share", "Play", "", None]
    rows = []
    for u in range(25):
        part = rnd.randrange(3)
        for i in range(rnd.randrange(5, 60)):
            rows.append((f"user_{u}", part, 1000 * u + i, rnd.choice(artists),
                         rnd.choice(list(range(1, 45)) + [None]), rnd.choice(actions)))
    events = spark.createDataFrame(
        rows, "user_id string, partition int, offset long, artist_name string, track_id int, action_type string")
    cat = spark.createDataFrame(
        [(t, f"t{t}", a, "al", 1000, p) for t, a, p in catalog],
        "track_id long, track_name string, artist_name string, album_title string, track_length_ms int, "
        "unit_price double")
    want = history_picks(rows, catalog)
    uev = rec.user_events(events, block_size=16)
    got = {(r["user_id"], r["n"]): (r["track_id"], r["artist_name"], int(r["score"]))
           for r in rec.recommend_history(uev, cat, chunk_events=7).collect()}
    assert got == want
    counts = {}
    for r in rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    current = {r["user_id"]: r["track_id"] for r in rec.recommend_current(uev, cat).collect()}
    assert current == {u: t for (u, n), (t, _a, _s) in want.items() if n == counts[u]}
