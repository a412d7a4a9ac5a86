import uuid

from pyspark.sql import functions as F

from cadence.sources.catalog import catalog_snapshot, load_catalog, read_catalog_jdbc
from cadence.sources.logs import distinct_records, offset_replay, read_log, topic_preview


def test_catalog_from_database_in_id_ranges(spark, sf001):
    # An in-memory embedded database inside this JVM stands in for the service database.
    url = f"jdbc:derby:memory:cat{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for name in ("tracks", "albums", "artists"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.jdbc(url, name, properties=props)
    tracks, albums, artists = read_catalog_jdbc(spark, url, num_partitions=4, properties=props)
    assert tracks.rdd.getNumPartitions() == 4
    got = catalog_snapshot(tracks, albums, artists)
    want = load_catalog(spark, sf001)
    cols = ["track_id", "track_name", "artist_name", "album_title", "track_length_ms", "unit_price"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_catalog_drops_dangling_links(spark, sf01):
    cat = load_catalog(spark, sf01)
    tracks = spark.read.parquet(f"{sf01}/tracks.parquet")
    albums = spark.read.parquet(f"{sf01}/albums.parquet")
    artists = spark.read.parquet(f"{sf01}/artists.parquet")
    linked = (tracks.join(albums.select(F.col("id").alias("album_id"), "artist_id"), "album_id")
              .join(artists.select(F.col("id").alias("artist_id")), "artist_id"))
    assert cat.count() == linked.count()
    assert cat.select("track_id").distinct().count() == cat.count()


def test_replay_and_preview(spark, odd_dir):
    log = read_log(spark, odd_dir, "listen_log")
    distinct = distinct_records(log)
    part, offset = distinct.select("partition", "offset").orderBy("partition", "offset").first()
    replay = offset_replay(log, part, offset + 5)
    want = distinct.where((F.col("partition") == part) & (F.col("offset") >= offset + 5))
    assert replay.count() == want.count()
    assert offset_replay(log, part, 10**12).count() == 0
    preview = topic_preview(log, 10)
    rows = preview.collect()
    assert len(rows) == 10
    assert len({(r["topic"], r["partition"], r["offset"]) for r in rows}) == 10


def test_per_record_callback_reports_failures(spark):
    from cadence.operators.callbacks import apply_per_record
    from cadence.sources.logs import LOG_SCHEMA
    # Payloads made up for this test: two good, one not JSON, one the callback rejects.
    rows = [(None, b'{"userId": "1"}', "t", 0, 0, None), (None, b'{"userId": "2"}', "t", 0, 1, None),
            (None, b"{bad", "t", 0, 2, None), (None, b'{"other": 1}', "t", 0, 3, None)]
    out = apply_per_record(spark.createDataFrame(rows, LOG_SCHEMA), lambda e: e["userId"])
    got = {r["offset"]: (r["result"], r["error"] is not None) for r in out.collect()}
    assert got == {0: ("1", False), 1: ("2", False), 2: (None, True), 3: (None, True)}


def test_keyed_and_unkeyed_records(spark):
    from cadence.sources.logs import keyed_json_records, ordered_by_key, unkeyed_records
    df = spark.createDataFrame([("u1", 1, None, 5), ("u2", 2, "x", 3), ("u1", 3, "y", 1)],
                               "user_id string, track_id int, note string, seq int")
    recs = keyed_json_records(df, F.col("user_id"), ["user_id", "track_id", "note"], keep=["seq"])
    values = {r["seq"]: (bytes(r["key"]), bytes(r["value"]).decode()) for r in recs.collect()}
    assert values[5] == (b"u1", '{"user_id":"u1","track_id":1,"note":null}')
    ordered = ordered_by_key(recs, ["seq"], partitions=2)
    per_key = {}
    for r in ordered.collect():
        per_key.setdefault(bytes(r["key"]), []).append(r["seq"])
    assert per_key == {b"u1": [1, 5], b"u2": [3]}
    blobs = unkeyed_records(df, F.col("note").cast("binary")).collect()
    assert all(r["key"] is None for r in blobs)


def test_shuffle_sizing_follows_input_size(spark, sf01):
    from cadence.session import input_bytes, size_shuffles

    before = spark.conf.get("spark.sql.shuffle.partitions")
    paths = [f"{sf01}/listen_log.parquet", f"{sf01}/player_log.parquet"]
    size = input_bytes(spark, paths)
    assert size > 0
    try:
        n = size_shuffles(spark, paths, target_bytes=max(1, size // 50))
        assert n >= 50
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(n)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
