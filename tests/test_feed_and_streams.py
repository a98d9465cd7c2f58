"""The fare-feed merge, CSV round trips and the restart-safe loaders, on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from aerofare.operators import feed as fd
from aerofare.sources import csv
from aerofare.sources.tables import fare_updates, itineraries
from aerofare.streaming.feed import LatestFares, latest_per_pair, publish_latest, start_latest_fares
from aerofare.streaming.ingest import RawTable, start_export_ingest
from aerofare.streaming.prepare import CleanTable, load_batch, load_incrementally, start_prepare_stream


def _state_rows(df):
    return sorted(tuple(r) for r in fd.current_fares(df).collect())


def test_merge_is_idempotent_and_order_free(spark, small_dir):
    caps, feed = itineraries(spark, small_dir), fare_updates(spark, small_dir)
    whole = fd.merge_events(fd.capture_events(caps).unionByName(fd.message_events(fd.distinct_messages(feed))))
    first, second = feed.filter(F.col("updateId") % 2 == 0), feed.filter(F.col("updateId") % 2 == 1)
    parts = fd.apply_feed(fd.apply_feed(fd.initial_state(caps), second), first)
    twice = fd.apply_feed(parts, feed)
    assert _state_rows(whole) == _state_rows(parts) == _state_rows(twice)


def test_late_messages_shrink_with_lateness(spark, small_dir):
    feed = fare_updates(spark, small_dir)
    short = {r["updateId"] for r in fd.late_messages(feed, 60).collect()}
    longer = {r["updateId"] for r in fd.late_messages(feed, 7200).collect()}
    assert longer <= short


def test_late_messages_brute_force(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up feed: receivedAt, capturedAt offsets in minutes; one redelivery.
    rows = [(1, 0, 0), (2, 10, 200), (3, 20, 30), (4, 20, 400), (5, 30, 100), (5, 30, 100), (6, 31, 399)]
    msgs = [
        (uid, "L", "2026-03-01", "U", 1.0, 2.0, 1, t0 + dt.timedelta(minutes=c), t0 + dt.timedelta(minutes=r))
        for uid, r, c in rows
    ]
    schema = "updateId bigint, legID string, searchDate string, op string, baseFare double, totalFare double, seatsRemaining int, capturedAt timestamp, receivedAt timestamp"
    got = {r["updateId"] for r in fd.late_messages(spark.createDataFrame(msgs, schema), 3600).collect()}
    expected = set()
    uniq = {uid: (r, c) for uid, r, c in rows}
    for uid, (r, c) in uniq.items():
        before = [c2 for u2, (r2, c2) in uniq.items() if r2 < r]
        if before and c < max(before) - 60:
            expected.add(uid)
    assert got == expected == {3, 5}


def _odd_rows():
    # Made-up itinerary rows with quotes, commas, white space, Unicode, NaN and empty texts.
    base = dict(
        legID="a" * 32, searchDate="2026-02-01", flightDate="2026-4-7", startingAirport="QRV",
        destinationAirport="XEL", travelDuration=" PT2H", elapsedDays=0, isBasicEconomy=True,
        isRefundable=False, isNonStop=None, baseFare=float("nan"), totalFare=12.5, seatsRemaining=None,
        totalTravelDistance=300, segmentsDepartureTimeEpochSeconds="1||2",
        segmentsDepartureTimeRaw='say "hi", ok', segmentsArrivalTimeEpochSeconds="",
        segmentsArrivalTimeRaw="tab\there", segmentsArrivalAirportCode="XEL",
        segmentsDepartureAirportCode="QRV", segmentsAirlineName="Ærø Air  ", segmentsAirlineCode="ÆA",
        segmentsEquipmentDescription="", segmentsDurationInSeconds="60", segmentsDistance="None",
        segmentsCabinCode="coach", capturedAt=dt.datetime(2026, 2, 1, 3, 4, 5, 123456, tzinfo=dt.timezone.utc),
    )
    second = dict(base, legID="b" * 32, flightDate="17.04.2026", baseFare=1.0, elapsedDays=None, capturedAt=dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc))
    return [base, base, second]


def _odd_frame(spark, small_dir):
    schema = itineraries(spark, small_dir).schema
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in _odd_rows()], schema)


def test_csv_export_round_trip(spark, small_dir):
    df = _odd_frame(spark, small_dir)
    path = tempfile.mkdtemp(prefix="export-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    csv.write_export(df, path + "/x")
    back = csv.read_inferred(spark, path + "/x", multiline=True)
    assert back.count() == 3
    expected = df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
    assert back.select(*df.columns).exceptAll(expected).count() == 0
    report = {r["name"]: r["type"] for r in csv.schema_report(spark, back).collect()}
    assert report["capturedAt"] == "timestamp" and report["isBasicEconomy"] == "boolean"


def test_csv_export_cuts_large_parts_into_files(spark, small_dir):
    df = itineraries(spark, small_dir).coalesce(1)
    path = tempfile.mkdtemp(prefix="export-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:")) + "/x"
    csv.write_export(df, path, file_rows=100)
    back = csv.read_inferred(spark, path, multiline=True)
    per_file = [r["count"] for r in back.groupBy("_metadata.file_name").count().collect()]
    assert max(per_file) == 100 and sum(per_file) == df.count()
    report = [(r["name"], r["type"]) for r in csv.schema_report(spark, back).collect()]
    assert report == [(name, "timestamp" if name == "capturedAt" else kind) for name, kind in df.dtypes]


def test_typed_load_names_misfit_columns(spark, small_dir):
    df = _odd_frame(spark, small_dir)
    root = tempfile.mkdtemp(prefix="typed-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    csv.write_export(df, root + "/x")
    rows = csv.load_typed(spark, root + "/x", root + "/bad")
    assert rows.count() == 3
    assert {r["flightDate"] for r in rows.collect()} == {dt.date(2026, 4, 7), None}
    bad = spark.read.parquet(root + "/bad").collect()
    assert [r["columns"] for r in bad] == [["flightDate"]]
    assert "17.04.2026" in bad[0]["line"]


def test_clean_loader_is_idempotent(spark, small_dir):
    raw = itineraries(spark, small_dir)
    target = CleanTable(tempfile.mkdtemp(prefix="clean-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:")))
    load_batch(spark, raw, target)
    once = sorted(tuple(r) for r in target.rows(spark).collect())
    load_batch(spark, raw, target)
    assert sorted(tuple(r) for r in target.rows(spark).collect()) == once


def _land(df, folder, name):
    staging = folder + "-staging-" + name
    df.coalesce(1).write.parquet(staging)
    for i, f in enumerate(sorted(x for x in os.listdir(staging) if x.endswith(".parquet"))):
        os.replace(os.path.join(staging, f), os.path.join(folder, f"{name}-{i}.parquet"))


def test_prepare_stream_drops_copies_across_batches_and_restarts(spark, small_dir):
    raw = itineraries(spark, small_dir)
    root = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    landing = root + "/landing"
    os.makedirs(landing)
    target = CleanTable(root + "/clean")
    _land(raw, landing, "all")
    start_prepare_stream(spark, landing, raw.schema, target).awaitTermination()
    # The same rows land again in a new file: every one is a copy of a loaded row.
    _land(raw, landing, "again")
    start_prepare_stream(spark, landing, raw.schema, target).awaitTermination()
    batch = CleanTable(root + "/batch")
    load_batch(spark, raw, batch)
    assert sorted(tuple(r) for r in target.rows(spark).collect()) == sorted(tuple(r) for r in batch.rows(spark).collect())


def test_feed_stream_matches_batch_and_restarts(spark, small_dir):
    feed = fare_updates(spark, small_dir)
    root = tempfile.mkdtemp(prefix="feed-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    landing = root + "/landing"
    os.makedirs(landing)
    target = LatestFares(root + "/out")
    _land(feed.filter(F.col("updateId") % 2 == 0), landing, "even")
    start_latest_fares(spark, landing, feed.schema, target).awaitTermination()
    _land(feed, landing, "all")
    start_latest_fares(spark, landing, feed.schema, target).awaitTermination()
    got = sorted(tuple(r) for r in publish_latest(spark, target).collect())
    batch = latest_per_pair(feed).filter(F.col("w.op") == "U").select(
        "legID", "searchDate", "w.updateId", "w.baseFare", "w.totalFare", "w.seatsRemaining", "w.capturedAt", "messages"
    )
    assert got == sorted(tuple(r) for r in batch.collect())


def test_export_ingest_takes_each_file_once(spark, small_dir):
    df = _odd_frame(spark, small_dir)
    root = tempfile.mkdtemp(prefix="ingest-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    landing = root + "/landing"
    os.makedirs(landing)
    target = RawTable(root + "/raw")
    for name in ("one", "two"):
        csv.write_export(df.coalesce(1), root + "/stage-" + name)
        for f in os.listdir(root + "/stage-" + name):
            if f.endswith(".csv"):
                os.replace(os.path.join(root, "stage-" + name, f), os.path.join(landing, name + ".csv"))
        start_export_ingest(spark, landing, target).awaitTermination()
    start_export_ingest(spark, landing, target).awaitTermination()
    assert target.rows(spark).count() == 6
    assert target.bad(spark).count() == 2


def test_stream_scoring_equals_batch_scoring(spark, small_dir):
    from pyspark.ml import PipelineModel

    from aerofare.operators.prepare import accepted_rows
    from aerofare.plans.models import save_tuned_forest
    from aerofare.streaming.scoring import Predictions, start_scoring_stream

    model_path, _ = save_tuned_forest(spark, small_dir)
    raw = itineraries(spark, small_dir)
    root = tempfile.mkdtemp(prefix="scoring-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    landing = root + "/landing"
    os.makedirs(landing)
    target = Predictions(root + "/out")
    _land(raw.filter(F.dayofmonth("capturedAt") <= 15), landing, "first")
    start_scoring_stream(spark, landing, raw.schema, model_path, target).awaitTermination()
    _land(raw, landing, "all")
    start_scoring_stream(spark, landing, raw.schema, model_path, target).awaitTermination()
    streamed = {(r["legID"], r["capturedAt"]): (r["prediction"], r["totalFare"]) for r in target.rows(spark).collect()}
    batch = PipelineModel.load(model_path).transform(accepted_rows(raw))
    expected = {(r["legID"], r["capturedAt"]): (r["prediction"], r["totalFare"]) for r in batch.collect()}
    assert streamed == expected


def test_feed_stream_with_a_redelivery_window(spark, small_dir):
    feed = fare_updates(spark, small_dir)
    root = tempfile.mkdtemp(prefix="feedw-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    landing = root + "/landing"
    os.makedirs(landing)
    target = LatestFares(root + "/out")
    _land(feed, landing, "all")
    start_latest_fares(spark, landing, feed.schema, target, redelivery_window="400 days").awaitTermination()
    got = sorted(tuple(r) for r in publish_latest(spark, target).collect())
    batch = latest_per_pair(feed).filter(F.col("w.op") == "U").select(
        "legID", "searchDate", "w.updateId", "w.baseFare", "w.totalFare", "w.seatsRemaining", "w.capturedAt", "messages"
    )
    assert got == sorted(tuple(r) for r in batch.collect())


def test_incremental_merge_of_written_state(spark, small_dir):
    from aerofare.plans.fares import apply_more_messages, merge_fare_feed

    caps, feed = itineraries(spark, small_dir), fare_updates(spark, small_dir)
    cut = feed.agg(F.expr("percentile_approx(unix_micros(receivedAt), 0.5)")).first()[0]
    early = feed.filter(F.unix_micros("receivedAt") <= cut)
    whole = merge_fare_feed(spark, caps, feed, summary=False)
    first = merge_fare_feed(spark, caps, early, summary=False)
    # The second run re-applies the early messages as well: nothing may change twice.
    second = apply_more_messages(spark, first, feed)

    def rows(merge):
        return sorted(tuple(r) for r in spark.read.parquet(merge.current_path).collect())

    assert rows(second) == rows(whole)


def test_lines_with_a_wrong_field_count_are_reported(spark):
    # Made-up lines: one whole, one with a field too many, one cut short.
    types = {"legID": "string", "elapsedDays": "int", "totalFare": "double"}
    lines = ["legID,elapsedDays,totalFare", "a,1,10.5", "b,1,10.5,x", "c,1"]
    parsed = csv.parse_lines(spark.createDataFrame([(x,) for x in lines], "value string"), types)
    bad = {r["line"]: r["columns"] for r in csv.bad_records(parsed).collect()}
    assert bad == {"b,1,10.5,x": [csv.FIELD_COUNT], "c,1": [csv.FIELD_COUNT]}
    assert parsed.filter("legID = 'a'").select("elapsedDays", "totalFare").first() == (1, 10.5)


def test_clean_loader_takes_an_empty_table(spark, small_dir):
    empty = spark.read.parquet(f"{small_dir}/itineraries.parquet").limit(0)
    assert load_incrementally(spark, empty).rows(spark).collect() == []


def test_many_small_files_make_few_batches(spark, small_dir):
    feed = fare_updates(spark, small_dir)
    root = tempfile.mkdtemp(prefix="batches-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    feed.repartition(6).write.parquet(root + "/landing")
    results = []
    for name, size, batches in (("whole", {}, 1), ("single", {"bytes_per_trigger": 1}, 6)):
        target = LatestFares(f"{root}/{name}")
        start_latest_fares(spark, root + "/landing", feed.schema, target, **size).awaitTermination()
        assert len([x for x in os.listdir(target.changes_path) if x.startswith("batch=")]) == batches
        results.append(sorted(tuple(r) for r in publish_latest(spark, target).collect()))
    assert results[0] == results[1]
