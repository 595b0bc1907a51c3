"""Streaming jobs: alerts emitted once across restarts, repeats and late rows; tables
that converge to the batch results whatever the batch boundaries."""

import os

import pytest
from pyspark.sql import functions as F

from lotwatch import jobs
from lotwatch.params import AlertParams, resolve_params
from lotwatch.plans import pricing, soldout
from lotwatch.sources.tables import TABLE_NAMES, read_tables
from lotwatch.streaming import jobs as streams
from tests.conftest import data_dir
from tests.oracle import rows_of
from tests.tables import tables


@pytest.fixture(scope="module")
def source(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    return t, resolve_params(t.run_log)


def split_feed(df, folder, parts):
    """Write a feed as numbered files, one part at a time, in arrival order."""
    indexed = df.withColumn("__part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    for i in range(parts):
        indexed.filter(F.col("__part") == i).drop("__part").coalesce(1) \
            .write.mode("append").parquet(folder)


def test_price_stream_emits_each_change_once_across_restarts(spark, source, scratch):
    t, p = source
    feed = f"{scratch}/feed"
    out, ckpt = f"{scratch}/alerts", f"{scratch}/ckpt"
    split_feed(t.schedule_price, feed, 2)
    streams.price_update_stream(spark, feed, t, p, out, ckpt)
    first = spark.read.parquet(out).count()
    # Restart after more input arrives: repeats of earlier rows and a new part.
    t.schedule_price.limit(50).write.mode("append").parquet(feed)
    streams.price_update_stream(spark, feed, t, p, out, ckpt)
    streams.price_update_stream(spark, feed, t, p, out, ckpt)
    changes = pricing.distinct_changes(t.schedule_price).withColumnRenamed("price", "new_price")
    want = pricing.price_update_matches(t, changes).count()
    got = spark.read.parquet(out)
    assert got.count() == want
    assert first == want


def test_latest_price_stream_matches_batch(spark, source, scratch):
    t, _ = source
    feed = f"{scratch}/feed"
    split_feed(t.schedule_price, feed, 3)
    out, ckpt = f"{scratch}/latest", f"{scratch}/ckpt"
    streams.latest_price_stream(spark, feed, out, ckpt)
    t.schedule_price.limit(100).write.mode("append").parquet(feed)
    streams.latest_price_stream(spark, feed, out, ckpt)
    assert rows_of(streams.read_latest_prices(spark, out)) == rows_of(pricing.latest_schedule_price(t))


def test_soldout_stream_matches_batch(spark, source, scratch):
    t, p = source
    feed = f"{scratch}/availability"
    split_feed(t.availability, feed, 3)
    out, ckpt = f"{scratch}/soldout", f"{scratch}/ckpt"
    streams.soldout_stream(spark, feed, t, p, out, ckpt)
    assert rows_of(streams.read_soldout_table(spark, out)) == rows_of(soldout.soldout_detail(t, p))


def test_soldout_stream_drops_rows_that_fall_below_threshold(spark, source, scratch):
    t, p = source
    rows = soldout.soldout_rows(t, p).filter(F.col("booked") > 0).limit(1).collect()
    if not rows:
        pytest.skip("no sold-out row to dilute")
    row = rows[0]
    schedule = (t.schedule.filter(F.col("listing_id") == row["child_id"]).select("schedule_id")
                .first()[0])
    feed = f"{scratch}/availability"
    t.availability.write.parquet(feed)
    out, ckpt = f"{scratch}/soldout", f"{scratch}/ckpt"
    streams.soldout_stream(spark, feed, t, p, out, ckpt)
    # A later slot on the same day with a huge capacity and no bookings (made up).
    extra = spark.createDataFrame([(schedule, row["soldout_date"], "10:00:00", 100000, 0, 100000)],
                                  t.availability.schema)
    extra.write.mode("append").parquet(feed)
    streams.soldout_stream(spark, feed, t, p, out, ckpt)
    batch = t.replace(availability=t.availability.unionByName(extra))
    assert rows_of(streams.read_soldout_table(spark, out)) == rows_of(soldout.soldout_detail(batch, p))


def test_rate_stream_counts_each_change_once(spark, source, scratch):
    t, _ = source
    feed = f"{scratch}/feed"
    split_feed(t.schedule_price, feed, 2)
    out, ckpt = f"{scratch}/rates", f"{scratch}/ckpt"
    streams.price_change_rate_stream(spark, feed, out, ckpt)
    t.schedule_price.limit(80).write.mode("append").parquet(feed)
    streams.price_change_rate_stream(spark, feed, out, ckpt)
    got = streams.read_change_rates(spark, out)
    changes = pricing.distinct_changes(t.schedule_price)
    assert got.agg(F.sum("changes")).first()[0] == changes.count()
    assert got.count() == changes.select(F.date_trunc("hour", "modified_at")).distinct().count()


def test_params_default_today(source):
    _, p = source
    assert isinstance(p, AlertParams) and p.today_date == "2026-01-20"


def test_batches_write_their_own_rows_and_merge_now_and_then(spark, scratch):
    from lotwatch.streaming.common import VersionedRows

    newest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    table = VersionedRows(spark, f"{scratch}/table", "k long, v long", newest, merge_every=3)
    folders = lambda kind: sorted(os.listdir(f"{scratch}/table/{kind}"))
    want = {}
    for batch_id in range(8):
        rows = {batch_id: 10, 1: batch_id}  # one new key, and a later value of an old one
        want = {k: max(v, want.get(k, v)) for k, v in [*want.items(), *rows.items()]}
        for _ in range(2):  # a replayed batch writes the same values again
            table.add(spark.createDataFrame(list(rows.items()), "k long, v long"), batch_id)
        assert spark.read.parquet(f"{scratch}/table/changes/batch={batch_id}").count() == len(rows)
        want = {k: max(v, rows.get(k, v)) for k, v in want.items()}
        assert {r.k: r.v for r in table.read().collect()} == want
    assert folders("merged") == ["upto=2", "upto=5"]
    assert folders("changes") == [f"batch={i}" for i in range(3, 8)]


def test_latest_price_stream_merges_while_it_runs(spark, source, scratch):
    t, _ = source
    out, ckpt, feed = f"{scratch}/latest", f"{scratch}/ckpt", f"{scratch}/feed"
    for part in range(4):
        t.schedule_price.filter(F.pmod("schedule_id", F.lit(4)) == part).write.mode("append").parquet(feed)
        streams.latest_price_stream(spark, feed, out, ckpt, merge_every=2)
    assert os.path.exists(f"{out}/table/merged/upto=3/_SUCCESS")
    assert rows_of(streams.read_latest_prices(spark, out)) == rows_of(pricing.latest_schedule_price(t))


@pytest.fixture
def as_if_large(spark):
    """Plan joins and partitions of a small test as those of large tables."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_changes_of_one_schedule_are_joined_in_several_tasks(spark, source, scratch, as_if_large):
    t, p = source
    matched = pricing.schedule_context(t).select("schedule_id")
    hot = (t.schedule_price.join(matched, "schedule_id", "left_semi").groupBy("schedule_id").count()
           .orderBy(F.desc("count")).first()["schedule_id"])
    feed = t.schedule_price.filter(F.col("schedule_id") == hot)
    feed.coalesce(1).write.parquet(f"{scratch}/feed")
    rows = {}
    for name, bound in (("salted", 0), ("sent", 1_000_000)):
        streams.price_update_stream(spark, f"{scratch}/feed", t, p, f"{scratch}/{name}", f"{scratch}/{name}-ckpt",
                                    broadcast_rows=bound)
        rows[name] = spark.read.parquet(f"{scratch}/{name}")
    assert rows_of(rows["salted"]) == rows_of(rows["sent"])
    assert rows["salted"].count() >= pricing.distinct_changes(feed).count() > 8
    assert rows["salted"].select(F.input_file_name()).distinct().count() > 2


def test_streams_leave_no_copies_behind(spark, source, scratch):
    t, p = source
    shared = f"{spark.conf.get('spark.checkpoint.dir')}/lotwatch"
    streams.price_change_rate_stream(spark, f"{data_dir('sf0.001')}/schedule_price.parquet", f"{scratch}/o", f"{scratch}/c")
    assert not [name for name in os.listdir(shared) if name.startswith("price-change-pairs")]


@pytest.mark.parametrize("job, like", [
    ("latest_price_stream", "latest_schedule_price"), ("price_change_rate_stream", None),
    ("soldout_stream", "soldout_detail"), ("daily_availability", None)])
def test_empty_inputs_give_empty_tables(spark, scratch, job, like):
    none = tables(spark)
    for name in TABLE_NAMES:
        getattr(none, name).write.parquet(f"{scratch}/{name}.parquet")
    run_time = {"run_time": "2026-01-20 15:25:00"} if job == "soldout_stream" else {}
    got = getattr(jobs, job)(spark, scratch, **run_time)
    assert got.count() == 0
    full = getattr(jobs, like or job)(spark, data_dir("sf0.001"))
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in full.schema]


def test_soldout_stream_with_nothing_coming_is_empty(spark):
    late = "2026-07-01 11:25:00"
    assert jobs.soldout_stream(spark, data_dir("sf0.001"), run_time=late).count() == 0
    assert jobs.soldout_detail(spark, data_dir("sf0.001"), run_time=late).count() == 0
