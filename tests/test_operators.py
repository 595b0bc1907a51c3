"""Operators checked against brute force on small made-up inputs, odd rows included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lotwatch.functions import text_of
from lotwatch.functions.columns import null_default
from lotwatch.operators import filters, joins
from lotwatch.operators.graph import bipartite_components, chain_roots, connected_components
from lotwatch.operators.windows import previous_in_order
from lotwatch.plans import catalogue, quality
from lotwatch.sources.tables import read_tables
from tests.conftest import data_dir
from tests.tables import tables


def brute_roots(parents: dict):
    out = {}
    for start in parents:
        seen, path, node, depth = set(), [], start, 0
        while True:
            seen.add(node)
            path.append(node)
            nxt = parents[node]
            if nxt is None:
                out[start] = (node, depth, "root")
                break
            if nxt not in parents:
                out[start] = (node, depth, "missing")
                break
            if nxt in seen:
                loop = path[path.index(nxt):]
                out[start] = (min(loop), None, "cycle")
                break
            node, depth = nxt, depth + 1
    return out


def test_chain_roots_matches_brute_force(spark):
    rng = random.Random(7)
    parents = {}
    for i in range(1, 400):
        roll = rng.random()
        parents[i] = (None if roll < 0.2 else rng.randint(1, 399) if roll < 0.9
                      else rng.randint(1000, 1010))
    parents.update({500: 500, 501: 502, 502: 503, 503: 501, 504: 501, 505: 504})
    df = spark.createDataFrame(list(parents.items()), "listing_id bigint, parent_id bigint")
    got = {r[0]: (r[1], r[2], r[3]) for r in chain_roots(df).collect()}
    assert got == brute_roots(parents)


def test_bipartite_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 60), rng.randint(1, 40)) for _ in range(70)]
    edges += [(100 + i, 200 + i) for i in range(8)] + [(100 + i, 201 + i) for i in range(7)]
    df = spark.createDataFrame(edges, "l bigint, r bigint")
    got = {r[0]: r[1] for r in bipartite_components(df, "l", "r").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for left, right in edges:
        a, b = find(("l", left)), find(("r", right))
        if a != b:
            parent[a] = b
    groups = {}
    for _, right in edges:
        groups.setdefault(find(("r", right)), set()).add(right)
    want = {r: min(members) for members in groups.values() for r in members}
    assert got == want


def test_previous_in_order_matches_plain_window(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 1, 1)
    rows = [(rng.choice([1, 1, 1, 2, 3]), base + dt.timedelta(hours=rng.randint(0, 200)),
             rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(300)]
    df = (spark.createDataFrame(rows, "k bigint, ts timestamp, v double")
          .withColumn("ts", F.col("ts").cast("timestamp_ntz")).distinct()
          .withColumn("day", F.to_date("ts")))
    got = previous_in_order(df, "k", ["ts", "v"], ["ts", "v"], bucket="day")
    got = {(r["k"], r["ts"], r["v"]): (r["previous_ts"], r["previous_v"]) for r in got.collect()}
    ordered = sorted({(k, t, v) for k, t, v in [(r[0], r[1], r[2]) for r in df.collect()]},
                     key=lambda x: (x[0], x[1], x[2] is not None, x[2] or 0))
    want, last = {}, {}
    for k, t, v in ordered:
        want[(k, t, v)] = last.get(k, (None, None))
        last[k] = (t, v)
    assert got == want


def test_overlapping_schedules_match_all_pairs(spark):
    rng = random.Random(11)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for sid in range(1, 120):
        start = base + dt.timedelta(hours=rng.randint(0, 24 * 90))
        length = dt.timedelta(hours=rng.choice([1, 24, 24 * 30, 24 * 200, -5]))
        rows.append((sid, rng.randint(1, 6), start.isoformat(" "), (start + length).isoformat(" ")))
    rows.append((500, 1, "2025-02-01 00:00:00", "2025-02-02 00:00:00"))
    rows.append((501, 1, "2025-02-02 00:00:00", "2025-02-03 00:00:00"))  # touching: no overlap
    t = tables(spark, schedule=rows)
    got = {tuple(r) for r in quality.overlapping_schedules(t).collect()}
    parsed = [(s, lid, dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for s, lid, a, b in rows]
    want = set()
    for a in parsed:
        for b in parsed:
            if (a[1] == b[1] and a[0] < b[0] and a[3] > a[2] and b[3] > b[2]
                    and a[2] < b[3] and b[2] < a[3]):
                want.add((a[0], b[0], a[1], max(a[2], b[2]), min(a[3], b[3])))
    assert got == want


def test_airport_operator_groups_on_odd_tables(spark):
    t = read_tables(spark, data_dir("odd"))
    got = {r["place_id"]: (r["group_id"], r["group_places"], r["group_listings"])
           for r in catalogue.airport_operator_groups(t).collect()}
    places = {r[0] for r in t.place.select("place_id").collect()}
    listings = {r[0] for r in t.listing.select("listing_id").collect()}
    edges = [(lid, pid) for lid, pid in t.listing_place.collect() if lid in listings and pid in places]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for lid, pid in edges:
        a, b = find(("l", lid)), find(("p", pid))
        if a != b:
            parent[a] = b
    members = {}
    for pid in places:
        members.setdefault(find(("p", pid)), set()).add(pid)
    linked = {}
    for lid, pid in edges:
        linked.setdefault(find(("p", pid)), set()).add(lid)
    want = {pid: (min(members[find(("p", pid))]), len(members[find(("p", pid))]),
                  len(linked.get(find(("p", pid)), ()))) for pid in places}
    assert got == want


def test_project_columns_picks_renames_and_computes(spark):
    from lotwatch.operators.filters import project_columns
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    out = project_columns(df, {"*": None, "listing": "name",
                               "upper_name": F.upper(F.col("name"))})
    assert out.columns == ["id", "name", "listing", "upper_name"]
    assert sorted(map(tuple, out.collect()), key=repr) == [(1, "a", "a", "A"),
                                                            (2, None, None, None)]


def test_rollup_enrich_join_keeps_dimension_fan_out(spark):
    from lotwatch.operators.joins import rollup_enrich_join
    daily = spark.createDataFrame([(11, 5), (12, 7), (13, 1)], "listing_id long, booked int")
    # Child 11 has two dimension rows (two airports), child 13 none.
    dims = spark.createDataFrame([(11, "SFO"), (11, "OAK"), (12, "SFO")],
                                 "child_id long, place string")
    out = sorted(map(tuple, rollup_enrich_join(daily, dims, "listing_id", "child_id")
                     .select("listing_id", "booked", "place").collect()))
    assert out == [(11, 5, "OAK"), (11, 5, "SFO"), (12, 7, "SFO")]


@pytest.mark.parametrize("parents, expected", [
    ({1: None, 2: 1}, {1: (1, 0, "root"), 2: (1, 1, "root")}),
    ({i: i - 1 or None for i in range(1, 11)}, {i: (1, i - 1, "root") for i in range(1, 11)}),
    ({1: None, 2: 1, 3: 4, 4: 5, 5: 3, 6: 5}, {1: (1, 0, "root"), 2: (1, 1, "root"), **{
        i: (3, None, "cycle") for i in (3, 4, 5, 6)}}),
])
def test_chain_roots_of_small_and_thin_trees(spark, parents, expected):
    df = spark.createDataFrame(list(parents.items()), "listing_id long, parent_id long")
    assert {r[0]: tuple(r[1:]) for r in chain_roots(df).collect()} == expected


def test_connected_components_of_chains_loops_and_stars(spark):
    edges = ([(i, i + 1) for i in range(100, 140)] + [(7, 7), (900, 901), (901, 900), (5, 900)]
             + [(5000, i) for i in range(5001, 5030)])
    df = spark.createDataFrame(edges, "a long, b long")
    expected = {**{i: 100 for i in range(100, 141)}, **{i: 5 for i in (5, 900, 901)},
                **{i: 5000 for i in range(5000, 5030)}}
    assert {r.id: r.component for r in connected_components(df, "a", "b").collect()} == expected


def test_timestamps_print_as_stored_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:30:00' AS t")
        assert df.select(text_of("t", df.schema["t"].dataType)).first()[0] == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_filters_leave_nulls_out(spark):
    rows = [(1, "Active ", 45, "2026-01-20 10:00:00"), (2, "in-active", 46, "2026-01-20 09:00:00"),
            (3, None, None, None), (4, "ACTIVE", 45, "2026-01-19 09:00:00")]
    df = spark.createDataFrame(rows, "id int, status string, code int, at string").withColumn(
        "at", F.col("at").cast("timestamp_ntz"))
    ids = lambda kept: sorted(r.id for r in kept.collect())
    assert ids(filters.status_filter(df, "status", "active")) == [1, 4]
    assert ids(filters.status_filter(df, "status", "active", negate=True)) == [2]
    assert ids(filters.code_filter(df, "code", 45)) == [1, 4]
    # The cutoff itself is out.
    assert ids(filters.changed_since(df, "at", "2026-01-20 11:00:00", 2)) == [1]


def test_existence_join_keeps_each_row_once(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    right = spark.createDataFrame([(1,), (1,), (3,), (None,)], "other int")
    assert [r.id for r in joins.existence_join(left, right, "id", "other").collect()] == [1, 1]


def test_null_default(spark):
    df = spark.createDataFrame([(None,), (0,), (7,)], "n int")
    assert [r[0] for r in df.select(null_default("n", 5)).collect()] == [5, 0, 7]


def test_rows_of_a_large_table_are_dealt_over_tasks_of_bounded_size(spark):
    source = spark.range(4000).withColumn("key", F.col("id") % 500)
    dealt = joins.deal_rows(source, source, "key", rows=100)
    per_task = dealt.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(per_task) > 30 and max(r["count"] for r in per_task) < 400
    assert dealt.select("key", F.spark_partition_id()).distinct().count() == 500
    assert joins.deal_rows(source, source, "key", rows=1000) is source
