"""Clusters, surges, recurrences and ticket versions against plain computations on rows made up for the tests."""

import datetime as dt
import math
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from requestlake.operators import clusters, history, patterns, typing
from requestlake.plans import history as history_jobs
from requestlake.plans.transform import report_incidents
from requestlake.sources import tables

START = dt.datetime(2024, 3, 10, 0, 0)  # clocks go forward in New York at two


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(h))


def plain_clusters(rows):
    """ticket -> (smallest ticket, size) over all pairs."""
    root = {t: t for t, *_ in rows}

    def find(t):
        while root[t] != t:
            t = root[t]
        return t

    for i, (t, p, at, place) in enumerate(rows):
        for u, q, when, other in rows[:i]:
            if p == q and abs(at - when) <= dt.timedelta(hours=1) and metres(place, other) <= 50:
                a, b = sorted((find(t), find(u)))
                root[b] = a
    sizes = Counter(find(t) for t in root)
    return {t: (find(t), sizes[find(t)]) for t in root}


def incident_rows(seed, n, centres, spread, hours):
    """Incidents around some places, up to ``spread`` metres away; every tenth ticket has a second row."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lon, lat = rng.choice(centres)
        degree = 180 / math.pi / 6_371_008.8
        lat2 = lat + rng.uniform(-spread, spread) * degree
        lon2 = lon + rng.uniform(-spread, spread) * degree / math.cos(math.radians(lat))
        at = START + dt.timedelta(minutes=rng.randrange(60 * hours), microseconds=rng.choice([0, 0, 1]))
        rows.append((f"{rng.randrange(n * 9 // 10):05d}", rng.choice(["Noise", "Noise", "Rodent"]), at, ((lon2 + 180) % 360 - 180, lat2)))
    return rows


# A crowded city, a place on the date line, and one near a pole.
@pytest.mark.parametrize("seed,n,centres,spread,hours", [
    (1, 500, [(-73.9, 40.7)], 700, 6), (2, 300, [(-73.9, 40.7), (180.0, -17.0)], 150, 9), (3, 200, [(20.0, 89.9)], 200, 4), (4, 400, [(0.0, 0.0)], 60, 3),
])
def test_clusters_equal_all_pairs(spark, new_york, seed, n, centres, spread, hours):
    rows = incident_rows(seed, n, centres, spread, hours)
    df = spark.createDataFrame(rows, "ticket_id string, problem string, created_date timestamp_ntz, location struct<longitude: double, latitude: double>")
    located = clusters.located(df).cache()
    found = clusters.spatial_clusters(located)
    want = plain_clusters(rows)
    assert {r.ticket_id: (r.cluster_id, r.cluster_size) for r in found.collect()} == want
    summary = clusters.cluster_summary(located, found).collect()
    assert sum(r.cluster_size for r in summary) == len({t for t, *_ in rows})
    one = max(summary, key=lambda r: r.cluster_size)
    mine = [r for r in rows if want[r[0]][0] == one.cluster_id]
    assert (one.first_created, one.last_created) == (min(r[2] for r in mine), max(r[2] for r in mine))
    assert (one.min_longitude, one.max_latitude) == (min(r[3][0] for r in mine), max(r[3][1] for r in mine))


def test_a_crowded_place_forms_few_pairs(spark):
    # 4,000 incidents in one cell and 4,000 in the next would have 16 million pairs.
    near = F.when(F.col("id") % 2 == 0, 0.0).otherwise(0.0003)
    jitter = (F.col("id") % 997) * 1e-8
    point = F.struct((near + jitter).alias("longitude"), F.lit(0.0).alias("latitude"))
    df = spark.range(8000).select(F.col("id").cast("string").alias("ticket_id"), F.lit("Noise").alias("problem"), F.lit("2024-01-01 10:00:00").cast("timestamp_ntz").alias("created_date"), point.alias("location"))
    rows = clusters.located(df)
    points = rows.groupBy(*clusters.CELL, *clusters.AXES, "lon", "lat").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min("ticket_id").alias("ticket"))
    cells = points.groupBy(*clusters.CELL).agg(F.min("ticket").alias("node"))
    parts = points.join(cells, clusters.CELL).groupBy("problem", "hour", *clusters.AXES, "node").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    assert clusters._neighbours(parts).count() < 50
    assert clusters.spatial_clusters(rows).agg(F.min("cluster_size")).first()[0] == 8000


def test_cluster_summary_counts_tickets_itself(spark):
    # Made-up rows: ticket 1 comes twice.
    at = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([("1", at, 1.0, 2.0), ("1", at, 0.0, 3.0), ("2", at, 1.0, 1.0)], "ticket_id string, created_date timestamp_ntz, lon double, lat double")
    found = spark.createDataFrame([("1", "1"), ("2", "1")], "ticket_id string, cluster_id string")
    assert [tuple(r) for r in clusters.cluster_summary(rows, found).collect()] == [("1", 2, at, at, 0.0, 1.0, 1.0, 3.0)]


def test_clusters_without_rows(spark):
    none = spark.createDataFrame([("1", None, None, None)], "ticket_id string, problem string, created_date timestamp_ntz, location struct<longitude: double, latitude: double>")
    assert clusters.spatial_clusters(clusters.located(none)).count() == 0


def test_surges_equal_a_plain_count(spark, sf001):
    rows = report_incidents(spark, sf001).select("ticket_id", "created_date", "borough", "problem").cache()
    per_day = Counter((r.created_date.date(), r.borough, r.problem) for r in rows.collect() if r.ticket_id and r.created_date)
    first = min(d for d, *_ in per_day)
    want = {}
    for (day, *series), n in per_day.items():
        if (day - first).days >= 28:
            base = sum(per_day[(day - dt.timedelta(days=i), *series)] for i in range(1, 29)) / 28
            want[(day, *series)] = (n, base, (n - base) / math.sqrt(base + 1))
    got = {(r.day, r.borough, r.problem): r for r in patterns.surge_days(rows).collect()}
    assert set(got) == set(want) and len(want) > 1000
    for key, (n, base, score) in want.items():
        r = got[key]
        assert r.incidents == n and math.isclose(r.baseline, base) and math.isclose(r.score, score, abs_tol=1e-12) and r.surge == (score >= 3)


@pytest.mark.parametrize("seed", range(4))
def test_recurrences_equal_all_pairs(spark, new_york, seed):
    rng = random.Random(seed)
    day = lambda: START + dt.timedelta(days=rng.randrange(120), hours=rng.choice([0, 0, 5]))
    rows = [
        (rng.choice(["A", "B", None]), rng.choice(["Noise", "Heat", None]), rng.choice(["X", None]), rng.choice(["1 Main St", "1, main  ST ", "2 Main St", " ", None]), day(), rng.choice([None, day()]))
        for _ in range(300)
    ]
    as_of, span = START + dt.timedelta(days=110), dt.timedelta(days=30)
    want = defaultdict(lambda: [0, 0])
    place = lambda r: (r[1], r[2], " ".join(r[3].replace(",", "").split()).upper())
    rows_in = [r for r in rows if r[1] and r[3] and r[3].strip()]
    for i, r in enumerate(rows_in):
        if r[5] and r[5] <= as_of - span:
            back = any(j != i and place(o) == place(r) and r[5] < o[4] <= r[5] + span for j, o in enumerate(rows_in))
            want[r[0], r[1]][0] += 1
            want[r[0], r[1]][1] += back
    df = spark.createDataFrame(rows, "agency string, problem string, borough string, incident_address string, created_date timestamp_ntz, closed_date timestamp_ntz")
    got = {(r.agency, r.problem): [r.resolved, r.recurred] for r in patterns.recurrences(df, 30, as_of).collect()}
    assert got == dict(want)


def plain_versions(typed, pulls):
    """(ticket, version, from, to, state) by walking through every ticket's pulls in order."""
    text = lambda r: [(r[c] is None, r[c] if r[c] == r[c] else math.inf) for c in history.STATE_COLUMNS]
    seen = {}
    for r in typed:
        if r["unique_key"] is not None and r["file_id"] in pulls:
            key, rank = (r["unique_key"], pulls[r["file_id"]]), (-r["file_id"], [(n, "" if n else v) for n, v in text(r)])
            if key not in seen or rank < seen[key]:
                seen[key] = rank
    out, last = [], {}
    for (ticket, at), (_, state) in sorted(seen.items()):
        if ticket in last and out[last[ticket]][4] == state:
            continue
        if ticket in last:
            out[last[ticket]][3] = at
        version = out[last[ticket]][1] + 1 if ticket in last else 1
        last[ticket] = len(out)
        out.append([ticket, version, at, None, state])
    return {(t, v): (a, b, s[20][1]) for t, v, a, b, s in out}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_equal_a_plain_walk_and_grow_by_pulls(spark, data_root, folder):
    files = tables.extract_files(spark, f"{data_root}/{folder}").cache()
    typed = typing.type_records(tables.landed_requests(spark, f"{data_root}/{folder}")).cache()
    path = tempfile.mkdtemp(prefix="versions-")
    full = history_jobs.store_versions(spark, f"{path}/full", typed, files, 0)
    pulls = {r.file_id: r.pulled_at for r in files.where("http_status = 200").collect()}
    column = history.STATE_COLUMNS[20]
    got = {(r.unique_key, r.version): (r.valid_from, r.valid_to, "" if r[column] is None else r[column]) for r in full.collect()}
    assert got == plain_versions(typed.collect(), pulls)

    times = sorted(set(pulls.values()))
    cuts = [times[0], times[len(times) // 2], times[-2], times[-1] + dt.timedelta(days=1)]
    for n, (start, end) in enumerate(zip(cuts, cuts[1:])):
        part = files.where((F.col("pulled_at") >= F.lit(str(start)).cast("timestamp_ntz")) & (F.col("pulled_at") < F.lit(str(end)).cast("timestamp_ntz")))
        grown = history_jobs.store_versions(spark, f"{path}/grown", typed, part, n)
    assert grown.exceptAll(full.select(*grown.columns)).isEmpty() and full.select(*grown.columns).exceptAll(grown).isEmpty()
    with pytest.raises(ValueError):
        history_jobs.store_versions(spark, f"{path}/grown", typed, files, 3)
    typed.unpersist()
    files.unpersist()
