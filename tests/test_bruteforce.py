"""Queries without a SQL statement, checked against plain pandas computations on the odd tables."""

import datetime as dt
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from requestlake.operators import capping, dashboard, history, profiles, reports, rounds, typing
from requestlake.plans import transform
from requestlake.sources import tables

AS_OF = rounds.DEFAULT_AS_OF


def key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    return v


def rowset(rows):
    return sorted((tuple(key(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def inc_pd(spark, odd):
    inc = transform.incidents_table(spark, odd)
    pdf = inc.select(
        "ticket_id", "created_date", "closed_date", "due_date", "agency", "borough", "problem",
        "incident_address", "multiple_tickets_count", "location", reports.resolution_hours().alias("h"),
    ).toPandas()
    return inc, pdf


def test_exact_percentiles(spark, inc_pd):
    inc, pdf = inc_pd
    got = rowset(profiles.exact_hour_percentiles(inc).collect())
    d = pdf[pdf.h.notna()].copy()
    d["year"] = d.created_date.map(lambda t: None if pd.isna(t) else t.year)
    want = []
    for (agency, year), g in d.groupby(["agency", "year"], dropna=False):
        vals = sorted(int(x) for x in g.h)
        n = len(vals)
        p50 = next(v for i, v in enumerate(vals) if (i + 1) * 2 >= n)
        p90 = next(v for i, v in enumerate(vals) if (i + 1) * 10 >= 9 * n)
        want.append((None if pd.isna(agency) else agency, None if pd.isna(year) else int(year), n, p50, p90))
    assert got == rowset(want)


def test_approx_percentiles_within_rank_error(spark, inc_pd):
    inc, pdf = inc_pd
    d = pdf[pdf.h.notna()].copy()
    d["year"] = d.created_date.map(lambda t: None if pd.isna(t) else t.year)
    groups = {(None if pd.isna(a) else a, None if pd.isna(y) else int(y)): sorted(int(x) for x in g.h)
              for (a, y), g in d.groupby(["agency", "year"], dropna=False)}
    for r in profiles.approx_hour_percentiles(inc).collect():
        vals = groups[(r.agency, r.report_year)]
        n = len(vals)
        assert r.incidents == n
        for q, v in [(0.5, r.p50_hours), (0.9, r.p90_hours)]:
            # A tied value occupies ranks first..last; one of them must lie within 1% of the target.
            first = sum(1 for x in vals if x < v) + 1
            last = sum(1 for x in vals if x <= v)
            target, tol = q * n, 0.01 * n
            assert v in vals and first - tol <= target + 1 and last + tol >= target


def test_hotspots(spark, inc_pd):
    inc, pdf = inc_pd
    got = rowset(profiles.location_hotspots(inc).collect())
    d = pdf[pdf.incident_address.notna()].copy()
    d["address"] = d.incident_address.map(lambda a: re.sub(r"\s+", " ", a.replace(",", "")).strip().upper())
    d = d[d.address != ""]
    want = []
    for borough, g in d.groupby("borough", dropna=False):
        per = g.groupby("address").agg(incidents=("address", "size"), problems=("problem", "nunique")).reset_index()
        per = per.sort_values(["incidents", "address"], ascending=[False, True]).head(20)
        for i, row in enumerate(per.itertuples(), 1):
            want.append((None if pd.isna(borough) else borough, i, row.address, row.incidents, row.problems))
    assert got == rowset(want)


def test_backlog_and_due_breaches(spark, inc_pd):
    inc, pdf = inc_pd
    cut = pd.Timestamp(AS_OF)
    open_rows = pdf[(pdf.created_date <= cut) & (pdf.closed_date.isna() | (pdf.closed_date > cut))]
    want = [
        (None if pd.isna(a) else a, None if pd.isna(b) else b, int(g.ticket_id.notna().sum()), g.created_date.min().to_pydatetime())
        for (a, b), g in open_rows.groupby(["agency", "borough"], dropna=False)
    ]
    assert rowset(profiles.open_backlog(inc, AS_OF).collect()) == rowset(want)

    due = pdf[pdf.due_date.notna()].copy()
    due["year"] = due.created_date.map(lambda t: None if pd.isna(t) else t.year)
    want = []
    for (a, y), g in due.groupby(["agency", "year"], dropna=False):
        late = int(((g.closed_date > g.due_date) & g.closed_date.notna()).sum())
        past = int((g.closed_date.isna() & (g.due_date < cut)).sum())
        want.append((None if pd.isna(a) else a, None if pd.isna(y) else int(y), len(g), late, past))
    assert rowset(profiles.due_breaches(inc, AS_OF).collect()) == rowset(want)


def test_duplicate_profile_and_time_profile(spark, inc_pd):
    inc, pdf = inc_pd
    want = []
    for (a, p), g in pdf.groupby(["agency", "problem"], dropna=False):
        m = g.multiple_tickets_count
        want.append((None if pd.isna(a) else a, None if pd.isna(p) else p, len(g), int((m > 1).sum()),
                     int(m.max()), int(m.sum() - (m > 0).sum())))
    assert rowset(profiles.duplicate_profile(inc).collect()) == rowset(want)

    d = pdf[pdf.created_date.notna()].copy()
    d["weekday"] = d.created_date.map(lambda t: t.isoweekday())
    d["hour"] = d.created_date.map(lambda t: t.hour)
    d["mid"] = d.created_date.map(lambda t: t == t.normalize())
    want = [
        (None if pd.isna(a) else a, int(w), int(h), int(g.ticket_id.notna().sum()), int(g.mid.sum()))
        for (a, w, h), g in d.groupby(["agency", "weekday", "hour"], dropna=False)
    ]
    assert rowset(profiles.creation_time_profile(inc).collect()) == rowset(want)


def test_grid_density(spark, inc_pd):
    inc, pdf = inc_pd
    d = pdf[pdf.location.notna() & pdf.created_date.notna()].copy()
    d["year"] = d.created_date.map(lambda t: t.year)
    d["lat"] = d.location.map(lambda p: math.floor(p["latitude"] * 100))
    d["lon"] = d.location.map(lambda p: math.floor(p["longitude"] * 100))
    want = []
    for (y, la, lo), g in d.groupby(["year", "lat", "lon"]):
        counts = g[g.problem.notna()].groupby("problem").ticket_id.count()
        top = None
        if len(counts):
            best = counts.max()
            top = sorted(p for p, c in counts.items() if c == best)[0]
        want.append((int(y), int(la), int(lo), int(g.ticket_id.notna().sum()), int(g.problem.nunique()), top))
    assert rowset(profiles.grid_density(inc).collect()) == rowset(want)


def test_month_over_month_and_top_problems(spark, inc_pd):
    inc, _ = inc_pd
    monthly = reports.report_monthly(inc)
    mp = monthly.toPandas()
    m = mp[mp.report_month.notna()]
    tot = m.groupby(["report_month", "borough", "agency"], dropna=False).total_requests.sum()
    lookup = {k: v for k, v in tot.items()}
    want = []
    for (month, b, a), t in tot.items():
        prev_month = (pd.Timestamp(month) - pd.DateOffset(months=1)).date()
        p = lookup.get((prev_month, b, a))
        pct = None if p is None or p == 0 else (t - p) / p * 100.0
        want.append((month, None if pd.isna(b) else b, None if pd.isna(a) else a, int(t), None if p is None else int(p), pct))
    assert rowset(profiles.month_over_month(monthly).collect()) == rowset(want)

    per = mp.groupby(["report_month", "borough", "problem"], dropna=False).total_requests.sum().reset_index()
    want = []
    for (month, b), g in per.groupby(["report_month", "borough"], dropna=False):
        g = g.assign(nullp=g.problem.isna(), p=g.problem.fillna(""))
        g = g.sort_values(["total_requests", "nullp", "p"], ascending=[False, True, True]).head(5)
        for i, r in enumerate(g.itertuples(), 1):
            want.append((None if pd.isna(month) else month, None if pd.isna(b) else b, i,
                         None if pd.isna(r.problem) else r.problem, int(r.total_requests)))
    assert rowset(profiles.top_problems(monthly).collect()) == rowset(want)


def test_approx_distinct_within_five_percent(spark, inc_pd):
    inc, pdf = inc_pd
    d = pdf.copy()
    d["month"] = d.created_date.map(lambda t: None if pd.isna(t) else dt.date(t.year, t.month, 1))
    exact = {(None if pd.isna(m) else m, None if pd.isna(b) else b): (len(g), g.incident_address.nunique())
             for (m, b), g in d.groupby(["month", "borough"], dropna=False)}
    for r in profiles.approx_distinct_addresses(inc).collect():
        n, distinct = exact[(r.report_month, r.borough)]
        assert r.incidents == n
        assert abs(r.distinct_addresses - distinct) <= 0.05 * distinct


def test_views_against_per_view_filtering(spark, odd):
    monthly, annual = transform.report_monthly(spark, odd), transform.report_annual(spark, odd)
    views = tables.dashboard_views(spark, odd)
    got = {r.view_id: r for r in dashboard.evaluate_views(views, monthly, annual).collect()}
    mp, ap = monthly.toPandas(), annual.toPandas()
    for v in views.collect():
        if v.level not in ("Monthly", "Yearly"):
            assert got[v.view_id].total_requests == 0 and got[v.view_id].top_borough is None
            continue
        rows = mp.rename(columns={"report_month": "period"}) if v.level == "Monthly" else ap.rename(columns={"report_year": "period"})
        if v.agencies:
            rows = rows[rows.agency.isin(v.agencies)]
        if v.level == "Monthly":
            rows = rows[rows.period.notna()]
            if v.start_month is not None:
                rows = rows[rows.period >= v.start_month]
            if v.end_month is not None:
                rows = rows[rows.period <= v.end_month]
        r = got[v.view_id]
        assert r.total_requests == int(rows.total_requests.sum())
        avg = rows.avg_resolution_hours.dropna()
        assert key(r.avg_resolution_hours) == (key(float(avg.mean())) if len(avg) else None)
        assert r.periods == rows.period.dropna().nunique()
        b = rows[rows.borough.notna()].groupby("borough").total_requests.sum()
        top = sorted(k for k, x in b.items() if x == b.max())[0] if len(b) else None
        assert r.top_borough == top


def test_latest_versions_ignore_order_batching_and_repeats(spark, odd):
    typed = typing.type_records(tables.landed_requests(spark, odd))
    records = history.successful_records(typed, tables.extract_files(spark, odd))
    once = history.latest_versions(records)
    halves = records.randomSplit([0.5, 0.5], seed=7)
    merged = history.merge_latest(history.latest_versions(halves[1]), halves[0])
    twice = history.merge_latest(once, records)
    assert once.exceptAll(merged).isEmpty() and merged.exceptAll(once).isEmpty()
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    pdf = records.where(F.col("unique_key").isNotNull()).select("unique_key", "pulled_at", "file_id").toPandas()
    best = pdf.sort_values(["pulled_at", "file_id"]).groupby("unique_key").tail(1)
    got = once.select("unique_key", "pulled_at", "file_id").toPandas()
    assert len(got) == pdf.unique_key.nunique()
    merged_keys = got.merge(best, on=["unique_key", "pulled_at", "file_id"])
    assert len(merged_keys) == len(got)


def test_state_changes_and_late_arrivals(spark, odd):
    typed = typing.type_records(tables.landed_requests(spark, odd))
    pdf = typed.where(F.col("unique_key").isNotNull()).select(
        "unique_key", "file_id", "load_month", "pulled_at", "status", "closed_date", "created_date"
    ).toPandas()
    want = []
    for k, g in pdf.groupby("unique_key"):
        # Versions tied on pull time and file are ordered by value, NULL first, as the job orders them.
        g = g.sort_values(["pulled_at", "file_id", "status", "closed_date"], na_position="first")
        if g.pulled_at.nunique() < 2:
            continue
        f, last = g.iloc[0], g.iloc[-1]
        want.append((k, f.pulled_at.to_pydatetime(), last.pulled_at.to_pydatetime(),
                     None if pd.isna(f.status) else f.status, None if pd.isna(last.status) else last.status,
                     bool(pd.isna(f.closed_date) and not pd.isna(last.closed_date))))
    assert rowset(history.state_changes(typed).collect()) == rowset(want)

    ef = tables.extract_files(spark, odd)
    ok = history.successful_records(typed, ef)
    opdf = ok.where(F.col("unique_key").isNotNull()).select("unique_key", "file_id", "load_month", "pulled_at", "created_date").toPandas()
    first_pull = opdf.groupby("load_month").pulled_at.min()
    want = []
    for (m, k), g in opdf.groupby(["load_month", "unique_key"]):
        early = g[g.pulled_at == g.pulled_at.min()].sort_values("file_id").iloc[-1]
        if early.pulled_at > first_pull[m]:
            lag = None if pd.isna(early.created_date) else int((early.pulled_at - early.created_date) / pd.Timedelta(hours=1))
            want.append((m, k, early.pulled_at.to_pydatetime(), first_pull[m].to_pydatetime(),
                         None if pd.isna(early.created_date) else early.created_date.to_pydatetime(), lag))
    assert rowset(history.late_arrivals(ok, ef.count()).collect()) == rowset(want)


def test_month_cap_matches_sort_and_cut(spark, odd):
    ef = tables.extract_files(spark, odd)
    lake = rounds.lake_records(ef, tables.landed_requests(spark, odd))
    n = 60
    capped = capping.cap_per_month(lake, n, ef.count(), partitions=5)
    pdf = lake.select("load_month", "unique_key").toPandas()
    sizes = pdf.groupby("load_month").size()
    got = capped.groupBy("load_month").agg(F.count(F.lit(1)).alias("n"), F.first("capped").alias("c")).toPandas()
    for r in got.itertuples():
        assert r.n == min(n, sizes[r.load_month]) and r.c == (sizes[r.load_month] > n)
    kept = capped.select("load_month", "unique_key").toPandas()
    for m, g in kept.groupby("load_month"):
        allk = pdf[pdf.load_month == m].unique_key
        ordered = sorted(allk.dropna()) + [None] * int(allk.isna().sum())
        assert sorted(g.unique_key.dropna()) == sorted(x for x in ordered[: len(g)] if x is not None)
