"""Queries that plain SQL cannot state exactly, checked against brute force in Python on
the sample tables (including the copy with NULLs, repeated rows and repeated keys)."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from dockflow.plans import analysis_queries as aq
from dockflow.plans import history_queries as hq
from tests.compare import rows_of, spark_rows

FOLDERS = ["sf0.01", "odd"]


def table(root, name, where=""):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet') {where}").fetchall()
    cols = [d[0] for d in con.description]
    out = []
    for r in rows:
        rec = dict(zip(cols, r))
        for k, v in rec.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                rec[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(rec)
    return out


def stamp(path):
    text = path.rsplit("/", 1)[-1][: -len("Z.json")]
    return dt.datetime.strptime(text, "%Y%m%dT%H%M%S.%f")


def documents(root, feed, name="landed_payloads"):
    """One document per path (earliest landed), as (path, parsed-or-None, body)."""
    best = {}
    for r in table(root, name):
        if r["feed"] != feed:
            continue
        if r["path"] not in best or r["landed_at"] < best[r["path"]]["landed_at"]:
            best[r["path"]] = r
    out = []
    for path, r in best.items():
        try:
            doc = json.loads(r["body"])
        except (json.JSONDecodeError, TypeError):
            doc = None
        out.append((path, doc if isinstance(doc, dict) else None, r["body"]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_statistics_match_numpy(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    usage = con.execute(f"""
        WITH f AS (SELECT time, temperature_2m, precipitation FROM (
          SELECT *, row_number() OVER (PARTITION BY time ORDER BY ingested_at, temperature_2m NULLS FIRST,
                 windspeed_10m NULLS FIRST, precipitation NULLS FIRST) rn FROM read_parquet('{root}/weather.parquet'))
          WHERE rn = 1)
        SELECT s.num_bikes_available, f.temperature_2m, f.precipitation,
               hour(timezone('Europe/Paris', s.ingested_at)) AS h
        FROM read_parquet('{root}/station_status.parquet') s LEFT JOIN f ON date_trunc('hour', s.ingested_at) = f.time
    """).fetchall()
    y = np.array([np.nan if r[0] is None else r[0] for r in usage], dtype=float)
    t = np.array([np.nan if r[1] is None else r[1] for r in usage], dtype=float)
    p = np.array([np.nan if r[2] is None else r[2] for r in usage], dtype=float)
    hours = np.array([r[3] for r in usage])

    def corr(a, b):
        ok = ~np.isnan(a) & ~np.isnan(b)
        if ok.sum() < 2 or np.ptp(a[ok]) == 0 or np.ptp(b[ok]) == 0:
            return None, int(ok.sum())
        return float(np.corrcoef(a[ok], b[ok])[0, 1]), int(ok.sum())

    overall = {r["feature"]: (r["correlation"], r["pairs"]) for r in aq.weather_availability_correlation(spark, root).collect()}
    for name, x in [("temperature_2m", t), ("precipitation", p)]:
        c, n = corr(y, x)
        assert overall[name][1] == n
        assert overall[name][0] == pytest.approx(c, rel=1e-9, abs=1e-12)
    by_hour = {(r["hour"], r["feature"]): (r["correlation"], r["pairs"]) for r in aq.correlation_by_local_hour(spark, root).collect()}
    for h in np.unique(hours):
        sel = hours == h
        for name, x in [("temperature_2m", t), ("precipitation", p)]:
            c, n = corr(y[sel], x[sel])
            got = by_hour[(int(h), name)]
            assert got[1] == n
            if c is None:
                assert got[0] is None
            else:
                assert got[0] == pytest.approx(c, rel=1e-7, abs=1e-9)
    ok = ~np.isnan(y) & ~np.isnan(t) & ~np.isnan(p)
    design = np.column_stack([np.ones(ok.sum()), t[ok], p[ok]])
    beta, *_ = np.linalg.lstsq(design, y[ok], rcond=None)
    fit = {r["term"]: (r["coefficient"], r["rows"]) for r in aq.availability_weather_regression(spark, root).collect()}
    for term, b in zip(["intercept", "temperature_2m", "precipitation"], beta):
        assert fit[term][1] == int(ok.sum())
        assert fit[term][0] == pytest.approx(b, rel=1e-6, abs=1e-9)
    wet = defaultdict(list)
    for yi, pi, hi in zip(y, p, hours):
        if not math.isnan(pi):
            wet[(int(hi), "wet" if pi > 0 else "dry")].append(yi)
    rain = {(r["hour"], r["weather"]): (r["readings"], r["avg_bikes_available"]) for r in aq.rain_vs_dry_availability(spark, root).collect()}
    assert set(rain) == set(wet)
    for key, vals in wet.items():
        vals = np.array(vals)
        assert rain[key][0] == len(vals)
        assert rain[key][1] == pytest.approx(np.nanmean(vals) if (~np.isnan(vals)).any() else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximations_within_their_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    status = table(root, "station_status")
    per_day = defaultdict(set)
    readings = Counter()
    for r in status:
        per_day[r["ingested_at"].date()].add(r["station_id"])
        readings[r["ingested_at"].date()] += 1
    for r in aq.approx_stations_per_day(spark, root).collect():
        exact = len(per_day[r["day"]])
        assert abs(r["stations_estimate"] - exact) <= 0.05 * exact
        assert r["readings"] == readings[r["day"]]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    by_hour = defaultdict(list)
    for b, h in con.execute(f"""SELECT num_bikes_available, hour(timezone('Europe/Paris', ingested_at))
                               FROM read_parquet('{root}/station_status.parquet')
                               WHERE num_bikes_available IS NOT NULL""").fetchall():
        by_hour[h].append(b)
    for r in aq.approx_bike_quantiles_by_hour(spark, root).collect():
        vals = sorted(by_hour[r["hour"]])
        n = len(vals)
        assert r["readings"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_change_log(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    cols = ["station_code", "name", "lat", "lon", "capacity", "rental_methods"]
    per = defaultdict(lambda: defaultdict(set))
    for r in table(root, "station_lists"):
        row = tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols)
        per[r["station_id"]][r["captured_at"]].add(row)
    want, open_rows = [], set()
    for station, caps in per.items():
        prev, prev_ambiguous = None, False
        for at in sorted(caps):
            rows = caps[at]
            ambiguous = len(rows) > 1
            row = sorted(rows, key=repr)[0]
            if ambiguous or prev_ambiguous:
                open_rows.add((station, at))  # differing rows in one capture: left open
            elif prev is not None:
                changed = [c for c, a, b in zip(cols, row, prev) if a != b]
                if changed:
                    want.append((station, at, tuple(changed), "name" in changed or "capacity" in changed))
            prev, prev_ambiguous = row, ambiguous
    got = [(r["station_id"], r["captured_at"], tuple(r["changed"]), r["tracked"])
           for r in hq.station_change_log(spark, root).collect()
           if (r["station_id"], r["captured_at"]) not in open_rows]
    assert rows_of(got) == rows_of(want)


def test_volume_kpis(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    status = table(root, "station_status")
    (kpis,) = aq.volume_kpis(spark, root).collect()
    runs = defaultdict(set)
    for r in status:
        runs[r["ingested_at"]].add(r["station_id"])
    assert kpis["runs_collected"] == len(runs)
    assert kpis["stations_tracked"] == max(len(s) for s in runs.values())
    assert (kpis["first_run"], kpis["last_run"]) == (min(runs), max(runs))
    assert kpis["readings"] == len(status)


def test_spark_rows_helper_is_order_insensitive(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "x int, y string")
    assert spark_rows(df) == rows_of([(1, "a"), (2, "b")])
