"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from urllib.parse import urljoin

import numpy as np
import pytest
from statsync.plans import links as L
from statsync.plans import monitoring, series, trends
from tests.test_links_mirror import python_hrefs


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def _clean_rows(spark, d):
    return series.series_load_clean(spark, d).collect()


def test_approx_distinct_within_tolerance(spark, mid):
    raw = spark.read.parquet(os.path.join(mid, "series_obs.parquet")).collect()
    exact, rows = defaultdict(set), Counter()
    for r in raw:
        rows[r.file_key] += 1
        sid = (r.series_id or "").strip(" \t ")
        if sid:
            exact[r.file_key].add(sid)
    got = {r.file_key: r for r in monitoring.approx_distinct_series_per_file(spark, mid).collect()}
    assert set(got) == set(rows)
    for k, r in got.items():
        assert r.n_rows == rows[k]
        assert abs(r.n_series_approx - len(exact[k])) <= math.ceil(0.05 * len(exact[k]))


def test_approx_quantiles_rank_within_one_percent(spark, mid):
    by_period = defaultdict(list)
    for r in _clean_rows(spark, mid):
        by_period[r.period].append(r.value)
    for r in monitoring.approx_value_quantiles(spark, mid).collect():
        vals = sorted(by_period[r.period])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


def test_frequent_series_bounds(spark, mid):
    raw = spark.read.parquet(os.path.join(mid, "series_obs.parquet")).select("series_id").collect()
    counts = Counter()
    for r in raw:
        sid = (r.series_id or "").strip(" \t ")
        if sid:
            counts[sid] += 1
    n = sum(counts.values())
    got = {r.series_id: r for r in monitoring.approx_frequent_series(spark, mid).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, r in got.items():
        assert abs(r.n_rows_approx - counts[k]) <= 0.001 * n
        assert r.share == pytest.approx(r.n_rows_approx / n)


def test_trend_fit_matches_numpy(spark, mid):
    totals = defaultdict(lambda: defaultdict(float))
    for r in _clean_rows(spark, mid):
        totals[r.series_id][r.year] += r.value
    got = {r.series_id: r for r in trends.series_trend_fit(spark, mid).collect()}
    for sid, years in totals.items():
        xs = np.array(sorted(years), dtype=float)
        ys = np.array([years[int(x)] for x in xs])
        r = got[sid]
        assert r.n_years == len(xs)
        if len(xs) >= 2:
            slope, intercept = np.polyfit(xs, ys, 1)
            assert r.slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
            assert r.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-3)


def _python_file_links(pages_rows, root="/pub/ts/"):
    latest = {}
    for r in pages_rows:
        if r.status == 200 and r.html is not None:
            if r.url not in latest or (r.fetched_at, r.page_id) > (latest[r.url].fetched_at, latest[r.url].page_id):
                latest[r.url] = r
    out = []
    for url, r in latest.items():
        path = url.split("://", 1)[1]
        path = path[path.index("/"):] if "/" in path else ""
        prefix = path[len(root):] if path.startswith(root) else None
        for pos, href in enumerate(python_hrefs(r.html)):
            if not href.endswith("/"):
                out.append((url, pos, href, None if prefix is None else prefix + href.split("/")[-1], urljoin(url, href)))
    return latest, out


def test_crawl_matches_python_bfs(spark, mid):
    pages = spark.read.parquet(os.path.join(mid, "index_pages.parquet")).collect()
    start = "https://files.example.org/pub/ts/"
    latest = {}
    for r in pages:
        if r.status == 200 and r.html is not None:
            if r.url not in latest or (r.fetched_at, r.page_id) > (latest[r.url].fetched_at, latest[r.url].page_id):
                latest[r.url] = r
    depth, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for u in frontier:
            if u not in latest:
                continue
            for h in python_hrefs(latest[u].html):
                t = urljoin(u, h)
                if h.endswith("/") and t.startswith(start) and len(t) > len(u) and t not in depth:
                    depth[t] = depth[u] + 1
                    nxt.append(t)
        frontier = nxt
    listed = {r.url for r in pages if r.status == 200}
    got = {r.url: (r.depth, r.listed) for r in L.crawl_directory_tree(spark, mid).collect()}
    assert got == {u: (dd, u in listed) for u, dd in depth.items()}


def _latest_listings(pages):
    latest = {}
    for r in pages:
        if r.status == 200:
            if r.url not in latest or (r.fetched_at, r.page_id) > (latest[r.url].fetched_at, latest[r.url].page_id):
                latest[r.url] = r
    return latest


def _prefix(url, root="/pub/ts/"):
    path = url.split("://", 1)[1]
    path = path[path.index("/"):]
    return path[len(root):]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_history_and_collisions_match_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    pages = spark.read.parquet(os.path.join(d, "index_pages.parquet")).collect()
    by_url = defaultdict(list)
    for r in pages:
        if r.status == 200:
            by_url[r.url].append(r)
    expected = set()
    for url, fetches in by_url.items():
        fetches.sort(key=lambda r: (r.fetched_at, r.page_id))
        sets = [{_prefix(url) + h.split("/")[-1] for h in python_hrefs(f.html or "") if not h.endswith("/")}
                for f in fetches]
        for i in range(1, len(fetches)):
            expected |= {(url, fetches[i].page_id, k, "added") for k in sets[i] - sets[i - 1]}
            expected |= {(url, fetches[i].page_id, k, "removed") for k in sets[i - 1] - sets[i]}
    got = {(r.url, r.page_id, r.key, r.change) for r in L.listing_history_diff(spark, d).collect()}
    assert got == expected

    latest = _latest_listings(pages)
    groups = defaultdict(list)
    for url, r in latest.items():
        for pos, href in enumerate(python_hrefs(r.html or "")):
            if not href.endswith("/"):
                groups[(url, _prefix(url) + href.split("/")[-1])].append((pos, href))
    want = {k: (len(v), len({h for _, h in v}), max(v)[1]) for k, v in groups.items() if len({h for _, h in v}) >= 2}
    got_c = {(r.directory, r.key): (r.n_links, r.n_hrefs, r.winning_href) for r in L.basename_collisions(spark, d).collect()}
    assert got_c == want
