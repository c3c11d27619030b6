"""Population payloads: validation, flattening, both readings and the statistics.
All payloads below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from statsync.plans import population as P
from tests.rows import population_body

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DOCS = "landing_id bigint, key string, landed_at timestamp, source_url string, http_status int, body string"


def rec(nation_id, year, pop, name="Examplia"):
    return {"Nation ID": nation_id, "Nation": name, "Year": year, "Population": pop, "Slug Nation": "x"}


GOOD = [rec("X1", 2012, 90), rec("X1", 2013, 100), rec("X1", 2014, 110.0), rec("X1", 2015, 120),
        rec("X1", 2016, 130), rec("X1", "2017", 140), rec("X1", 2018, 150), rec("X1", 2019, 999),
        rec("X1", 2020, None), rec(" X2 ", 2013, 7.9)]


def docs_rows():
    late = T0 + dt.timedelta(days=30)
    return [
        (1, "landing/a/v1/population.json", T0, "u", 200, population_body(GOOD)),
        (2, "landing/a/v2/population.json", late, "u", 200, population_body([rec("X1", 2013, "n/a")] + GOOD)),
        (3, "landing/a/v3/population.json", late, "u", 502, "<html>Bad gateway</html>"),
        (4, "landing/a/v4/population.json", late, "u", 200, "<html>maintenance</html>"),
        (5, "landing/a/v5/population.json", late, "u", 200, '{"data": null}'),
        (6, "landing/a/v6/population.json", late, "u", 200, '{"data": [{"Year": 2013, "Popul'),
        (0, "landing/a/v0/population.json", T0 - dt.timedelta(days=1), "u", 200,
         population_body([{"nation  id": "X1", " Year ": 2013, "population": "1,000"}])),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(docs_rows(), DOCS)


def test_verdicts(docs):
    v = {r.landing_id: (r.valid, r.reason) for r in P.landing_verdicts(docs).collect()}
    assert v[1] == (True, None) and v[2] == (True, None)
    assert v[3] == (False, "status")
    assert v[4] == (False, "not_json")
    assert v[5] == (False, "no_data")
    assert v[6] == (False, "not_json")


def test_clean_rejects_documents_with_junk(docs):
    parsed = P.parsed_documents(docs)
    ok = {r.landing_id: (r.usable, r.clean_ok) for r in parsed.collect()}
    assert ok[1] == (True, True)
    assert ok[2] == (True, False)       # "n/a" population
    assert ok[0] == (True, False)       # "1,000" is not a plain decimal
    latest = P.latest_landing(parsed).collect()
    assert [r.landing_id for r in latest] == [1]


def test_clean_records_typed_and_trimmed(docs):
    recs = P.clean_records(P.parsed_documents(docs)).orderBy("position").collect()
    assert [r.position for r in recs] == list(range(len(GOOD)))
    assert recs[2].population == 110
    assert recs[5].year == 2017
    assert recs[8].population is None
    assert recs[9].nation_id == "X2" and recs[9].population == 7


def test_stats_of_latest_accepted_document(spark, docs):
    parsed = P.parsed_documents(docs)
    recs = P._in_latest(P.clean_records(parsed), P.latest_landing(parsed))
    stats = {r.nation_id: r for r in P.range_stats(recs, ["nation_id"], "population", 2013, 2018).collect()}
    x1 = stats["X1"]
    assert x1.n_values == 6
    assert x1.mean_population == pytest.approx(125.0)
    assert x1.std_population == pytest.approx(math.sqrt(350.0))
    assert stats["X2"].n_values == 1 and stats["X2"].std_population is None


def test_coerce_reads_leniently(docs):
    recs = P.coerce_records(P.parsed_documents(docs)).collect()
    by = {(r.landing_id, r.position): r for r in recs}
    assert by[(2, 0)].population is None and by[(2, 0)].year == 2013
    assert by[(1, 2)].population == 110.0
    # Field names normalise by trimming, lower-casing and spaces to '_'.
    assert by[(0, 0)].year == 2013 and by[(0, 0)].nation_id is None


def test_normalised_names_and_collisions(spark, docs):
    from pyspark.sql import functions as F

    from statsync.functions.jsonfields import normalise_name

    df = spark.createDataFrame([("Nation ID",), ("Nation  ID",), (" Year ",), ("year",)], "n string")
    got = [r[0] for r in df.select(normalise_name(F.col("n"))).collect()]
    assert got == ["nation_id", "nation__id", "year", "year"]


def test_rejections_list_junk_fields(spark, docs):
    from pyspark.sql import functions as F

    from statsync.functions import jsonfields as J

    parsed = P.parsed_documents(docs).where("usable")
    recs = P._records(parsed)
    bad = recs.where(J.is_junk_number(F.col("f.population"))).select(
        "landing_id", "position", J.compact_json(F.col("f.population")).alias("raw")).collect()
    assert sorted((r.landing_id, r.position, r.raw) for r in bad) == [(0, 0, json.dumps("1,000")), (2, 0, '"n/a"')]


def test_latest_table_prefers_greatest_position(spark):
    body = population_body([rec("X1", 2013, 1), rec("X1", 2013, 2), rec(None, 2014, 5)])
    docs = spark.createDataFrame([(9, "k", T0, "u", 200, body)], DOCS)
    t = {(r.nation_id, r.year): r.population for r in P.latest_table(P.parsed_documents(docs)).collect()}
    assert t == {("X1", 2013): 2, (None, 2014): 5}


def test_write_records_and_quarantine(spark, docs, tmp_dir):
    out = f"{tmp_dir}/population"
    recs = P.write_population_records(spark, docs, out)
    assert {r.landing_id for r in recs.collect()} == {1}
    q = {r.landing_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert q == {0: "junk_value", 2: "junk_value", 3: "status", 4: "not_json", 5: "no_data", 6: "not_json"}
