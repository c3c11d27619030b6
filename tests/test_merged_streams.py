"""The merged population table and the log of ingest runs, fed in pieces with restarts between. All rows are made up."""

from __future__ import annotations

import datetime as dt

from statsync.streaming import ingest_runs, population_merge
from tests.rows import population_body

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
DOCS = "landing_id bigint, key string, landed_at timestamp, source_url string, http_status int, body string"
EVENTS = "event_id bigint, event_time timestamp, received_at timestamp, event_name string, bucket string, key string, size bigint, etag string"


def test_population_comes_from_the_newest_document(spark, tmp_dir):
    def doc(number, day, records, status=200):
        records = [{"Nation ID": nation, "Year": year, "Population": people} for nation, year, people in records]
        return number, "k", DAY + dt.timedelta(days=day), "u", status, population_body(records)

    arrivals = [
        [doc(5, 5, [("A", 2013, 50), ("A", 2013, 51), (None, 2013, 1)]), doc(6, 5, [("B", "junk", 1)])],
        [doc(1, 1, [("A", 2013, 10), ("A", 2014, 11), (None, 2013, 2)]), doc(7, 9, [("A", 2013, 99)], 500)],
        [doc(8, 5, [("B", 2013, 7), (None, 2013, 3), ("A", 2014, None)])],
    ]
    tables = []
    for k, docs in enumerate(arrivals):
        spark.createDataFrame(docs, DOCS).coalesce(1).write.parquet(f"{tmp_dir}/in/part{k}")
        stream = spark.readStream.schema(DOCS).parquet(f"{tmp_dir}/in/*")
        tables.append({tuple(r) for r in population_merge.run_population_merge(stream, f"{tmp_dir}/work").collect()})
    assert tables == [{("A", 2013, 51, 5), (None, 2013, 1, 5)}, {("A", 2013, 51, 5), ("A", 2014, 11, 1), (None, 2013, 1, 5)},
                      {("A", 2013, 51, 5), ("A", 2014, 11, 1), ("B", 2013, 7, 8), (None, 2013, 3, 8)}]
    rejected = spark.read.parquet(f"{tmp_dir}/work/quarantine").select("landing_id", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(6, "junk_value"), (7, "status")]


def test_late_events_correct_runs_already_told(spark, tmp_dir):
    def event(number, hour, name, key, size, received=0):
        return number, DAY + dt.timedelta(hours=hour), DAY + dt.timedelta(hours=hour + received), name, "b", key, size, None

    put, gone = "ObjectCreated:Put", "ObjectRemoved:Delete"
    arrivals = [
        [event(1, 0, put, "x", 5), event(2, 30, put, "population.json", 1), event(2, 30, put, "population.json", 1, 9), event(3, 31, gone, "x", 0)],
        # Received late: a landing between the first two events, and one more event of the last run.
        [event(4, 2, put, "a/population.json", 2, 99), event(5, 31, put, "y", 7, 99), event(1, 0, put, "x", 5, 50)],
    ]
    logs = []
    for k, events in enumerate(arrivals):
        spark.createDataFrame(events, EVENTS).coalesce(1).write.parquet(f"{tmp_dir}/in/part{k}")
        stream = spark.readStream.schema(EVENTS).parquet(f"{tmp_dir}/in/*")
        log = ingest_runs.run_log(stream, f"{tmp_dir}/work")
        logs.append({tuple(r) for r in log.select("marker_event_id", "n_created", "n_removed", "n_keys", "bytes_created").collect()})
    assert logs == [{(2, 2, 0, 2, 6), (None, 0, 1, 1, 0)}, {(4, 2, 0, 2, 7), (2, 1, 0, 1, 1), (None, 1, 1, 2, 7)}]
