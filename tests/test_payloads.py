import os
from datetime import datetime

from streamlens.plans import payloads
from streamlens.session import new_work_dir
from streamlens.sinks.merged import MergedTable
from tests.oracle import assert_same


def test_records_match_sql(spark, sf):
    assert_same(payloads.json_payload_records(spark, sf), payloads.JSON_PAYLOAD_RECORDS_SQL, sf)


def test_summary_matches_sql(spark, sf):
    assert_same(payloads.payload_quality_summary(spark, sf), payloads.PAYLOAD_QUALITY_SUMMARY_SQL, sf)


def test_odd_payloads_match_sql(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    assert_same(payloads.json_payload_records(spark, odd), payloads.JSON_PAYLOAD_RECORDS_SQL, odd)
    assert_same(payloads.payload_quality_summary(spark, odd), payloads.PAYLOAD_QUALITY_SUMMARY_SQL, odd)


def test_typed_fields_and_quarantine(spark):
    # Response bodies made up for the test, including a cut-off one.
    rows = [(1, 200, '[{"id": 1, "user_id": 2, "title": "caf\\u00e9", "completed": true, "x": 0},'
                     ' {"id": "3", "title": 5, "completed": "true"}, 7, {"id": null}]'),
            (2, 200, '[{"id": 1'), (3, 200, '[]'), (4, 500, '{"error": "boom"}'), (5, 404, None)]
    df = spark.createDataFrame(rows, "fetch_id long, status int, body string")
    recs, bad = payloads.split_payloads(df)
    got = sorted(tuple(r) for r in recs.collect())
    assert got == [(1, 0, 1, 2, "café", True), (1, 1, None, None, None, None), (1, 3, None, None, None, None)]
    assert [r.fetch_id for r in bad.collect()] == [2]
    summ = {(r.status, r.outcome): (r.responses, r.elements)
            for r in payloads.quality_summary(df).collect()}
    assert summ == {(200, "array"): (2, 4), (200, "invalid"): (1, 0), (500, "other_json"): (1, 0),
                    (404, "empty"): (1, 0)}


def test_bodies_are_parsed_to_their_end(spark):
    payloads.accept_repeated_keys(spark)
    bodies = {"[1,2]": "array", "[1,2] x": "invalid", "[1][2]": "invalid", "[1,2]]": "invalid", " [ ] ": "array",
              "1,2": "invalid", '{"id": 1, "id": 2}': "other_json", '[{"id": 1, "id": 2}]': "array", "null": "other_json",
              "": "empty", '"end"],["end"': "invalid", "7": "other_json",
              '[1,2],"end"] x': "invalid"}
    for body, outcome in bodies.items():
        df = spark.createDataFrame([(1, 200, body)], "fetch_id long, status int, body string")
        assert [r.outcome for r in payloads.quality_summary(df).collect()] == [outcome], body


def test_items_do_not_depend_on_the_order_of_responses(spark):
    # Response bodies made up for the test.
    df = spark.sql("""SELECT * FROM VALUES
        (1L, 200, timestamp'2024-01-01 00:00:00', '[{"id": 1, "title": "old"}, {"id": 2, "title": "kept"}]'),
        (2L, 200, timestamp'2024-01-01 00:01:00', '[{"id": 1, "title": "first"}, {"id": 1, "user_id": 7}]')
        AS t(fetch_id, status, fetched_at, body)""")
    one, two = df.where("fetch_id = 1"), df.where("fetch_id = 2")
    for order in ([one, two], [two, one], [df, two], [two, one, one]):
        items = MergedTable(spark, new_work_dir(spark, "items"), payloads.newest_items, fanout=2)
        for batch_id, part in enumerate(order):
            items.add(payloads.item_versions(part), batch_id)
        items = items.read()
        got = sorted((r.id, r.user_id, r.title, r.fetch_id) for r in items.collect())
        assert got == [(1, 7, None, 2), (2, None, "kept", 1)]


def test_item_table_is_kept_between_runs(spark):
    # Response bodies made up for the test.
    work = new_work_dir(spark, "kept_items")
    schema = "fetch_id long, fetched_at timestamp, endpoint string, status int, body string"

    def arrive(fetch_id, body):
        spark.createDataFrame([(fetch_id, datetime(2024, 1, 1, fetch_id), "/items", 200, body)], schema) \
             .coalesce(1).write.mode("append").parquet(f"{work}/api_payloads.parquet")
        rows = payloads.current_api_items(spark, work, f"{work}/store").collect()
        return sorted((r.id, r.title, r.fetch_id) for r in rows)

    assert arrive(2, '[{"id": 1, "title": "a"}, {"id": 2, "title": "b"}]') == [(1, "a", 2), (2, "b", 2)]
    assert arrive(1, '[{"id": 1, "title": "older"}, {"id": 3, "title": "c"}]') == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    assert arrive(3, "[{") == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    assert [r.fetch_id for r in spark.read.parquet(f"{work}/store/bad_bodies").collect()] == [3]
