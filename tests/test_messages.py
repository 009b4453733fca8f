"""Messages, resume marks and facility places on made-up rows worked out by hand."""

from __future__ import annotations

import json
from datetime import datetime

from gridflux.operators import changes, feed, warehouse
from gridflux.sources import schemas

NOON, LATER = datetime(2026, 5, 14, 12), datetime(2026, 5, 14, 12, 5)


def _contract(spark, *rows):
    return spark.createDataFrame([(ts, code, "Café", "SA1", "wind", 9.5, None, 138.0, power, None) for ts, code, power in rows], schemas.CONTRACT)


def test_messages_have_all_fields(spark):
    row = changes.encode_events(_contract(spark, (NOON, "WF", 3.25)), "now").first()
    assert (row.interval_ts, row.facility_code) == (NOON, "WF")
    assert json.loads(row.value) == {
        "event_time": "2026-05-14T12:00:00+00:00", "facility_code": "WF", "facility_name": "Café", "network_id": "NEM", "network_region": "SA1",
        "fueltech_id": "wind", "capacity_registered_mw": 9.5, "lat": None, "lon": 138.0, "power_mw": 3.25, "emissions_tco2e": None,
        "interval": "5m", "published_at": "now"}


def test_only_rows_after_the_latest_mark_are_new(spark):
    rows = _contract(spark, (NOON, "B", 1.0), (LATER, "B", 2.0), (LATER, "A", 3.0))
    marks = lambda *saved: spark.createDataFrame(saved, "saved_seq long, last_event_ts string")
    new = lambda marks, **how: [(r.seq, r.facility_code, r.power_mw) for r in changes.new_since_mark(rows, marks, 9, **how).orderBy("seq").collect()]
    assert new(marks((2, "2026-05-14T22:00:00+10:00"), (1, "2026-05-14T12:05:00Z"))) == [(1, "A", 3.0), (2, "B", 2.0)]
    assert new(marks((1, "broken")), limit=2) == [(1, "B", 1.0), (2, "A", 3.0)]


def test_latest_state_and_counters(spark):
    sent = [(1, '{"facility_code":"A","power_mw":1,"event_time":"2026-05-14T12:05:00Z"}'), (4, '{"facility_code":"A","power_mw":"2"}'),
            (3, '{"facility_code":"B","event_time":"2026-05-14T12:00:00Z"}'), (5, '{"facility_code":"A"'), (6, "[]"), (7, '{"facility_code":""}')]
    messages = spark.createDataFrame([(seq, NOON, value) for seq, value in sent], schemas.FEED_MESSAGES)
    assert sorted((r.facility_code, r.arrival_seq, r.power_mw) for r in feed.latest_state(feed.decode(messages)).collect()) == [("A", 4, 2.0), ("B", 3, None)]
    assert tuple(feed.counters(messages).first()) == (3, 2, None)
    assert tuple(feed.counters(messages.where("arrival_seq <> 4")).first()) == (2, 2, NOON)


def test_facilities_are_points(spark):
    attributes = spark.createDataFrame([("B", "Bee", "SA1", "wind", 5.0, -34.0, 138.0), ("A", "Ay", "WEM", None, 0.0, None, 115.0)],
                                       "facility_code string, facility_name string, network_region string, fueltech_id string, "
                                       "capacity_registered_mw double, lat double, lon double")
    table = warehouse.facility_table(attributes, warehouse.fuel_type_table(attributes))
    rows = {r.facility_code: r for r in table.withColumn("wkt", warehouse.geom_wkt(table)).collect()}
    assert (rows["A"].facility_id, rows["A"].state, rows["A"].fuel_id, rows["A"].geom) == (1, None, None, None)
    assert (rows["B"].facility_id, rows["B"].state, rows["B"].fuel_id, tuple(rows["B"].geom)) == (2, "SA", 1, (138.0, -34.0))
    assert (rows["A"].wkt, rows["B"].wkt) == (None, "POINT (138.0 -34.0)")
