"""Builders for small booking and topic rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from innkeep.schemas import BOOKING_COLUMNS, BOOKING_SCHEMA, TOPIC_RECORD_SCHEMA

_DEFAULTS = dict(date_time="2015-06-04 09:15:00", site_name=11, posa_continent=1,
                 user_location_country=12, user_location_region=34, user_location_city=5678,
                 orig_destination_distance=120.5, user_id=77001, is_mobile=0, is_package=0,
                 channel=0, srch_adults_cnt=2, srch_children_cnt=1, srch_rm_cnt=1,
                 srch_destination_id=314, srch_destination_type_id=1)


def booking(id, srch_ci, srch_co, hotel_id, **kw):
    values = dict(_DEFAULTS, id=id, srch_ci=srch_ci, srch_co=srch_co, hotel_id=hotel_id)
    values.update(kw)
    return tuple(values[c] for c in BOOKING_COLUMNS)


def bookings_df(spark, rows):
    return spark.createDataFrame(rows, BOOKING_SCHEMA)


# Two made-up bookings used across the tests.
ROW_A = booking(900101, "2017-05-02", "2017-05-03", 7100200300401)
ROW_B = booking(900202, "2016-03-08", "2016-03-11", 7100200300502,
                date_time="2015-11-30 20:05:10", site_name=24, posa_continent=2,
                user_location_country=21, user_location_region=43, user_location_city=8765,
                orig_destination_distance=7300.25, user_id=77002, srch_adults_cnt=4,
                srch_children_cnt=0, srch_destination_id=2718)


def hotel_json(id, name="Quay House", country="ES", city="Barcelona",
               address="4 Lock Lane", latitude="52.1000000", longitude="4.9000000",
               geohash="u173", **extra):
    obj = {"Id": id, "Name": name, "Country": country, "City": city, "Address": address,
           "Latitude": latitude, "Longitude": longitude, "Geohash": geohash}
    obj.update(extra)
    return json.dumps({k: v for k, v in obj.items() if v is not ...})


def record(value, partition=0, offset=0, topic="hotel-directory", key=None,
           timestamp=dt.datetime(2017, 1, 1)):
    enc = lambda s: None if s is None else bytearray(s.encode("utf-8"))
    return (enc(key), enc(value), topic, partition, offset, timestamp, 0)


def messages_df(spark, recs):
    return spark.createDataFrame(recs, TOPIC_RECORD_SCHEMA)
