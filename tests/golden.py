"""The small golden case: four users in January 2024, report day the 16th.

User 1 (iOS, 0, 20): views on the 1st, the 7th at 23:59:59 and the 8th at
00:00:00; 3 views and 1 like on the 16th; messages to 2 and 4 on the 16th.
User 2 (Android, 1, 30): view on the 1st; 1 view and 1 like on the 16th; two
messages to 1 on the 16th.  User 3 (Android, 0, 30): view on the 9th; a like
and no view on the 16th; one message to 1 on the 16th.  User 4 (iOS, 1, 20):
no feed rows; one message to 1 on the 9th.  Times are noon unless given.
The users and their events are made up for the tests."""

from __future__ import annotations

import datetime as dt

from feedlens import schemas

PROFILE = {1: ("iOS", 0, 20), 2: ("Android", 1, 30), 3: ("Android", 0, 30), 4: ("iOS", 1, 20)}


def _t(day, h=12, m=0, s=0):
    return dt.datetime(2024, 1, day, h, m, s)


def _attrs(u):
    os_, g, a = PROFILE[u]
    return (g, a, "Veloria", "Ambergate", os_, "organic", u % 4)


def feed(spark):
    rows = []
    for u, action, t in [
        (1, "view", _t(1)), (1, "view", _t(7, 23, 59, 59)), (1, "view", _t(8, 0, 0, 0)),
        (1, "view", _t(16)), (1, "view", _t(16, 13)), (1, "view", _t(16, 14)), (1, "like", _t(16, 15)),
        (2, "view", _t(1)), (2, "view", _t(16)), (2, "like", _t(16, 13)),
        (3, "view", _t(9)), (3, "like", _t(16)),
    ]:
        rows.append((u, 500 + len(rows), action, t, *_attrs(u)))
    return spark.createDataFrame(rows, schemas.FEED_ACTIONS)


def messages(spark):
    rows = [
        (1, 2, _t(16), *_attrs(1)), (1, 4, _t(16, 13), *_attrs(1)),
        (2, 1, _t(16), *_attrs(2)), (2, 1, _t(16, 14), *_attrs(2)),
        (3, 1, _t(16), *_attrs(3)),
        (4, 1, _t(9), *_attrs(4)),
    ]
    return spark.createDataFrame(rows, schemas.MESSAGE_ACTIONS)
