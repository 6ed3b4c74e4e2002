"""Multi-touch attribution against a walk through each user's touches."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from channelmix.operators.attribution import multi_touch_attribution

CHANNELS = ("meta", "google", "email")
SCHEMA = "user_id bigint, ts timestamp, channel string, value double"


def _walk(touches):
    """Credit by walking each user's touches in time order."""
    out = defaultdict(lambda: [0.0, 0.0, 0.0])
    users = defaultdict(lambda: defaultdict(list))
    for user, ts, channel, value in touches:
        if user is not None and ts is not None:
            users[user][ts].append((channel, value))
    for instants in users.values():
        path = []
        for ts in sorted(instants):
            path.append([c for c, _ in instants[ts]])
            values = [v for _, v in instants[ts] if v is not None]
            if values:
                for kind, group in enumerate((sum(path, []), path[0], path[-1])):
                    for channel in group:
                        out[ts.date(), channel][kind] += sum(values) / len(group)
                path = []
    return out


def test_credit_equals_a_walk_through_each_user(spark):
    # Made-up touches: few instants, so that several fall together; one user has half of them.
    rng = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    touches = [
        (rng.choice([1, 1, 1, 2, 3, None]), start + dt.timedelta(hours=7 * rng.randrange(60)), rng.choice(CHANNELS), rng.choice([None] * 5 + [0.0, 12.5, 40.0]))
        for _ in range(300)
    ] + [(4, None, "meta", 9.0), (5, start, "meta", None), (6, start, "email", 10.0)]
    got = {(r["date_day"], r["channel"]): list(r)[2:] for r in multi_touch_attribution(spark.createDataFrame(touches, SCHEMA), CHANNELS).collect()}
    want = _walk(touches)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_no_touches_give_no_credit(spark):
    assert multi_touch_attribution(spark.createDataFrame([], SCHEMA), CHANNELS).count() == 0
