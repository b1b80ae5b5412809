"""The per-invoice alert step decides like a look at the invoice's whole history, in whatever
order and in however many batches the attempts arrive.

Attempt histories are made up here: ties on time, missing times and statuses, late
successes, many failures, and rows split into several batches and chunks.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd

from ledgerline.streaming import _alert_state


class FakeState:
    """Stand-in for the streaming group state: exists, get and update."""

    def __init__(self, value=None):
        self.value = value

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def whole_history(rows):
    """The alert that all attempts together call for: time, customer and number of failures."""
    failed = rows[rows["status"] == "failed"].sort_values(["processed_at", "id"])
    if len(failed) < 2 or pd.isna(failed.iloc[1]["processed_at"]):
        return None
    second = failed.iloc[1]
    earlier = rows["status"].isin(["succeeded", "refunded"]) & (rows["processed_at"] < second["processed_at"])
    return None if earlier.any() else (second["processed_at"], second["customer_id"], len(failed))


def history(rng):
    base = datetime(2025, 1, 1)
    n = rng.choice([1, 2, 3, 5, 40])
    statuses = ["failed", "failed", "succeeded", "refunded", None]
    rows = []
    for i in range(n):
        at = None if rng.random() < 0.05 else base + timedelta(hours=rng.randint(0, 6))
        rows.append({"id": f"p{rng.randint(0, 10**6):07d}-{i}", "status": rng.choice(statuses),
                     "processed_at": at, "customer_id": f"c{rng.randint(0, 3)}"})
    df = pd.DataFrame(rows)
    df["processed_at"] = pd.to_datetime(df["processed_at"])
    return df


def chunks(df, rng):
    cuts = sorted(rng.sample(range(1, len(df)), k=min(len(df) - 1, rng.randint(0, 3)))) if len(df) > 1 else []
    edges = [0, *cuts, len(df)]
    return [df.iloc[a:b] for a, b in zip(edges, edges[1:])]


def test_any_order_of_arrival_decides_like_the_whole_history():
    rng = random.Random(7)
    for _ in range(600):
        rows = history(rng)
        state, raised, last = FakeState(), 0, None
        for batch in chunks(rows.sample(frac=1, random_state=rng.randint(0, 10**6)), rng):
            for out in _alert_state(("inv",), iter(chunks(batch, rng)), state):
                last = out.iloc[0]
                raised += int(last["raised_now"])
        due = whole_history(rows)
        if due is None:
            assert last is None or pd.isna(last["alerted_at"])
        else:
            assert (last["alerted_at"], last["customer_id"], last["failed_attempts"]) == due
        assert raised == (last is not None)
