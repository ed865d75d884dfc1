"""Intent rules, field extraction and linking on made-up request texts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

# Made-up operations requests, for the tests only.
TEXTS = [
    (1, "Compare sales in Avon and Brill"),
    (2, "Predict 101 in Avon for 10 days"),
    (3, "14-day forecast"),
    (4, "Train lstm from 2024-01-01 to 2024-02-15"),
    (5, "Allocate 250 units of 102"),
    (6, "Distribute 50 units between stores"),
    (7, "Send urgent order for 101"),
    (8, "Sales report"),
    (9, "Performance in Brill"),
    (10, "Hello"),
    (11, None),
]


def _requests(spark):
    return spark.createDataFrame(TEXTS, "request_id bigint, text string")


def _brute_force_best(text, intent, products):
    """Score every product against one text directly from the rules."""
    if text is None:
        return None
    t = text.lower()
    words = [w for w in t.split() if len(w) > 3]
    scores = {}
    for pid, name, clean in products:
        s = 100 if pid in t else 0
        if clean is not None:
            s += 80 if clean in t else 0
            s += 60 if t in clean else 0
            name_words = clean.split()
            s += 20 * sum(1 for w in words if any(w in nw for nw in name_words))
        scores[pid] = s
    if intent in ("lstm_train", "lstm_predict"):
        full = [pid for pid, name, _ in products if name is not None and name.lower() in t]
        if full:
            return max(full), scores[max(full)]
    positive = [(s, pid) for pid, s in scores.items() if s > 0]
    if not positive:
        return None
    top = max(s for s, _ in positive)
    return min(pid for s, pid in positive if s == top), top


def test_every_request_gets_one_answer_or_error(spark, small_dir):
    import json

    from shelfwise.plans import jobs

    out = jobs.answer_requests(spark, small_dir).collect()
    requests = jobs.Inputs(spark, small_dir).chat_requests.count()
    assert len(out) == requests and len({r.request_id for r in out}) == requests
    errors = {
        "not_understood", "two_cities_needed", "product_needed", "no_data", "bad_dates",
        "missing_product", "missing_quantity", "unknown_product",
    }
    for r in out:
        assert (r.status == "ok") == (r.error is None)
        if r.status == "ok":
            json.loads(r.answer)
        else:
            assert r.error in errors and r.answer is None
