"""Queries without SQL equal plain-Python versions over whole test tables, odd rows included."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerlens import schemas
from ledgerlens.plans import logs, wrangling
from ledgerlens.sources.tables import read_table
from test_text_and_logs import py_parse, py_title

FOLDERS = ["sf0.01", "odd"]
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_logs_and_summary_match_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    raw = read_table(spark, path, "app_logs", schemas.APP_LOGS)
    lines = {r["log_id"]: r["line"] for r in raw.collect()}
    parsed = logs.parse_logs(raw)
    got = {r["log_id"]: tuple(r)[1:] for r in parsed.collect()}
    want = {k: py_parse(v) for k, v in lines.items()}
    assert got == want

    revenue = defaultdict(Decimal)
    for user, action, _, amount, _, _, purchase, _ in want.values():
        if purchase and amount is not None and user is not None:
            revenue[user] += Decimal(repr(amount))
    actions = Counter(v[1] for v in want.values() if v[1] is not None)
    summary = logs.log_summary(parsed).collect()[0]
    assert summary["unique_users"] == len({v[0] for v in want.values() if v[0] is not None})
    assert summary["error_count"] == sum(v[7] for v in want.values())
    total = sum(v[3] for v in want.values() if v[6] and v[3] is not None)
    assert summary["total_revenue"] == pytest.approx(total, rel=1e-9, abs=1e-6)
    if revenue:
        best = max(revenue.values())
        assert summary["top_user"] == min(u for u, r in revenue.items() if r == best)
    top = max(actions.values())
    assert summary["most_common_action"] == min(a for a, n in actions.items() if n == top)


def _clean_records_py(rows):
    opened = [r for r in rows if r["request_type"] == "open"]
    out = {}
    columns = ["user_id", "first_name", "last_name", "user_age", "user_income", "occupation", "city",
               "request_type"]

    def sort_key(r):
        # Earliest received first, then smallest raw values, NULLs last.
        return (r["received_at"] is None, r["received_at"],
                *[(r[c] is None, r[c] or "") for c in columns])

    for r in sorted(opened, key=sort_key):
        first, last = py_title(r["first_name"].strip()), py_title(r["last_name"].strip())
        if (first, last) in out:
            continue
        age_text = (r["user_age"] or "").strip()
        age = float(age_text) if DECIMAL.fullmatch(age_text) else None
        city = (r["city"] or "").strip()
        out[(first, last)] = (r["user_id"], first, last, age, py_title(city) if city else "Unknown", r["received_at"])
    return sorted(out.values(), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_records_match_python(spark, data_root, folder):
    feed = read_table(spark, os.path.join(data_root, folder), "user_feed", schemas.USER_FEED)
    want = _clean_records_py([r.asDict() for r in feed.collect()])
    got = sorted((tuple(r) for r in wrangling.clean_records(feed).collect()), key=repr)
    assert got == want
