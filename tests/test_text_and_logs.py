"""String helpers, log parsing and record cleaning against plain-Python versions."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from ledgerlens import schemas
from ledgerlens.functions.text import strip_ws, title_case_letter_runs
from ledgerlens.plans import logs, wrangling
from ledgerlens.plans.logs import log_summary, parse_logs


def py_title(s: str) -> str:
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def test_strip_and_title_case(spark):
    values = ["  o'neil\t", " VAN DER berg\n", "jean-luc", "élodie", "", "x2y"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(title_case_letter_runs(strip_ws("s"))).collect()]
    assert got == [py_title(v.strip()) for v in values]


# Log lines made up for the test: missing fields, bad dates and amounts, odd spacing.
LINES = [
    "user=mira action=settings timestamp=2025-11-30 23:59:59 ip=192.0.2.77",
    "user=tomek action=purchase timestamp=2025-12-01 amount=12.25 item=lamp",
    "\taction=purchase user=ines amount=twelve timestamp=2025-12-01 06:30:00 ",
    "user=oda action=transfer timestamp=yesterday",
    "user=pavel action=purchase timestamp=01.12.2025 06:00:00 amount=-",
    "action=view timestamp=2025-11-31 08:00:00",
    "user=tomek action=purchase timestamp=2025-12-02 17:45:10 amount=7.5 ref=" + "k" * 2500,
    "user= action=view timestamp=2025-12-02 18:00:00 amount=NaN",
    "user=quinn action=search user=other timestamp=2025-12-03 00:00:00 amount=-3.75",
]


def py_parse(line):
    text = line.strip()
    fields = {}
    for m in re.finditer(r"(?:^|\s)([A-Za-z0-9_]+)=(.*?)(?=\s+[A-Za-z0-9_]+=|\s*$)", text):
        fields.setdefault(m.group(1), m.group(2))
    get = lambda k: fields.get(k) or None
    ts = get("timestamp")
    when = None
    if ts and re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", ts):
        try:
            when = datetime.strptime(ts, "%Y-%m-%d %H:%M:%S" if " " in ts else "%Y-%m-%d")
        except ValueError:
            when = None
    raw = get("amount")
    amount = float(raw) if raw and re.fullmatch(r"-?\d+(\.\d+)?", raw) else None
    user, action = get("user"), get("action")
    return (user, action, when, amount, get("item"), get("ip"), action == "purchase",
            user is None or action is None or when is None or (raw is not None and amount is None))


def test_parse_logs_matches_python(spark):
    df = spark.createDataFrame(list(enumerate(LINES)), schemas.APP_LOGS)
    got = {r["log_id"]: tuple(r)[1:] for r in logs.parse_logs(df).collect()}
    for i, line in enumerate(LINES):
        assert got[i] == py_parse(line), line


def test_log_summary(spark):
    df = spark.createDataFrame(list(enumerate(LINES)), schemas.APP_LOGS)
    row = logs.log_summary(logs.parse_logs(df)).collect()[0]
    assert row["unique_users"] == 6
    assert abs(row["total_revenue"] - 19.75) < 1e-9
    assert row["top_user"] == "tomek"
    assert row["most_common_action"] == "purchase"
    assert row["error_count"] == sum(py_parse(x)[7] for x in LINES)


def test_clean_records_first_version(spark):
    # Sign-up rows made up for the test.
    rows = [
        ("k7", "\tmAREN ", "de wit", "51", None, None, "  port lind ", "open", datetime(2025, 12, 2, 12)),
        ("k8", "Maren", "DE WIT ", "52", None, None, "elsewhere", "open", datetime(2025, 12, 2, 13)),
        ("k3", "yusuf", "d'arc", "28.0", None, None, " ", "open", datetime(2025, 12, 1, 7)),
        ("k4", "lior", "q", "n/a", None, None, None, "open", datetime(2025, 12, 1, 7)),
        ("k5", "nadia", "r", "33", None, None, "ostrava", "close", datetime(2025, 12, 1, 7)),
    ]
    df = spark.createDataFrame(rows, schemas.USER_FEED)
    got = sorted(tuple(r) for r in wrangling.clean_records(df).select(
        "first_name", "last_name", "user_age", "city", "user_id").collect())
    assert got == [("Lior", "Q", None, "Unknown", "k4"), ("Maren", "De Wit", 51.0, "Port Lind", "k7"),
                   ("Yusuf", "D'Arc", 28.0, "Unknown", "k3")]


def test_word_features_unicode(spark):
    df = spark.createDataFrame([(1, "  Hello!! World. hello  2024 ab\tÉCOLE "), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in wrangling.word_features(df).collect()}
    assert got[1]["words"] == ["hello", "world", "hello", "2024", "ab", "école"]
    assert got[1]["reversed_unique"] == sorted({"olleh", "dlrow", "4202", "elocé"})
    assert got[1]["unique_count"] == 4
    assert got[2]["words"] == [] and got[2]["unique_count"] == 0


def test_tally_pairs_folds_case(spark):
    df = spark.createDataFrame([("Bolt:14",), (" nut : 9",), ("bolt:6 ",), (None,), ("BOLT:1",)], "entry string")
    got = {r["name"]: (r["total_quantity"], r["occurrences"]) for r in wrangling.tally_pairs(df).collect()}
    assert got == {"bolt": (21, 3), "nut": (9, 1), None: (None, 1)}


def test_numeric_profile_parity(spark):
    df = spark.createDataFrame([(v,) for v in [-20, 31, 0, -9, 46]], "n int")
    r = wrangling.numeric_profile(df, "n").collect()[0]
    assert (r.positive_count, r.negative_count, r.zero_count) == (2, 2, 1)
    assert (r.even_sum, r.odd_sum, r.max_value, r.min_value) == (26, 22, 46, -20)


def test_describe_numeric_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    got = {r["statistic"]: r["value"] for r in wrangling.describe_numeric(df, "x").collect()}
    assert got["75%"] == 3.25 and got["25%"] == 1.75 and got["count"] == 4.0
    assert abs(got["std"] - 1.2909944487358056) < 1e-12


def test_revenue_of_very_large_and_very_small_amounts(spark):
    # Made-up log lines with amounts far outside what a shop would see.
    lines = ["user=ann action=purchase amount=12345678901234567890123456", "user=bob action=purchase amount=5"]
    top = log_summary(parse_logs(spark.createDataFrame(list(enumerate(lines)), "log_id long, line string"))).first()
    assert top.top_user == "ann" and top.total_revenue == pytest.approx(1.2345678901234568e25)
    lines = ["user=ann action=purchase amount=0.0000001", "user=bob action=purchase amount=0.00000049"]
    top = log_summary(parse_logs(spark.createDataFrame(list(enumerate(lines)), "log_id long, line string"))).first()
    assert top.top_user == "bob" and top.total_revenue == pytest.approx(5.9e-7)
    # Equal revenues tie exactly, whatever they are made of; the smaller name wins.
    lines = ["user=zoe action=purchase amount=0.3"] + [f"user=cy action=purchase amount={a}" for a in ("0.1", "0.2")]
    assert log_summary(parse_logs(spark.createDataFrame(list(enumerate(lines)), "log_id long, line string"))).first().top_user == "cy"
