"""Profile histories and double registrations, against plain replays and comparisons of all pairs."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from ledgerlens import schemas
from ledgerlens.functions.text import WS_CHARS
from ledgerlens.jobs import customers, loading
from ledgerlens.plans import duplicates
from ledgerlens.plans.loading import user_feed_checked
from ledgerlens.sources.store import TableStore

PROFILE = ("first_name", "last_name", "user_age", "user_income", "occupation", "city")


def plain(value):
    return (value.strip(WS_CHARS).lower() or None) if isinstance(value, str) else value


def replayed(users, user_feed):
    """Versions per user, from applying one request after the other."""
    versions = defaultdict(list)
    for u in users.collect():
        versions[u["user_id"]].append([tuple(u[c] for c in PROFILE), None, None])
    requests = [(r["received_at"], 0, tuple((r[c] is not None, r[c] or "") for c in PROFILE), r["user_id"],
                 (r["first_name"], r["last_name"], r["__age"], r["__income"], r["occupation"], r["city"]))
                for r in user_feed_checked(user_feed).collect() if not r["violations"]]
    requests += [(r["received_at"], 1, (), r["user_id"], None)
                 for r in user_feed.where("request_type = 'close' AND user_id IS NOT NULL").collect()]
    for time, _, _, user, values in sorted(requests, key=lambda r: r[:3]):
        mine = versions[user]
        current = mine[-1] if mine and not (mine[-1][2] is not None) else None
        if values is not None and current and [*map(plain, current[0])] == [*map(plain, values)]:
            continue
        if current:
            current[2] = time
        if values is not None:
            mine.append([values, time, None])
    return versions


def test_history_equals_a_replay_of_the_requests(spark, small_dir):
    users, user_feed = loading.store_of(spark, small_dir)[0], loading.feeds_of(spark, small_dir)[0]
    want = {(user, n, *values, start, end) for user, versions in replayed(users, user_feed).items()
            for n, (values, start, end) in enumerate(versions, 1)}
    got = [tuple(r) for r in customers.user_history(spark, small_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert any(r[1] > 1 for r in got) and any(r[-1] for r in got)


def test_loading_a_feed_again_leaves_history_and_quarantine_alone(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.replace("users", loading.store_of(spark, small_dir)[0])
    states = []
    for _ in range(2):
        customers.run_update_history(spark, small_dir, store)
        states.append([Counter(map(str, store.read(name).collect())) for name in ("user_history", "quarantine")])
    assert states[0] == states[1] and all(states[0])


def test_transactions_get_the_profile_of_their_moment(spark, small_dir):
    users, (user_feed, txn_feed) = loading.store_of(spark, small_dir)[0], loading.feeds_of(spark, small_dir)
    versions = replayed(users, user_feed)
    want = Counter()
    for t in txn_feed.collect():
        at, found = t["txn_timestamp"], (None,) * 4
        for n, (values, start, end) in enumerate(versions.get(t["user_id"], []), 1):
            if at and (start is None or start <= at) and (end is None or end > at):
                found = (n, values[2], values[3], values[4])
        want[(t["txn_id"], t["user_id"], t["txn_amount"], at, *found)] += 1
    got = Counter(tuple(r) for r in customers.profile_at_transaction(spark, small_dir).collect())
    assert got == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_customers_are_all_pairs_within_two_edits(spark):
    # Names made up for this test.
    names = ["Zoë Li", "zoe li", "Zo Eli", " ZOË ", "Li", "Anna-Maria van der Berg", "Ana-Marie van der Berg", "Anna Maria vander Berg",
             "O'Neil Bo", "ONeil Bo", "Oneil Bob", "Neil Bo", "Bo Neil", "Åsa Öst", "Asa Ost", "Asa Öst", "sa Ost", "A B", "B A", "A"]
    people = [(f"U{i:02}", *(name.split(" ", 1) + [""])[:2], 40 + i % 3 if i % 9 else None) for i, name in enumerate(names * 3)]
    frame = spark.createDataFrame(people, "user_id string, first_name string, last_name string, user_age int")
    old, new = frame.where("user_id < 'U40'"), frame.where("user_id >= 'U40'")
    want = set()
    for a, b in combinations(people, 2):
        d = edits(*[f"{p[1].strip()} {p[2].strip()}".lower() for p in (a, b)])
        if d <= 2 and a[3] and b[3] and abs(a[3] - b[3]) <= 1:
            want.add((a[0], b[0], d, b[0] >= "U40"))
    got = [tuple(r) for r in duplicates.similar_customers(old, new).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_keys_of_names_are_not_broadcast(spark, scratch):
    # A few names look small enough to broadcast, but each of them becomes hundreds of keys.
    spark.createDataFrame([("zoe li",), ("zoe lee",), ("bo neil",)], "name string").write.parquet(f"{scratch}/names")
    found = duplicates.similar_names(spark.read.parquet(f"{scratch}/names"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("zoe lee", "zoe li", 2)]


def test_no_customers_have_no_duplicates(spark):
    none = spark.createDataFrame([], schemas.USERS)
    assert duplicates.similar_customers(none, none).isEmpty()
