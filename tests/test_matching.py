"""As-of joins, mistyped logins, streets in free text and conflict groups against plain versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from billshift.operators.checks import ip_conflicts, mac_conflicts
from billshift.operators.accounts import duplicate_logins
from billshift.operators.conflict_groups import connected
from billshift.operators.near_matches import misspelt_login_matches, registration_street_matches
from billshift.operators.tariffs import current_tariff
from billshift.operators.timeline import as_of_join, tariff_at_each_payment
from billshift.plans.matching import load_conflict_groups_job, misspelt_login_matches_job


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("days", [1, 30, 10_000])
def test_as_of_join_over_range_borders(spark, days):
    # Key 1 is hot, key 2 has no state, a null key matches nothing; one row comes twice.
    at = [(1, day(i)) for i in range(0, 200, 3)] + [(2, day(5)), (None, day(5)), (1, None), (1, day(30)), (1, day(30))]
    states = [(1, day(10), 1, "a"), (1, day(10), 2, "b"), (1, day(30), 3, "c"), (1, day(150), 4, "d"), (3, day(1), 5, "e"), (None, day(1), 6, "f")]
    events = spark.createDataFrame(at, "key long, at timestamp")
    known = spark.createDataFrame(states, "key long, since timestamp, id long, name string")
    got = as_of_join(events, known, "key", "at", "since", ["name"], -F.col("id"), days)

    def expected(key, time):
        earlier = [(since, -i, name) for k, since, i, name in states if k is not None and k == key and time and since < time]
        return max(earlier)[2] if earlier else None

    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((k, t, expected(k, t))) for k, t in at)
    assert as_of_join(events.limit(0), known, "key", "at", "since", ["name"], -F.col("id")).count() == 0


def test_tariff_at_an_instant_is_the_current_one(spark, base):
    users, history, tariffs = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("users", "tariff_log", "plans2"))
    as_of = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    ledger = users.select("id", F.col("id").alias("mid"), F.lit(1).cast("decimal(20,6)").alias("cash"), F.lit(int(as_of.timestamp())).alias("time"))
    got = {(r.id, r.tp_id, r.since) for r in tariff_at_each_payment(ledger, history, tariffs).collect() if r.tp_id is not None}
    assert got == {(r.id, r.tp_id, r.since) for r in current_tariff(users, history, tariffs, as_of).collect()}


def edits(a: str, b: str) -> int:
    """0, 1 or 2 (two or more) edits."""
    if a == b:
        return 0
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest_a, rest_b = a[head:], b[head:]
    return 1 if rest_a[1:] == rest_b[1:] or rest_a[1:] == rest_b or rest_a == rest_b[1:] else 2


def test_misspelt_logins_equal_all_pairs(spark, base):
    names = [(r.id, re.sub(r"\s", "", r.name)) for r in spark.read.parquet(f"{base}/users.parquet").collect() if r.name not in (None, "", "0") and re.sub(r"\s", "", r.name)]
    targets = [(r.uid, r.id) for r in spark.read.parquet(f"{base}/target_users.parquet").collect()]
    taken, held = {t for _, t in targets}, {n for _, n in names}
    left, right = [x for x in names if x[1] not in taken], [x for x in targets if x[1] not in held]
    expected = {(i, u, n, t, e) for i, n in left for u, t in right if abs(len(n) - len(t)) < 2 and (e := edits(n.lower(), t.lower())) < 2}
    assert sorted(map(tuple, misspelt_login_matches_job(spark, base).collect())) == sorted(expected)


def test_one_typing_error(spark):
    # Made-up logins: a Cyrillic letter, a swap (two edits), a shared login, one that is settled.
    users = spark.createDataFrame([(1, "anna"), (2, "аnna"), (3, "Bob1"), (4, "bob 1"), (5, "carl"), (6, "dora"), (7, "x"), (8, None), (9, "0")], "id long, name string")
    targets = spark.createDataFrame([(10, "anna"), (11, "ann"), (12, "bOb1"), (13, "cral"), (14, "dora2"), (15, ""), (16, "xy")], "uid long, id string")
    got = {(r.id, r.uid, r.edits) for r in misspelt_login_matches(users, targets).collect()}
    assert got == {(3, 12, 0), (4, 12, 0), (6, 14, 1), (7, 16, 1)}


def test_best_fitting_streets(spark):
    streets = spark.createDataFrame([(1, "вул. Садова"), (2, "м. Ясногір вул. Садова"), (3, "Ясногір,вул.САДОВА"), (4, "вул."), (5, "пров. Довгий Яр")], "street long, name_street string")
    texts = {1: "м. Ясногір, вул. Садова, 19", 2: "садова 5", 3: "Яр Довгий", 4: "Яр", 5: "", 6: "вул"}
    eav = spark.createDataFrame([(i, i, 17, t) for i, t in texts.items()] + [(0, 2, 17, "Яр Довгий"), (9, 9, 1, "садова")], "line_id long, parent_id long, dopfield_id int, field_value string")
    got = {r.parent_id: (r.address, r.street_ids) for r in registration_street_matches(eav, streets).collect()}
    assert got == {1: (texts[1], [2, 3]), 2: (texts[2], [1]), 3: (texts[3], [5]), 4: (texts[4], []), 5: (texts[5], []), 6: (texts[6], [])}


def groups_of(lists) -> dict:
    label: dict = {}
    for members in lists:
        merged = set(members).union(*(label[m] for m in members if m in label))
        for m in merged:
            label[m] = merged
    return {m: min(group) for m, group in label.items()}


def test_conflict_groups_join_all_conflicts(spark, base):
    users, eav = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("users", "dopvalues"))
    known = {r.id for r in users.select("id").collect()}
    lists = [r.ids for r in duplicate_logins(users).collect()] + [r.ids for r in ip_conflicts(users).collect()]
    lists += [shared for r in mac_conflicts(eav).collect() if len(shared := [o for o in r.owners if o in known]) > 1]
    group, size = groups_of(lists), defaultdict(int)
    for g in group.values():
        size[g] += 1
    got = load_conflict_groups_job(spark, base).collect()
    assert sorted(map(tuple, got)) == sorted((i, g, size[g]) for i, g in group.items())


def test_long_chains_and_hubs_are_connected(spark):
    links = [(i, i + 1) for i in range(1, 70)] + [(500, i) for i in range(200, 260)] + [(900, 901), (901, 900), (950, 950), (300, 500)]
    got = dict(map(tuple, connected(spark.createDataFrame(links, "id long, other long")).collect()))
    assert got == groups_of(pair for pair in links if pair[0] != pair[1])
