"""Frequent baskets and purchase sequences against direct counts."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from spokewise import schemas
from spokewise.operators import baskets, sequences
from spokewise.operators.baskets import frequent_baskets, order_baskets
from spokewise.operators.sequences import numbered_purchases, purchase_sequences
from spokewise.plans import analytics
from spokewise.sources import tables
from tests.conftest import data_dir

DAY = dt.datetime(2024, 1, 1)


def baskets_by_hand(rows, least=3, share=1e-4):
    orders = defaultdict(set)
    for r in rows:
        orders[r["order_id"], r["customer_id"], r["order_ts"]].add(r["product_id"])
    needed = max(least, math.ceil(len(orders) * share))
    counts = defaultdict(int)
    for held in orders.values():
        known = sorted(p for p in held if p is not None)
        for size in range(3, len(known) + 1):
            for basket in combinations(known, size):
                counts[basket] += 1
    return {b: n for b, n in counts.items() if n >= needed}


def sequences_by_hand(rows, least=3, share=1e-3):
    purchases = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r["order_ts"] is not None and r["customer_id"] is not None:
            purchases[r["customer_id"]][r["order_ts"]].add(r["product_id"])
    needed = max(least, math.ceil(len(purchases) * share))
    steps = {c: [sorted(p for p in bought[t] if p is not None) for t in sorted(bought)] for c, bought in purchases.items()}
    found, size, last = {}, 2, None
    while last is None or last:
        followers = defaultdict(set)
        for customer, bought in steps.items():
            for at in range(len(bought) - size + 1):
                for way in product(*bought[at : at + size]):
                    if last is None or (way[:-1] in last and way[1:] in last):
                        followers[way].add(customer)
        last = {way: len(who) for way, who in followers.items() if len(who) >= needed}
        found.update(last)
        size += 1
    return found


def made_up_lines(spark, seed):
    """Invented lines with long shared histories, nulls, copies and one busy customer."""
    rng = random.Random(seed)
    rows = []
    for order in range(400):
        customer = rng.choice(["1", "1", "", "01", None, *map(str, range(8))])
        ts = None if rng.random() < 0.05 else DAY + dt.timedelta(days=rng.randrange(60))
        for line in range(rng.randint(1, 6)):
            rows.append((str(len(rows)), order // 2, str(line), ts, customer, rng.choice(["a", "b", "10", "2", "02", "c", None]), 1))
    return spark.createDataFrame(rows + rows[:50], schemas.ORDER_LINES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patterns_of_the_tables(spark, folder):
    rows = tables.order_lines(spark, data_dir(folder)).collect()
    expected = baskets_by_hand(rows)
    assert {tuple(r["products"]): r["orders"] for r in analytics.frequent_baskets_job(spark, data_dir(folder)).collect()} == expected
    expected = sequences_by_hand(rows)
    assert expected
    assert {tuple(r["products"]): r["customers"] for r in analytics.purchase_sequences_job(spark, data_dir(folder)).collect()} == expected


def test_patterns_of_made_up_lines(spark):
    lines = made_up_lines(spark, 5)
    rows = lines.collect()
    found = frequent_baskets(order_baskets(lines)).collect()
    assert len(found) > 10 and {tuple(r["products"]): r["orders"] for r in found} == baskets_by_hand(rows)
    found = purchase_sequences(lines, least_customers=5).collect()
    assert max(len(r["products"]) for r in found) > 2
    assert {tuple(r["products"]): r["customers"] for r in found} == sequences_by_hand(rows, 5)


def test_tasks_grow_with_the_orders(spark, monkeypatch):
    monkeypatch.setattr(baskets, "ORDERS_PER_TASK", 10)
    lines = made_up_lines(spark, 6)
    found = frequent_baskets(order_baskets(lines))
    assert found.rdd.getNumPartitions() > 12
    assert {tuple(r["products"]): r["orders"] for r in found.collect()} == baskets_by_hand(lines.collect())


def test_only_baskets_with_frequent_pairs_are_mined(spark, monkeypatch):
    # Made-up orders: a-b-c recurs, all others hold at most two frequent pairs.
    held = ["abc", "cba", "abcx", "abd", "bce", "a", "", None, *(f"{i}{i + 1}{i + 2}" for i in range(3, 7))]
    orders = spark.createDataFrame([(None if h is None else list(h),) for h in held], "products array<string>")
    mined, stored = [], baskets.stored

    def counted(frame, label):
        table = stored(frame, label)
        if label == "likely_baskets":
            mined.append(table.count())
        return table

    monkeypatch.setattr(baskets, "stored", counted)
    for least in (3, 2, 1):
        counts = Counter(part for h in held for size in range(least, len(h or "") + 1) for part in combinations(sorted(h), size))
        # A fifth of all twelve orders, those without products too, is three orders.
        found = frequent_baskets(orders, least, 2, 0.2).collect()
        assert {tuple(r["products"]): r["orders"] for r in found} == {part: n for part, n in counts.items() if n >= 3}
    assert mined == [3, 5]


def test_customers_keep_their_number_across_parts(spark):
    lines = made_up_lines(spark, 7)
    dated = [r for r in lines.collect() if r["order_ts"] is not None and r["customer_id"] is not None]
    bought = sorted({(r["customer_id"], r["order_ts"]) for r in dated})
    customers = sorted({c for c, _ in bought})
    expected = {(bought.index((r["customer_id"], r["order_ts"])), customers.index(r["customer_id"]), r["product_id"]) for r in dated}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = numbered_purchases(lines).select("step", "customer", "product").collect()
    finally:
        spark.conf.unset(setting)
    numbers = sorted({r["customer"] for r in found})
    assert len(found) == len(expected)
    assert {(r["step"], numbers.index(r["customer"]), r["product"]) for r in found} == expected


def test_purchases_in_small_batches(spark):
    lines = made_up_lines(spark, 8)
    lines = lines.union(lines).union(lines)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, "2")
    try:
        purchases = numbered_purchases(lines).collect()
        found = purchase_sequences(lines, least_customers=5).collect()
    finally:
        spark.conf.unset(setting)
    firsts = {}
    for r in purchases:
        firsts[r["customer"]] = min(r["step"], firsts.get(r["customer"], r["step"]))
    assert all(customer == step for customer, step in firsts.items())
    assert sorted(r["customer"] for r in purchases if r["starts"]) == sorted(firsts)
    assert {tuple(r["products"]): r["customers"] for r in found} == sequences_by_hand(lines.collect(), 5)


def test_sequences_grow_only_into_frequent_ones(spark, monkeypatch):
    # Made-up histories: three customers follow a-b-c and three others c-d, but only one b-c-d.
    histories = ["abcd", "abc", "abc", "cd", "cd", "cd"]
    rows = [
        (f"{customer}-{day}", day, "1", DAY + dt.timedelta(days=day), str(customer), bought, 1)
        for customer, history in enumerate(histories)
        for day, bought in enumerate(history)
    ]
    places, stored = [], sequences.stored

    def counted(frame, label):
        table = stored(frame, label)
        if label == "sequence_places":
            places.append(table.count())
        return table

    monkeypatch.setattr(sequences, "stored", counted)
    found = purchase_sequences(spark.createDataFrame(rows, schemas.ORDER_LINES)).collect()
    assert {"".join(r["products"]): r["customers"] for r in found} == {"ab": 3, "bc": 3, "cd": 4, "abc": 3}
    # Pairs, then a-b-c three times and b-c-d once, then nothing: a-b-c-d would need b-c-d.
    assert places == [10, 4, 0]


def test_no_lines(spark):
    none = spark.createDataFrame([], schemas.ORDER_LINES)
    assert frequent_baskets(order_baskets(none)).count() == 0
    assert purchase_sequences(none).count() == 0
