"""Suggested items follow a customer's taste and leave out what they have bought."""

from __future__ import annotations

from datetime import datetime, timedelta

from parcelmart.operators.recommend import recommend_items


def _tables(spark, baskets):
    """Orders, lines and items made up for the test from (user, items, canceled), one order an hour."""
    start = datetime(2025, 1, 1)
    orders = [(n, user, start + timedelta(hours=n), start if canceled else None) for n, (user, _, canceled) in enumerate(baskets)]
    lines = [(n, item, 1, None, None) for n, (_, items, _) in enumerate(baskets) for item in items]
    named = sorted({(line[1], f"item {line[1]}") for line in lines if line[1] is not None})
    return (spark.createDataFrame(orders, "order_id long, user_id long, created_at timestamp_ntz, canceled_at timestamp_ntz"),
            spark.createDataFrame(lines, "order_id long, item_id long, item_quantity int, item_canceled_quantity int, item_replaced_id long"),
            spark.createDataFrame(named, "item_id long, item_title string"))


def test_suggestions_follow_taste_and_are_new(spark):
    # Even customers buy items 0 to 19, odd ones 100 to 119; each lacks a few of their kind.
    baskets = [(user, [100 * (user % 2) + (user * 7 + 3 * visit + i) % 20 for i in range(5)], False)
               for visit in range(4) for user in range(60)]
    baskets += [(1000, [5, 6], True), (None, [5], False), (1001, [*range(20), *range(100, 118)], False), (1002, [None], False)]
    found = recommend_items(*_tables(spark, baskets), k=3).collect()
    bought = {(user, item) for user, items, canceled in baskets if not canceled for item in items}
    by_user: dict[int, list] = {}
    for row in found:
        assert (row.user_id, row.item_id) not in bought and row.item_title == f"item {row.item_id}"
        by_user.setdefault(row.user_id, []).append(row)
    assert by_user.keys() == {*range(60), 1000, 1001, 1002}
    assert all(sorted(r.place for r in rows) == [*range(1, len(rows) + 1)] for rows in by_user.values())
    assert {r.item_id for r in by_user[1001]} == {118, 119}  # nothing else is left
    assert all(len(rows) == 3 for user, rows in by_user.items() if user != 1001)
    own = [r.item_id // 100 == user % 2 for user, rows in by_user.items() if user < 60 for r in rows]
    assert sum(own) >= 0.95 * len(own)
    assert all(r.score is None for user in (1000, 1002) for r in by_user[user])
    assert found[0].holdout_recall > found[0].popular_recall


def test_no_orders_give_no_suggestions(spark):
    orders, lines, items = _tables(spark, [(1, [1], False)])
    assert recommend_items(orders.limit(0), lines, items).count() == 0
