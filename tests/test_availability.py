"""Stockouts, films rented together and running totals over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

from pyspark.sql import functions as F

from quarry.operators.ordering import running_total
from quarry.plans import availability


def hour(n: float | None) -> dt.datetime | None:
    return None if n is None else dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=n)


def tables(spark, inventory, rentals) -> SimpleNamespace:
    rows = [(i, copy, customer, hour(a), hour(b)) for i, (copy, customer, a, b) in enumerate(rentals)]
    return SimpleNamespace(
        inventory=spark.createDataFrame(inventory, "inventory_id long, film_id long, store_id long"),
        rental=spark.createDataFrame(
            rows, "rental_id long, inventory_id long, customer_id long, rental_date timestamp, return_date timestamp"))


def test_stockouts_join_overlapping_and_touching_rentals(spark):
    t = tables(spark, [(1, 7, 1), (2, 7, 1), (3, 8, 1), (4, 9, 1), (4, 9, 1)], [
        (1, 5, 0, 10), (1, 5, 2, 4),            # one copy, twice at once
        (2, 5, 3, 5), (2, 6, 5, 6),             # handed on at once: both are out from 3 to 6
        (2, 5, 8, 8.5), (1, 5, 20, 19),         # out again from 8 to 8.5; returned before it left
        (3, 5, 30, None), (3, 5, 60, None),     # never returned; the second starts after the end
        (4, 5, None, 3), (99, 5, 1, 2)])
    found = availability.film_stockouts(t, hour(50)).collect()
    assert sorted(map(tuple, found)) == [(7, 1, 2, 2, 3.5, 3.0), (8, 1, 1, 1, 20.0, 20.0)]


def test_a_customer_who_rented_everything_is_split(spark, monkeypatch):
    monkeypatch.setattr(availability, "FILMS_A_TASK", 4)
    chance = random.Random(2)
    inventory = [(i, i % 23, 1) for i in range(46)]
    rentals = [(i, 1, i, i + 1) for i in range(46)]
    rentals += [(chance.randrange(46), chance.choice([2, 3, 4, None]), k, None) for k in range(80)] + [(99, 2, 0, 1)]
    films: dict[int, set] = {}
    for copy, customer, *_ in rentals:
        if customer is not None and copy < 46:
            films.setdefault(copy % 23, set()).add(customer)
    want = []
    for film, customers in films.items():
        partners = sorted((-len(customers & others), other) for other, others in films.items() if other != film)
        want += [(film, place + 1, other, -both, -both / len(customers)) for place, (both, other) in enumerate(partners[:3]) if both]
    assert sorted(map(tuple, availability.films_rented_together(tables(spark, inventory, rentals), 3).collect())) == sorted(want)


def test_running_totals_continue_across_tasks(spark):
    rows = [(key, place, (place * 7 + key) % 5 - 2) for key, size in ((1, 3), (2, 900), (3, 40), (4, 1)) for place in range(size)]
    df = spark.createDataFrame(rows, "k long, place long, v long").orderBy(F.rand(1))
    total, want = {}, []
    for key, place, value in rows:
        total[key] = total.get(key, 0) + value
        want.append((key, place, value, total[key]))
    got = running_total(df.repartition(5), ["k"], "place", "v", "sum").select("k", "place", "v", "sum").collect()
    assert sorted(map(tuple, got)) == want


def test_streaks_and_their_gaps(spark):
    t = tables(spark, [(1, 7, 1), (2, 7, 2)], [(1, 5, 0, 1), (2, 5, 0, 1)])
    days = [(0, 1), (0, 1), (0, 2), (0, 6), (0, 7), (0, 9), (1, 3), (8, 1), (1, None)]
    t.payment = spark.createDataFrame([(r, hour(d and 24 * d)) for r, d in days], "rental_id long, payment_date timestamp")
    day = lambda n: dt.date(2024, 3, 1 + n)
    assert sorted(map(tuple, availability.payment_streaks(t).collect())) == [
        (1, day(1), day(2), 2, None, True), (1, day(6), day(7), 2, 3, False), (1, day(9), day(9), 1, 1, False),
        (2, day(3), day(3), 1, None, True)]
