"""Refund matching and product links on made-up lines, against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillroll.operators import baskets, refunds

START = dt.datetime(2023, 1, 1)
LINE = "InvoiceNo string, StockCode string, CustomerID string, Quantity double, UnitPrice double, InvoiceDate timestamp_ntz"


def test_refunds_of_one_very_large_customer(spark):
    """One customer has most sales and refunds of one product; units and minutes tie often."""
    pick = random.Random(3)

    def line(k: int, refund: bool) -> tuple:
        who = pick.choice(["50001"] * 8 + ["7", None])
        units = float(pick.choice([1, 1, 2, 3, 5, 8, 12.5, 40, 41, 400]))
        when = START + dt.timedelta(minutes=pick.randrange(900))
        return (f"{'C' if refund else ''}{k}" if k % 50 else None, "A", who, -units if refund else units, pick.choice([1.5, 1.5, 2.0]), when)

    sold, back = [line(k, False) for k in range(3000)], [line(k, True) for k in range(600)]
    odd = [("C1", "A", "7", None, 1.5, START), ("C2", "A", "7", -1.0, 0.0, START), ("C3", "A", "7", 2.0, 1.5, START)]
    clean = spark.createDataFrame(sold, LINE).withColumn("CustomerType", F.expr("if(CustomerID is null, 'Guest', 'Registered')"))
    cancelled = spark.createDataFrame(back + odd, LINE).withColumns({"Description": F.lit("x"), "Country": F.lit("y")})
    found = Counter((r.InvoiceNo, r.CustomerID, r.Quantity, r.UnitPrice, r.InvoiceDate, r.sale_date, r.sale_invoice) for r in
                    refunds.refund_matches(clean, cancelled).collect())
    want = Counter()
    for invoice, code, who, units, price, when in back:
        fits = [(s[5], s[0]) for s in sold if who and s[0] and s[2] == who and s[4] == price and s[5] <= when and s[3] >= -units]
        want[(invoice, who, units, price, when, *max(fits, default=(None, None)))] += 1
    assert found == want


def test_links_with_orders_of_thousands_of_products(spark):
    pick = random.Random(8)
    codes = [f"P{k:04}" for k in range(3000)]
    orders = {f"{k}": pick.sample(codes[:40], pick.randrange(1, 9)) for k in range(400)} | {"big": codes, "bigger": codes}
    lines = [(invoice, code, "Registered", invoice[0]) for invoice, own in orders.items() for code in own + own[:1]]
    lines += [(None, codes[0], "Registered", "1"), ("1", "SHIP", "Registered", "1"), ("1", None, "Guest", "GUEST")]
    clean = spark.createDataFrame(lines, "InvoiceNo string, StockCode string, CustomerType string, CustomerID string")
    catalog = spark.createDataFrame([(c, "merchandise") for c in codes] + [("SHIP", "shipping")], "StockCode string, line_kind string")

    n, own, both = len(orders), Counter(c for o in orders.values() for c in o), Counter()
    for order in orders.values():
        both.update(itertools.permutations([c for c in order if own[c] * 100 >= n], 2))
    want = {pair: k for pair, k in both.items() if k * 100 >= n}
    links = baskets.frequently_bought_together(clean, catalog).collect()
    assert {(r.StockCode, r.companion): r.orders_together for r in links} == want
    assert all(abs(r.lift - n * r.orders_together / own[r.StockCode] / own[r.companion]) < 1e-9 for r in links)

    bought, score = defaultdict(set), {(r.StockCode, r.companion): r.confidence for r in links}
    for _, code, kind, customer in lines:
        if kind == "Registered":
            bought[customer].add(code)
    offers = defaultdict(list)
    for r in sorted(baskets.next_product_offers(clean, spark.createDataFrame(links)).collect()):
        assert r.StockCode not in bought[r.CustomerID] and score[r.based_on, r.StockCode] == r.score
        offers[r.CustomerID].append((-r.score, r.StockCode))
    for customer, own_codes in bought.items():
        best = {b: max(s for (a, b2), s in score.items() if b2 == b and a in own_codes) for a, b in score if a in own_codes and b not in own_codes}
        assert offers[customer] == sorted((-s, b) for b, s in best.items())[:5]


def test_pair_counts_in_tiles(monkeypatch):
    import pyarrow as pa

    for name, value in {"_ROWS": 7, "_TILE": 3, "_TILES_HELD": 2}.items():
        monkeypatch.setattr(baskets, name, value)
    pick = random.Random(1)
    products, orders = list("abcdefghij"), [random.Random(k).sample("abcdefghijxyz", k % 9) for k in range(50)]
    batches = [pa.RecordBatch.from_arrays([pa.array(part, pa.list_(pa.string()))], ["codes"]) for part in (orders[:20], [], orders[20:])]
    found = Counter()
    for batch in baskets.pair_counter(products)(iter(batches)):
        for r in batch.to_pylist():
            found[r["a"], r["b"]] += r["n"]
    assert found == Counter(p for o in orders for p in itertools.combinations(sorted(set(o) & set(products)), 2))
