"""Products bought on the same orders, and what to offer customers because of it.

Only products on at least one order in a hundred can be in a pair that is. There are at most a
hundred times as many of them as an order has products on average, however many orders there
are, so their list can go to every task. Pairs are counted as a matrix product: orders times
products, transposed times itself. No row is ever made for a pair on an order, so a wholesale
order with thousands of products costs no more than its row of the matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEANING_CTES_SQL
from tillroll.plans.storage import materialize

LEAST_PERCENT = 1
OFFERS = 5

_ROWS = 2048
_TILE = 1024
_TILES_HELD = 16


def order_products(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each order's distinct merchandise codes. Shipping, fees and lines without an invoice don't count."""
    goods = catalog.where("line_kind = 'merchandise'").select("StockCode")
    return clean.where("InvoiceNo is not null").join(goods, "StockCode", "left_semi").groupBy("InvoiceNo").agg(
        F.collect_set("StockCode").alias("codes")
    )


def pair_counter(products: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that counts pairs of ``products`` over lists of codes."""
    def rows(held: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        names = pa.array(products, pa.string())
        for (i, j), counts in held.items():
            a, b = np.nonzero(np.triu(counts, 1) if i == j else counts)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(a + i)), names.take(pa.array(b + j)), pa.array(counts[a, b])], ["a", "b", "n"])
        held.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                codes = batch.column(0).slice(at, _ROWS)
                order = np.repeat(np.arange(len(codes)), pc.list_value_length(codes).to_numpy())
                product = pc.index_in(codes.flatten(), value_set=pa.array(products, pa.string())).fill_null(-1).to_numpy()
                holds = np.zeros((len(codes), len(products)), np.float32)
                holds[order[product >= 0], product[product >= 0]] = 1
                for i in range(0, len(products), _TILE):
                    for j in range(i, len(products), _TILE):
                        more = (holds[:, i : i + _TILE].T @ holds[:, j : j + _TILE]).astype(np.int64)
                        held[i, j] = held[i, j] + more if (i, j) in held else more
                        if len(held) > _TILES_HELD:
                            yield from rows(held)
        yield from rows(held)

    return count


def frequently_bought_together(clean: DataFrame, catalog: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Ordered pairs of different products that ``least_percent`` of all orders hold together.

    support is the percentage of all orders with both products, confidence that of the orders
    with ``StockCode``, and lift how many times likelier than by chance ``companion`` is there.
    """
    orders = materialize(order_products(clean, catalog), "order-products")
    n = orders.count()
    counts = orders.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("n")).where(F.col("n") * 100 >= least_percent * n)
    frequent = materialize(counts, "frequent-products")
    products = sorted(r[0] for r in frequent.select("code").toLocalIterator())
    pairs = (
        orders.select("codes").mapInArrow(pair_counter(products), "a string, b string, n bigint")
        .groupBy("a", "b").agg(F.sum("n").alias("both")).where(F.col("both") * 100 >= least_percent * n)
    )
    ways = pairs.select("both", F.inline(F.array(
        F.struct(F.col("a").alias("StockCode"), F.col("b").alias("companion")), F.struct(F.col("b").alias("StockCode"), F.col("a").alias("companion"))
    )))
    own = frequent.select(F.col("code").alias("StockCode"), F.col("n").alias("own"))
    other = frequent.select(F.col("code").alias("companion"), F.col("n").alias("other"))
    both = F.col("both").cast("double")
    return ways.join(own, "StockCode").join(other, "companion").select(
        "StockCode", "companion", F.col("both").alias("orders_together"), (both * 100 / F.lit(n)).alias("support"),
        (both * 100 / F.col("own")).alias("confidence"),
        (both * F.lit(n) / (F.col("own").cast("double") * F.col("other"))).alias("lift"),  # the same in both directions
    )


def next_product_offers(clean: DataFrame, links: DataFrame, offers: int = OFFERS) -> DataFrame:
    """Up to ``offers`` products for each registered customer that go with what they have bought.

    ``links`` is the written result of ``frequently_bought_together``. A product scores the highest
    confidence of a link from a bought code to it (``based_on``); bought products are never offered.
    Only codes that have links matter, so a customer's list stays short whatever they buy.
    """
    linked = links.select("StockCode").distinct()
    bought = clean.where("CustomerType = 'Registered'").join(linked, "StockCode", "left_semi").groupBy("CustomerID").agg(
        F.collect_set("StockCode").alias("codes")
    )
    best = (
        bought.select("CustomerID", "codes", F.explode("codes").alias("StockCode")).join(links, "StockCode")
        .where(~F.array_contains("codes", F.col("companion")))
        .groupBy("CustomerID", "companion").agg(F.min(F.struct((-F.col("confidence")).alias("low"), "StockCode")).alias("best"))
        .select("CustomerID", F.col("companion").alias("StockCode"), F.col("best.StockCode").alias("based_on"), (-F.col("best.low")).alias("score"))
    )
    place = F.row_number().over(Window.partitionBy("CustomerID").orderBy(F.desc("score"), "StockCode"))
    return best.withColumn("offer_rank", place).where(F.col("offer_rank") <= offers).select(
        "CustomerID", "offer_rank", "StockCode", "based_on", "score"
    )


# Reference SQL (DuckDB), on top of the cleaning chain. It pairs all products of every order.
BASKET_CTES_SQL = CLEANING_CTES_SQL + """
, items AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM sales_clean
  WHERE InvoiceNo IS NOT NULL AND StockCode IN (SELECT StockCode FROM stock_codes WHERE line_kind = 'merchandise')
), sizes AS (SELECT StockCode, count(*) AS n FROM items GROUP BY StockCode
), total AS (SELECT count(DISTINCT InvoiceNo) AS orders FROM items
), bought_together AS (
  SELECT a.StockCode, b.StockCode AS companion, count(*) AS orders_together
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY 1, 2
), frequently_bought_together AS (
  SELECT t.StockCode, t.companion, orders_together, 100.0::DOUBLE * orders_together / orders AS support,
    100.0::DOUBLE * orders_together / a.n AS confidence,
    (100.0::DOUBLE * orders_together / a.n) / (100.0::DOUBLE * b.n / orders) AS lift
  FROM bought_together t JOIN sizes a ON a.StockCode = t.StockCode JOIN sizes b ON b.StockCode = t.companion CROSS JOIN total
  WHERE 100 * orders_together >= orders
)
"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = BASKET_CTES_SQL + "SELECT * FROM frequently_bought_together"

NEXT_PRODUCT_OFFERS_SQL = BASKET_CTES_SQL + """
, bought AS (SELECT DISTINCT CustomerID, StockCode FROM sales_clean WHERE CustomerType = 'Registered'
), candidates AS (
  SELECT b.CustomerID, t.companion AS StockCode, b.StockCode AS based_on, t.confidence AS score
  FROM bought b JOIN frequently_bought_together t ON t.StockCode = b.StockCode
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.CustomerID = b.CustomerID AND o.StockCode = t.companion)
  QUALIFY row_number() OVER (PARTITION BY b.CustomerID, t.companion ORDER BY t.confidence DESC, b.StockCode) = 1
)
SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, StockCode) AS INTEGER) AS offer_rank,
  StockCode, based_on, score
FROM candidates QUALIFY offer_rank <= 5
"""
