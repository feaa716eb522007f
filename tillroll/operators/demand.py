"""Demand per product for the coming months, from its recent sales and the shop's season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AHEAD = 3


def product_months(clean: DataFrame) -> DataFrame:
    """Units sold per product and month, months being numbered through the years."""
    return clean.groupBy("StockCode", (F.col("Year") * 12 + F.col("Month") - 1).alias("month")).agg(F.sum("Quantity").alias("units"))


def product_demand_forecast(months: DataFrame, catalog: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Expected units of every merchandise product in each of the ``ahead`` months after the last one.

    The last ``ahead`` months are forecast too, only from the months before them, next to what
    was really sold, so that the error can be judged. ``months`` is the result of
    ``product_months``, best a written table, as it is read several times.

    A single product's month is mostly chance. So a product's units of the last twelve months
    are spread over the year as all merchandise sold: a coming month gets the share that the
    same month had a year earlier, times the growth of the last six months over the same six a
    year before. With less than a year of sales, all months weigh the same; with less than
    eighteen months, no growth is assumed.
    """
    goods = months.join(catalog.where("line_kind = 'merchandise'").select("StockCode"), "StockCode")
    last = F.broadcast(months.agg(F.max("month").alias("last")))  # one row
    known = (
        goods.crossJoin(last).withColumn("start", F.explode(F.array(F.col("last") + 1 - ahead, F.col("last") + 1)))
        .where("month < start").withColumn("ago", F.col("start") - F.col("month"))
    )
    recent = F.coalesce(F.sum(F.when(F.col("ago") <= 12, F.col("units"))), F.lit(0.0))
    products = known.groupBy("start", "StockCode").agg(recent.alias("year_units"))
    season = (
        known.where("ago <= 18").groupBy("start", "ago").agg(F.sum("units").alias("sold"))
        .groupBy("start").agg(F.map_from_entries(F.collect_list(F.struct("ago", "sold"))).alias("sold"))
    )

    def sold(first: int, last: int) -> Column:
        """All units of the months that lie ``first`` to ``last`` months back."""
        return F.aggregate(
            F.sequence(F.lit(first), F.lit(last)), F.lit(0.0), lambda total, ago: total + F.coalesce(F.try_element_at("sold", ago), F.lit(0.0))
        )

    history = F.array_max(F.map_keys("sold"))
    growth = F.when((history >= 18) & (sold(13, 18) > 0), sold(1, 6) / sold(13, 18)).otherwise(1.0)
    same_month = F.coalesce(F.try_element_at("sold", 12 - F.pmod(F.col("step"), F.lit(12))), F.lit(0.0))
    share = F.when(history >= 12, growth * same_month / F.nullif(sold(1, 12), F.lit(0.0))).otherwise(1 / history)
    shares = season.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(ahead - 1)))).select(
        "start", (F.col("start") + F.col("step")).alias("month"), share.alias("share")
    )
    expected = products.join(shares, "start", "left").withColumn("expected_units", F.col("year_units") * F.coalesce("share", F.lit(0.0)))
    tested = F.when(F.col("month") <= F.col("last"), F.coalesce("units", F.lit(0.0)))
    return expected.join(months, ["StockCode", "month"], "left").crossJoin(last).select(
        "StockCode", F.floor(F.col("month") / 12).cast("int").alias("Year"), (F.col("month") % 12 + 1).cast("int").alias("Month"),
        "expected_units", tested.alias("units_sold"),
    )
