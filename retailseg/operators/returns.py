"""Settling returned goods against the purchases they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailseg.functions import parsing as P
from retailseg.operators import cleaning as C
from retailseg.session import materialize

COLUMNS = ["CustomerID", "InvoiceNo", "InvoiceDate", "StockCode", "Quantity", "UnitPrice"]
PRODUCT = ["CustomerID", "StockCode"]
DAY = [*PRODUCT, "day"]
UNITS = "decimal(38,4)"


def settle_returns(typed: DataFrame) -> DataFrame:
    """Each clean purchase with the units that its customer later gave back, and what was paid for the rest.

    A cancelled line with a negative quantity takes its units from the customer's latest purchases of the
    product that have some left; of purchases made at one time, from the highest invoice number, price and
    quantity first. Units without a purchase are ignored. Purchases without a stock code stay as they are.

    Purchases pile up and returns take from the top. So the units left of a purchase are those that lie below
    the lowest level which the pile reaches after it. Levels are summed within each day and then over the days,
    so that a product bought very often by one customer is spread over many tasks. Only products that the
    customer gave back at some time have a pile; other purchases stay as they are.
    """
    lines = typed.withColumn("StockCode", F.upper(F.trim("StockCode")))
    returned = P.is_cancellation("InvoiceNo") & F.col("InvoiceDate").isNotNull() & F.col("CustomerID").isNotNull() & (F.col("Quantity") < 0)
    returned &= F.coalesce(F.col("StockCode") != "", F.lit(False))
    given_back = lines.where(returned).select(*PRODUCT).distinct()
    lines = lines.where(C.valid_condition() | returned).select(*COLUMNS)
    untouched = lines.join(given_back, PRODUCT, "left_anti")
    moves = materialize(lines.join(given_back, PRODUCT, "left_semi")).withColumn("day", F.to_date("InvoiceDate"))

    order = ["InvoiceDate", F.col("Quantity") < 0, "InvoiceNo", "UnitPrice", "Quantity"]
    so_far = Window.partitionBy(*DAY).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    moves = moves.withColumn("sum", F.sum("Quantity").over(so_far).cast(UNITS)).withColumn("lowest_sum", F.min("sum").over(so_far))
    days = moves.groupBy(*DAY).agg(F.sum("Quantity").cast(UNITS).alias("net"), F.min("sum").alias("low"))
    earlier = Window.partitionBy(*PRODUCT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("start", F.coalesce(F.sum("net").over(earlier), F.lit(0)).cast(UNITS))
    days = days.withColumn("floor", F.least(F.lit(0).cast(UNITS), F.min(F.col("start") + F.col("low")).over(earlier)))

    # A pile can't sink below nothing: what the sums fell below 0 so far is added back.
    moves = moves.join(days.select(*DAY, "start", "floor"), DAY)
    level = F.col("start") + F.col("sum") - F.least("floor", F.col("start") + F.col("lowest_sum"))
    moves = moves.withColumn("level", level.cast(UNITS))
    later = Window.partitionBy(*PRODUCT).orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    lowest = moves.groupBy(*DAY).agg(F.min("level").alias("low")).withColumn("low_later", F.min("low").over(later))
    same_day = Window.partitionBy(*DAY).orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    moves = moves.withColumn("low_today", F.min("level").over(same_day)).join(lowest.select(*DAY, "low_later"), DAY)
    taken = F.least("Quantity", F.col("level") - F.least("low_today", "low_later"))
    settled = moves.where("Quantity > 0").select(*COLUMNS, taken.cast(P.MONEY).alias("returned"))

    untouched = untouched.select(*COLUMNS, F.lit(0).cast(P.MONEY).alias("returned"))
    kept = (F.col("Quantity") - F.col("returned")).cast(P.MONEY)
    return settled.unionByName(untouched).withColumn("NetTotal", (kept * F.col("UnitPrice")).cast(P.LINE_TOTAL))
