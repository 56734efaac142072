"""Dashboard tables and figures: conformed customers and sales, slices, KPIs and charts.

The dashboard works on two tables kept apart: customers (one row per export
row) and sales (clean lines with revenue, month and segment). The sales
table is a left join of lines to customers on CustomerID. Spark broadcasts
the customer side only when its measured size is under the broadcast
threshold; otherwise it is a shuffle join, and adaptive execution splits
the partition of a customer holding a large share of the lines.

Every figure is a grouped aggregate whose partial results combine map-side,
and every all-slices figure is computed from one pre-aggregated table (by
country and segment) instead of one scan per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailseg.functions import aliases as A
from retailseg.functions import parsing as P

ALL = "All"
UNKNOWN = "Unknown"
ALL_CUSTOMERS = "All Customers"
REVENUE = "decimal(38,8)"


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def conform_customers(df: DataFrame) -> DataFrame:
    """Resolve id, R/F/M and segment headers; R/F/M become numbers (bad text null).

    Output: CustomerID, RecencyDays, Frequency, Monetary (double), country,
    cluster, segment_name (when the table has them). A missing id or R/F/M
    column fails with an error naming it.
    """
    found = A.require_headers(df.columns, A.CUSTOMER_ALIASES, "customer table")
    seg = A.find_header(df.columns, A.SEGMENT_ALIASES)
    cols = [
        P.to_customer_id(_q(found["CustomerID"]).cast("string")).alias("CustomerID"),
        P.to_double_number(_q(found["RecencyDays"]).cast("string")).alias("RecencyDays"),
        P.to_double_number(_q(found["Frequency"]).cast("string")).alias("Frequency"),
        P.to_double_number(_q(found["Monetary"]).cast("string")).alias("Monetary"),
    ]
    country = A.find_header(df.columns, ("country",))
    if country is not None:
        cols.append(_q(country).cast("string").alias("country"))
    cluster = A.find_header(df.columns, A.CLUSTER_ALIASES)
    if cluster is not None:
        cols.append(_q(cluster).cast("int").alias("cluster"))
    if seg is not None:
        cols.append(_q(seg).cast("string").alias("segment_name"))
    return df.select(*cols)


def default_segment_label(df: DataFrame) -> Column:
    """The segment label rule for this table's schema (chosen per table, not per row).

    A segment column gives its value; else a cluster column gives
    'Cluster <n>'; else every row is 'All Customers'.
    """
    seg = A.find_header(df.columns, A.SEGMENT_ALIASES)
    if seg is not None:
        return _q(seg).cast("string")
    cluster = A.find_header(df.columns, A.CLUSTER_ALIASES)
    if cluster is not None:
        n = _q(cluster).cast("decimal(38,10)")
        whole = F.when(n == F.floor(n), F.floor(n).cast("bigint").cast("string")).otherwise(
            F.regexp_replace(n.cast("string"), r"0+$", "")
        )
        return F.concat(F.lit("Cluster "), whole)
    return F.lit(ALL_CUSTOMERS)


def with_default_segment(df: DataFrame) -> DataFrame:
    """Add segment_name by :func:`default_segment_label`."""
    return df.withColumn("segment_name", default_segment_label(df))


def conform_sales(df: DataFrame) -> DataFrame:
    """Resolve customer, date, country and revenue of a sales table.

    TotalPrice is a TotalPrice column, else quantity × UnitPrice, else a
    Sales / Revenue / Amount / Total column; unparsable gives 0. Rows with
    no parsable date are dropped; Country is 'All' when absent. No revenue
    source fails.
    """
    found = A.require_headers(df.columns, A.SALES_ALIASES, "sales table")
    total = A.find_header(df.columns, ("TotalPrice",))
    qty = A.find_header(df.columns, A.QUANTITY_ALIASES)
    price = A.find_header(df.columns, A.UNIT_PRICE_ALIASES)
    amount = A.find_header(df.columns, A.SALES_AMOUNT_ALIASES)
    if total is not None and total == "TotalPrice":
        rev = P.to_decimal(_q(total).cast("string"), REVENUE)
    elif qty is not None and price is not None:
        rev = P.to_decimal(_q(qty).cast("string")) * P.to_decimal(_q(price).cast("string"))
    elif amount is not None:
        rev = P.to_decimal(_q(amount).cast("string"), REVENUE)
    else:
        raise A.MissingColumnsError(
            f"sales table: no revenue column (TotalPrice, quantity and UnitPrice, or Sales/Revenue/Amount/Total); found {df.columns}"
        )
    date_col = _q(found["InvoiceDate"])
    date_type = dict(df.dtypes).get(found["InvoiceDate"], "string")
    date = date_col.cast("timestamp_ntz") if date_type.startswith("timestamp") else P.to_timestamp_ntz(date_col.cast("string"))
    country_h = A.find_header(df.columns, ("Country",))
    country = _q(country_h).cast("string") if country_h is not None else F.lit(ALL)
    out = df.select(
        P.to_customer_id(_q(found["CustomerID"]).cast("string")).alias("CustomerID"),
        date.alias("InvoiceDate"),
        country.alias("Country"),
        F.coalesce(rev.cast(REVENUE), F.lit(0).cast(REVENUE)).alias("TotalPrice"),
    )
    return P.computed_once(out, "InvoiceDate").filter(F.col("InvoiceDate").isNotNull())


def attach_segments(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of sales lines to customers; no match or a null segment gives 'Unknown'.

    A customer listed twice doubles its lines, as a plain join does.
    """
    right = customers.select(F.col("CustomerID").alias("_cid"), F.col("segment_name").alias("_seg"))
    joined = sales.join(right, sales["CustomerID"].eqNullSafe(right["_cid"]), "left")
    return joined.select(*sales.columns, F.coalesce(F.col("_seg"), F.lit(UNKNOWN)).alias("segment_name"))


def month_of(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date (no zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")


def dashboard_sales(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales table of the dashboard from clean lines and conformed customers."""
    lines = clean.select(
        "CustomerID", "InvoiceDate", "Country", (F.col("Quantity") * F.col("UnitPrice")).cast("decimal(37,8)").alias("TotalPrice")
    )
    return attach_segments(lines, customers).withColumn("Month", month_of("InvoiceDate"))


def slice_view(customers: DataFrame, sales: DataFrame, country: str = ALL, segment: str = ALL) -> tuple[DataFrame, DataFrame]:
    """Equality filters, 'All' disabling each; the country filters sales only."""
    if segment != ALL:
        customers = customers.filter(F.col("segment_name") == segment)
        sales = sales.filter(F.col("segment_name") == segment)
    if country != ALL:
        sales = sales.filter(F.col("Country") == country)
    return customers, sales


def slice_view_multi(
    customers: DataFrame, sales: DataFrame, countries: Sequence[str] = (), segments: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Set filters (empty disables); with countries, customers must have a kept sale.

    The customer restriction is a left-semi join on CustomerID against the
    kept sales.
    """
    if segments:
        customers = customers.filter(F.col("segment_name").isin(*segments))
        sales = sales.filter(F.col("segment_name").isin(*segments))
    if countries:
        sales = sales.filter(F.col("Country").isin(*countries))
        buyers = sales.select("CustomerID")
        customers = customers.join(buyers, "CustomerID", "left_semi")
    return customers, sales


def view_rows(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers and sales of a slice as one table with a ``kind`` column."""
    c = customers.select(
        F.lit("customer").alias("kind"),
        "CustomerID",
        "segment_name",
        F.lit(None).cast("timestamp_ntz").alias("InvoiceDate"),
        F.lit(None).cast("string").alias("Country"),
        F.lit(None).cast("decimal(37,8)").alias("TotalPrice"),
    )
    s = sales.select(
        F.lit("sale").alias("kind"), "CustomerID", "segment_name", "InvoiceDate", "Country",
        F.col("TotalPrice").cast("decimal(37,8)"),
    )
    return c.unionByName(s)


def filter_options(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """'All' then sorted distinct non-null countries (of sales) and segments (of customers)."""

    def opts(df: DataFrame, col: str, dim: str) -> DataFrame:
        vals = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
        w = Window.orderBy("value")
        ranked = vals.select(F.lit(dim).alias("dimension"), F.row_number().over(w).cast("int").alias("position"), "value")
        head = df.sparkSession.createDataFrame([(dim, 0, ALL)], "dimension string, position int, value string")
        return head.unionByName(ranked)

    return opts(sales, "Country", "country").unionByName(opts(customers, "segment_name", "segment"))


def _customer_figures(customers: DataFrame) -> list[Column]:
    return [
        F.count_distinct("CustomerID").alias("customers"),
        F.avg("RecencyDays").alias("avg_recency"),
        F.avg("Frequency").alias("avg_frequency"),
        F.count(F.lit(1)).alias("_rows"),
    ]


def _zero_if_empty(rows: str, c: str) -> Column:
    return F.when(F.col(rows) == 0, F.lit(0.0)).otherwise(F.col(c))


def kpis(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """One row: distinct customers, mean recency and frequency, revenue (0 on empty)."""
    c = customers.agg(*_customer_figures(customers))
    s = sales.agg(F.coalesce(F.sum("TotalPrice"), F.lit(0)).cast(REVENUE).alias("revenue"))
    return c.crossJoin(s).select(
        "customers",
        _zero_if_empty("_rows", "avg_recency").alias("avg_recency"),
        _zero_if_empty("_rows", "avg_frequency").alias("avg_frequency"),
        "revenue",
    )


def kpis_from_monetary(customers: DataFrame) -> DataFrame:
    """KPIs with revenue as the sum of Monetary over customer rows (0 on empty)."""
    return customers.agg(*_customer_figures(customers), F.sum("Monetary").alias("_rev")).select(
        "customers",
        _zero_if_empty("_rows", "avg_recency").alias("avg_recency"),
        _zero_if_empty("_rows", "avg_frequency").alias("avg_frequency"),
        F.coalesce(F.col("_rev"), F.lit(0.0)).alias("revenue"),
    )


def customers_by_segment(customers: DataFrame) -> DataFrame:
    """Distinct customers per non-null segment, most first, ties by name."""
    per = (
        customers.filter(F.col("segment_name").isNotNull())
        .groupBy("segment_name")
        .agg(F.count_distinct("CustomerID").alias("customers"))
    )
    pos = F.row_number().over(Window.orderBy(F.desc("customers"), F.asc("segment_name")))
    return per.select(pos.cast("int").alias("position"), "segment_name", "customers")


def avg_monetary_by_segment(customers: DataFrame) -> DataFrame:
    """Mean Monetary and distinct customers per segment, highest mean first, nulls last."""
    per = (
        customers.filter(F.col("segment_name").isNotNull())
        .groupBy("segment_name")
        .agg(F.avg("Monetary").alias("avg_monetary"), F.count_distinct("CustomerID").alias("customers"))
    )
    pos = F.row_number().over(Window.orderBy(F.desc_nulls_last("avg_monetary"), F.asc("segment_name")))
    return per.select(pos.cast("int").alias("position"), "segment_name", "avg_monetary", "customers")


def monthly_revenue_by_segment(sales: DataFrame) -> DataFrame:
    """Exact revenue per (Month, segment) with at least one sale; no zero filling."""
    return sales.groupBy("Month", "segment_name").agg(F.sum("TotalPrice").cast(REVENUE).alias("revenue"))


def rfm_scatter_points(customers: DataFrame) -> DataFrame:
    """One point per customer row: recency, spend, frequency and segment."""
    return customers.select("CustomerID", "RecencyDays", "Monetary", "Frequency", "segment_name")


def monetary_box_stats(customers: DataFrame) -> DataFrame:
    """Per segment: n, min, quartiles, median and max of Monetary (exact, interpolated)."""
    from retailseg.functions import percentiles as PCT

    base = customers.filter(F.col("segment_name").isNotNull()).select("segment_name", "Monetary")
    counts = base.groupBy("segment_name").agg(
        F.count("Monetary").alias("n"), F.min("Monetary").alias("min"), F.max("Monetary").alias("max")
    )
    long = PCT.exact_percentiles(base, ["segment_name"], ["Monetary"], [0.25, 0.5, 0.75])
    q = PCT.wide(long, ["segment_name"], {("Monetary", 0): "q1", ("Monetary", 1): "median", ("Monetary", 2): "q3"})
    return counts.join(q, "segment_name", "left").select("segment_name", "n", "min", "q1", "median", "q3", "max")


def kpis_for_all_slices(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """KPIs for every pair of offered country and segment (both with 'All').

    Customer figures come from one aggregate per segment plus the overall
    row; revenue from one aggregate of sales by (country, segment) with
    grouping sets for the 'All' levels. The offered pairs are the product of
    the two option lists, which are distinct filter values, not data rows.
    """
    opts = filter_options(customers, sales)
    countries = opts.filter(F.col("dimension") == "country").select(F.col("value").alias("country"))
    segments = opts.filter(F.col("dimension") == "segment").select(F.col("value").alias("segment"))

    cust = (
        customers.filter(F.col("segment_name").isNotNull())
        .groupBy("segment_name")
        .agg(*_customer_figures(customers))
        .select(F.col("segment_name").alias("segment"), "customers", "avg_recency", "avg_frequency", "_rows")
        .unionByName(customers.agg(*_customer_figures(customers)).withColumn("segment", F.lit(ALL)))
    )
    per = sales.groupBy("Country", "segment_name").agg(F.sum("TotalPrice").alias("r"))
    per = per.persist()
    rev_all = (
        per.filter(F.col("Country").isNotNull() & F.col("segment_name").isNotNull())
        .select(F.col("Country").alias("country"), F.col("segment_name").alias("segment"), F.col("r").alias("revenue"))
        .unionByName(
            per.filter(F.col("Country").isNotNull()).groupBy(F.col("Country").alias("country"))
            .agg(F.sum("r").alias("revenue")).withColumn("segment", F.lit(ALL))
        )
        .unionByName(
            per.filter(F.col("segment_name").isNotNull()).groupBy(F.col("segment_name").alias("segment"))
            .agg(F.sum("r").alias("revenue")).withColumn("country", F.lit(ALL))
        )
        .unionByName(per.agg(F.sum("r").alias("revenue")).withColumn("country", F.lit(ALL)).withColumn("segment", F.lit(ALL)))
    )
    pairs = countries.crossJoin(F.broadcast(segments))
    out = pairs.join(cust, "segment", "left").join(rev_all, ["country", "segment"], "left")
    has_rows = F.coalesce(F.col("_rows"), F.lit(0)) > 0
    return out.select(
        "country",
        "segment",
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.when(has_rows, F.col("avg_recency")).otherwise(F.lit(0.0)).alias("avg_recency"),
        F.when(has_rows, F.col("avg_frequency")).otherwise(F.lit(0.0)).alias("avg_frequency"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
    )


def monthly_revenue_for_all_slices(sales: DataFrame) -> DataFrame:
    """Monthly revenue per segment under each offered country and under 'All'.

    One aggregate by (Country, Month, segment) and a rollup of it over the
    country; null countries count only under 'All', as the unfiltered view does.
    """
    per = sales.groupBy("Country", "Month", "segment_name").agg(F.sum("TotalPrice").alias("r"))
    by_country = per.filter(F.col("Country").isNotNull()).select(
        F.col("Country").alias("country"), "Month", "segment_name", F.col("r").alias("revenue")
    )
    overall = per.groupBy("Month", "segment_name").agg(F.sum("r").alias("revenue")).select(
        F.lit(ALL).alias("country"), "Month", "segment_name", "revenue"
    )
    out = by_country.unionByName(overall)
    return out.select("country", "Month", "segment_name", F.col("revenue").cast(REVENUE))
