"""Reports on the star.

Each report is a function from :class:`~starmart.plans.star.Star` to a lazy
DataFrame. The pattern throughout: aggregate the fact on its own keys first
(map-side partial aggregation, so hot keys are pre-reduced), then join the
small aggregated result to the dimensions for names, then apply windows over
the aggregated rows only. Calendar parts of the order date are read from the
``yyyyMMdd`` key arithmetic, which is exact because every fact order date lies
in the calendar, and saves a join per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import date_of_key, mean_rounded, pct, round_to_double
from starmart.operators import with_running
from starmart.plans.star import Star

EN_DASH = "–"


def _year(key: str = "order_date_key") -> Column:
    return F.floor(F.col(key) / 10000).cast("int")


def _month(key: str = "order_date_key") -> Column:
    return (F.floor(F.col(key) / 100) % 100).cast("int")


def _quarter(key: str = "order_date_key") -> Column:
    return (F.floor((_month(key) - 1) / 3) + 1).cast("int")


def _dec22(c: Column) -> Column:
    return c.cast("decimal(22,2)")


def _supplier_names(star: Star) -> DataFrame:
    return star.dim_supplier.select("supplier_key", F.col("company_name").alias("supplier"),
                                    F.col("country").alias("supplier_country"))


def _growth(current: Column, prior: Column) -> Column:
    """(current − prior) / prior × 100 to 2 places; NULL when prior is NULL or 0."""
    return pct(current - prior, prior)


def _late(sla_days: int) -> Column:
    """A shipped line or order is late after its required date, or after
    order date + ``sla_days`` when it has none."""
    ship = date_of_key("shipped_date_key")
    deadline = F.coalesce(date_of_key("required_date_key"),
                          F.date_add(date_of_key("order_date_key"), sla_days))
    return ship > deadline


def _days_to_ship() -> Column:
    return F.datediff(date_of_key("shipped_date_key"), date_of_key("order_date_key"))


# ------------------------------------------------------------ supplier spend

def supplier_totals(star: Star) -> DataFrame:
    """Per supplier_key: net spend, distinct orders and lines."""
    return (star.fact_order_lines.groupBy("supplier_key")
            .agg(F.sum("net_amount").alias("total_net_spend"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.count(F.lit(1)).alias("line_item_count")))


def _suppliers_by_spend(star: Star) -> tuple[DataFrame, Column]:
    """Supplier totals with rank and running spend, and the spend of all suppliers."""
    ranked = with_running(supplier_totals(star), [F.col("total_net_spend").desc(), F.col("supplier_key")],
                          "rank", {"_running": "total_net_spend"})
    return ranked, ranked.select(F.max_by("_running", "rank")).scalar()


def supplier_spend(star: Star) -> DataFrame:
    """Net spend per supplier with its share and running share of all spend.

    The running share follows spend descending with ties by supplier_key,
    and uses unrounded spend, so the last row reaches 100.00.
    """
    ranked, total = _suppliers_by_spend(star)
    return (ranked.join(_supplier_names(star), "supplier_key")
            .select("supplier_key", "supplier", "supplier_country", "total_net_spend",
                    pct(F.col("total_net_spend"), total).alias("pct_of_total_spend"),
                    pct(F.col("_running"), total).alias("cumulative_pct"),
                    "order_count", "line_item_count")
            .orderBy(F.col("total_net_spend").desc(), "supplier_key")
            .drop("supplier_key"))


def pareto_suppliers(star: Star, share: float = 80.0) -> DataFrame:
    """The fewest top suppliers whose spend reaches ``share`` percent of the total."""
    ranked, total = _suppliers_by_spend(star)
    ranked = ranked.withColumn("_total", total)
    limit = F.lit(share).cast("decimal(20,6)")
    before = F.col("_running") - F.col("total_net_spend")
    keep = (F.col("_total") > 0) & (
        F.try_divide(before.cast("decimal(20,2)") * 100, F.col("_total").cast("decimal(20,2)"))
        < limit)
    names = star.dim_supplier.select("supplier_key", "supplier_id", F.col("company_name").alias("supplier"))
    return (ranked.where(keep).join(names, "supplier_key")
            .select(F.col("rank").cast("int").alias("rank"), "supplier_id", "supplier", "total_net_spend",
                    pct(F.col("_running"), F.col("_total")).alias("running_pct"))
            .orderBy("rank"))


# ------------------------------------------------------------ category trends

def category_qoq(star: Star) -> DataFrame:
    """Net spend and units per category and quarter, with growth on the previous
    quarter that had sales (gaps are not filled)."""
    pre = (star.fact_order_lines
           .groupBy("product_key", _year().alias("year"), _quarter().alias("quarter"))
           .agg(F.sum("net_amount").alias("net"), F.sum("quantity").alias("units")))
    by_cat = (pre.join(star.dim_product.select("product_key", "category_name"), "product_key")
              .groupBy("category_name", "year", "quarter")
              .agg(_dec22(F.sum("net")).alias("net_spend"),
                   F.sum("units").cast("long").alias("units_ordered")))
    w = Window.partitionBy("category_name").orderBy("year", "quarter")
    prior = F.lag("net_spend").over(w)
    return (by_cat
            .select("category_name", "year", "quarter",
                    F.concat(F.col("year").cast("string"), F.lit("-Q"),
                             F.col("quarter").cast("string")).alias("period"),
                    "net_spend", "units_ordered",
                    prior.alias("prior_quarter_spend"),
                    _growth(F.col("net_spend"), prior).alias("qoq_growth_pct"))
            .orderBy(F.col("category_name").asc_nulls_first(), "year", "quarter"))


def category_yoy(star: Star) -> DataFrame:
    """Net spend per category and year with growth over the previous year with sales."""
    pre = (star.fact_order_lines.groupBy("product_key", _year().alias("year"))
           .agg(F.sum("net_amount").alias("net"), F.sum("quantity").alias("units")))
    by_cat = (pre.join(star.dim_product.select("product_key", "category_name"), "product_key")
              .groupBy("category_name", "year")
              .agg(_dec22(F.sum("net")).alias("net_spend"),
                   F.sum("units").cast("long").alias("units")))
    prior = F.lag("net_spend").over(Window.partitionBy("category_name").orderBy("year"))
    return (by_cat.select("category_name", "year", "net_spend", "units",
                          prior.alias("prior_year_spend"),
                          _growth(F.col("net_spend"), prior).alias("yoy_growth_pct"))
            .orderBy(F.col("category_name").asc_nulls_first(), "year"))


def spend_rollup(star: Star) -> DataFrame:
    """Net spend and units by category within quarter, by quarter, by year and
    in total, in one result; ``level`` tells a rolled-up row from a NULL group."""
    pre = (star.fact_order_lines
           .groupBy("product_key", _year().alias("year"), _quarter().alias("quarter"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                F.sum("net_amount").alias("net")))
    labelled = pre.join(star.dim_product.select("product_key", "category_name"), "product_key")
    rolled = labelled.rollup("year", "quarter", "category_name").agg(
        F.grouping_id().alias("_gid"), F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"), _dec22(F.sum("net")).alias("net_spend"))
    level = (F.when(F.col("_gid") == 0, "category").when(F.col("_gid") == 1, "quarter")
             .when(F.col("_gid") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), "year", "quarter", "category_name", "lines",
                         "units", "net_spend")


def category_supplier_hhi(star: Star) -> DataFrame:
    """Herfindahl index of supplier spend shares within each category."""
    pre = (star.fact_order_lines.groupBy("product_key", "supplier_key")
           .agg(F.sum("net_amount").alias("net")))
    per_sup = (pre.join(star.dim_product.select("product_key", "category_name"), "product_key")
               .groupBy("category_name", "supplier_key").agg(F.sum("net").alias("net")))
    cat_total = F.sum("net").over(Window.partitionBy("category_name"))
    shares = per_sup.select("category_name", "net", cat_total.alias("_total"))
    share = F.when(F.col("_total") != 0,
                   F.col("net").cast("double") / F.col("_total").cast("double") * 100.0)
    return (shares.withColumn("_share", share)
            .groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("suppliers"), _dec22(F.sum("net")).alias("net_spend"),
                 F.max("_share").alias("top_supplier_share"),
                 F.sum(F.col("_share") * F.col("_share")).alias("hhi")))


# ------------------------------------------------------------ shipping

def supplier_ship_days(star: Star) -> DataFrame:
    """Mean, minimum and maximum days from order to shipment per supplier, over
    shipped lines whose ship date lies in the calendar; negative days count."""
    days = star.dim_date.select(F.col("date_key").alias("shipped_date_key"))
    shipped = (star.fact_order_lines.where(F.col("shipped_date_key").isNotNull())
               .join(days, "shipped_date_key", "left_semi")
               .select("supplier_key", _days_to_ship().alias("days")))
    agg = shipped.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("total_lines"), F.sum("days").alias("_sum"),
        F.min("days").alias("min_days_to_ship"), F.max("days").alias("max_days_to_ship"))
    avg = round_to_double(mean_rounded(F.col("_sum"), F.col("total_lines"), 1), 1)
    return (agg.join(_supplier_names(star), "supplier_key")
            .select("supplier_key", "supplier", "total_lines", avg.alias("avg_days_to_ship"),
                    "min_days_to_ship", "max_days_to_ship")
            .orderBy(F.col("avg_days_to_ship").desc(), "supplier_key")
            .drop("supplier_key"))


def late_shipment_rate(star: Star, sla_days: int = 7) -> DataFrame:
    """Share of shipped lines per supplier that shipped late."""
    shipped = star.fact_order_lines.where(F.col("shipped_date_key").isNotNull())
    agg = shipped.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        F.count_if(_late(sla_days)).alias("late_lines"))
    return (agg.join(_supplier_names(star), "supplier_key")
            .select("supplier_key", "supplier", "shipped_lines", "late_lines",
                    pct(F.col("late_lines"), F.col("shipped_lines")).alias("late_pct"))
            .orderBy(F.col("late_pct").desc(), "supplier_key")
            .drop("supplier_key"))


def supplier_scorecard(star: Star, sla_days: int = 7) -> DataFrame:
    """One row per supplier: spend share, shipping speed, late rate and leakage,
    from a single aggregation pass over the fact."""
    in_calendar = star.dim_date.select(F.col("date_key").alias("_ship_key"),
                                       F.lit(True).alias("_ship_in_calendar"))
    f = star.fact_order_lines.join(in_calendar, F.col("shipped_date_key") == F.col("_ship_key"),
                                   "left")
    shipped = F.col("shipped_date_key").isNotNull()
    counted = shipped & F.col("_ship_in_calendar").isNotNull()
    agg = f.groupBy("supplier_key").agg(
        F.sum("net_amount").alias("total_net_spend"),
        F.sum("gross_amount").alias("_gross"),
        F.count_if(shipped).alias("shipped_lines"),
        F.count_if(shipped & _late(sla_days)).alias("_late"),
        F.count_if(counted).alias("_ship_n"),
        F.sum(F.when(counted, _days_to_ship())).alias("_ship_days"))
    total = agg.select(F.sum("total_net_spend")).scalar()
    # Suppliers of equal spend share a rank: one more than the number of suppliers ahead.
    spends = with_running(agg.groupBy("total_net_spend").agg(F.count(F.lit(1)).alias("_same")),
                          [F.col("total_net_spend").desc()], "_place", {"_to_here": "_same"})
    ranks = spends.select("total_net_spend", (F.col("_to_here") - F.col("_same") + 1).cast("int").alias("spend_rank"))
    return (agg.join(ranks, "total_net_spend").join(star.dim_supplier.select("supplier_key", "supplier_id",
                                              F.col("company_name").alias("supplier"),
                                              "country"), "supplier_key")
            .select("supplier_id", "supplier", "country", "total_net_spend",
                    pct(F.col("total_net_spend"), total).alias("pct_of_total_spend"),
                    "shipped_lines",
                    F.when(F.col("shipped_lines") > 0,
                           pct(F.col("_late"), F.col("shipped_lines"))).alias("late_pct"),
                    round_to_double(mean_rounded(F.col("_ship_days"), F.col("_ship_n"), 1),
                                    1).alias("avg_days_to_ship"),
                    _dec22(F.col("_gross") - F.col("total_net_spend")).alias("leakage"),
                    "spend_rank"))


# ------------------------------------------------------------ products

def _product_lines(star: Star) -> DataFrame:
    return (star.fact_order_lines.groupBy("product_key")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                 F.sum("net_amount").alias("net"), F.sum("gross_amount").alias("gross"),
                 F.sum("unit_price").alias("_price_sum")))


def product_reorder_review(star: Star) -> DataFrame:
    """Every active product (discontinued = 0) with its order volume; products
    never ordered show 0 lines and NULL units. The fact is aggregated before the
    outer join, so the preserved side is the small product dimension."""
    active = (star.dim_product.where(F.col("discontinued") == 0)
              .join(star.dim_supplier.select("supplier_key",
                                             F.col("company_name").alias("supplier")),
                    "supplier_key"))
    volume = star.fact_order_lines.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("times_ordered"), F.sum("quantity").alias("total_units_ordered"))
    return (active.join(volume, "product_key", "left")
            .select("product_key", "supplier", "product_name", "category_name", "reorder_level",
                    F.coalesce("times_ordered", F.lit(0)).cast("long").alias("times_ordered"),
                    F.col("total_units_ordered").cast("long").alias("total_units_ordered"))
            .orderBy(F.col("total_units_ordered").desc_nulls_last(), "product_key")
            .drop("product_key"))


def top_products(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest net revenue, ties by product_key."""
    agg = _product_lines(star)
    ranked = (agg.join(star.dim_product.select("product_key", "product_name", "category_name",
                                               "supplier_key"), "product_key")
              .join(star.dim_supplier.select("supplier_key",
                                             F.col("company_name").alias("supplier")),
                    "supplier_key")
              .select("product_key", "product_name", "category_name", "supplier",
                      F.col("lines").alias("times_ordered"),
                      F.col("units").cast("long").alias("total_units"),
                      _dec22(F.col("net")).alias("total_revenue"),
                      mean_rounded(F.col("_price_sum"), F.col("lines"), 2)
                      .cast("decimal(14,2)").alias("avg_unit_price")))
    return (ranked.orderBy(F.col("total_revenue").desc(), "product_key").limit(n)
            .drop("product_key"))


def discount_leakage(star: Star) -> DataFrame:
    """Gross against net revenue per product and the share given away."""
    agg = _product_lines(star)
    leak = F.col("gross") - F.col("net")
    return (agg.join(star.dim_product.select("product_key", "product_name", "category_name"),
                     "product_key")
            .select("product_key", "product_name", "category_name",
                    _dec22(F.col("gross")).alias("gross_revenue"),
                    _dec22(F.col("net")).alias("net_revenue"),
                    _dec22(leak).alias("leakage"),
                    pct(leak, F.col("gross")).alias("leakage_pct"))
            .orderBy(F.col("leakage").desc(), "product_key")
            .drop("product_key"))


def price_variance_vs_list(star: Star) -> DataFrame:
    """Charged line prices against each product's list price.

    The fact is pre-aggregated by (product, charged price), so the comparison
    with the list price runs on distinct prices rather than on lines.
    """
    by_price = star.fact_order_lines.groupBy("product_key", "unit_price").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"),
        F.sum("gross_amount").alias("g"))
    p = star.dim_product.select("product_key", "product_name",
                                F.col("unit_price").alias("list_price"))
    j = by_price.join(p, "product_key")
    has_list = F.col("list_price").isNotNull()
    agg = j.groupBy("product_key", "product_name", "list_price").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("unit_price") != F.col("list_price"), F.col("n")).otherwise(0))
        .alias("_off"),
        F.min("unit_price").alias("min_line_price"), F.max("unit_price").alias("max_line_price"),
        F.sum("g").alias("gross"), F.sum("q").alias("_units"))
    at_list = F.col("list_price") * F.col("_units").cast("decimal(20,0)")
    return agg.select(
        "product_key", "product_name", "list_price", F.col("lines").cast("long").alias("lines"),
        F.when(has_list, F.col("_off")).cast("long").alias("lines_off_list"),
        "min_line_price", "max_line_price", _dec22(F.col("gross")).alias("gross"),
        F.when(has_list, _dec22(at_list)).alias("gross_at_list"),
        F.when(has_list, (F.col("gross") - at_list).cast("decimal(23,2)")).alias("price_variance"))


def discount_band_distribution(star: Star) -> DataFrame:
    """Revenue carried and given away at each discount level."""
    agg = star.fact_order_lines.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("gross_amount").alias("gross"), F.sum("net_amount").alias("net"))
    total = F.sum("gross").over(Window.partitionBy())
    return agg.select("discount", "lines", "orders", _dec22(F.col("gross")).alias("gross"),
                      _dec22(F.col("net")).alias("net"),
                      _dec22(F.col("gross") - F.col("net")).alias("leakage"),
                      pct(F.col("gross"), total).alias("pct_of_gross"))


def reorder_risk(star: Star, latest_stock: DataFrame) -> DataFrame:
    """Active products whose latest counted stock is at or below the reorder level."""
    stock = latest_stock.select("product_id", "units_in_stock", "units_on_order")
    risky = (star.dim_product.where(F.col("discontinued") == 0)
             .drop("units_in_stock", "units_on_order")
             .join(stock, "product_id")
             .where(F.col("units_in_stock") <= F.col("reorder_level")))
    return (risky.join(star.dim_supplier.select("supplier_key",
                                                F.col("company_name").alias("supplier")),
                       "supplier_key")
            .select("product_key", "supplier", "product_name", "category_name",
                    "units_in_stock", "units_on_order", "reorder_level",
                    (F.col("reorder_level") - F.col("units_in_stock")).alias("shortfall"))
            .orderBy(F.col("supplier").asc_nulls_first(), F.col("shortfall").desc(),
                     "product_key")
            .drop("product_key"))


# ------------------------------------------------------------ customers

def _customer_totals(star: Star) -> DataFrame:
    return star.fact_order_lines.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("net_amount").alias("lifetime_spend"),
        F.max("order_date_key").alias("_last_key"))


def customer_metrics(star: Star) -> DataFrame:
    """Frequency, spend and recency per customer; recency runs to the
    calendar's last day (a scalar subquery), not to today."""
    last_day = star.dim_date.select(F.max("full_date")).scalar()
    last_order = date_of_key("_last_key")
    return (_customer_totals(star)
            .join(star.dim_customer.select("customer_key", F.col("company_name").alias("customer"),
                                           "country"), "customer_key")
            .select("customer_key", "customer", "country", "order_count", "lifetime_spend",
                    mean_rounded(F.col("lifetime_spend"), F.col("order_count"), 2)
                    .cast("decimal(22,2)").alias("avg_order_value"),
                    last_order.alias("last_order_date"),
                    F.datediff(last_day, last_order).alias("days_since_last_order")))


def customer_segments(star: Star, min_spend: float = 10000, min_orders: int = 10) -> DataFrame:
    """Customers labelled by lifetime spend and order frequency."""
    m = customer_metrics(star)
    label = F.concat(
        F.when(F.col("lifetime_spend") >= F.lit(min_spend), F.lit("High Value"))
        .otherwise(F.lit("Low Value")),
        F.lit(f" {EN_DASH} "),
        F.when(F.col("order_count") >= min_orders, F.lit("Active")).otherwise(F.lit("Infrequent")))
    return (m.select("customer_key", "customer", "country", "order_count", "lifetime_spend",
                     "avg_order_value", "last_order_date", "days_since_last_order",
                     label.alias("customer_segment"))
            .orderBy(F.col("lifetime_spend").desc(), "customer_key")
            .drop("customer_key"))


def customer_rfm_scores(star: Star) -> DataFrame:
    """Quintile scores 1-5 on recency, frequency and spend.

    Customers are ordered worst to best by each metric, with ties by customer_key.
    """
    scored = customer_metrics(star).select(
        "customer_key", F.col("days_since_last_order").alias("_r"), F.col("order_count").alias("_f"),
        F.col("lifetime_spend").alias("_m"))
    for score, worst_first in (("r_score", F.col("_r").desc()), ("f_score", F.col("_f").asc()),
                               ("m_score", F.col("_m").asc())):
        placed = with_running(scored, [worst_first, F.col("customer_key")], "_place")
        n = placed.select(F.max("_place")).scalar()
        scored = placed.withColumn(score, (F.floor((F.col("_place") - 1) * 5 / n) + 1).cast("int")).drop("_place")
    scored = scored.drop("_r", "_f", "_m")
    return scored.withColumn("rfm", F.concat(F.col("r_score").cast("string"),
                                             F.col("f_score").cast("string"),
                                             F.col("m_score").cast("string")))


def customer_country_spend(star: Star) -> DataFrame:
    """Net sales by customer country. An order has one customer, so distinct
    orders per customer add up exactly to distinct orders per country."""
    per_customer = _customer_totals(star).join(
        star.dim_customer.select("customer_key", "country"), "customer_key")
    agg = per_customer.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("order_count").cast("long").alias("orders"),
        _dec22(F.sum("lifetime_spend")).alias("net_spend"))
    total = F.sum("net_spend").over(Window.partitionBy())
    return agg.select("country", "customers", "orders", "net_spend",
                      pct(F.col("net_spend"), total).alias("pct_of_total"))


def customer_cohort_retention(star: Star) -> DataFrame:
    """Quarterly cohorts by first order, and how many order again k quarters on."""
    qidx = (_year() * 4 + _quarter() - 1).alias("q")
    active = star.fact_order_lines.select("customer_key", qidx).distinct()
    cohort = active.groupBy("customer_key").agg(F.min("q").alias("cohort"))
    last_q = active.select(F.max("q")).scalar()
    counts = (active.join(cohort, "customer_key")
              .groupBy("cohort", (F.col("q") - F.col("cohort")).alias("k"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort", "cohort_size",
                        F.explode(F.sequence(F.lit(0), last_q - F.col("cohort"))).alias("k"))
    return (grid.join(counts, ["cohort", "k"], "left")
            .select(F.floor(F.col("cohort") / 4).cast("int").alias("cohort_year"),
                    (F.col("cohort") % 4 + 1).cast("int").alias("cohort_quarter"),
                    F.col("k").cast("int").alias("quarter_offset"), "cohort_size",
                    F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
                    pct(F.coalesce("active_customers", F.lit(0)), F.col("cohort_size"))
                    .alias("retention_pct")))


def customer_order_intervals(star: Star) -> DataFrame:
    """Gaps in days between a customer's consecutive order dates.

    Distinct order dates per customer are bounded by the calendar length, so
    the per-customer window and lower-median never hold more than that.
    """
    dates = star.fact_order_lines.select("customer_key", "order_date_key").distinct().select(
        "customer_key", date_of_key("order_date_key").alias("d"))
    w = Window.partitionBy("customer_key").orderBy("d")
    gaps = dates.select("customer_key", "d",
                        F.datediff("d", F.lag("d").over(w)).alias("gap"))
    agg = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_dates"),
        F.min("gap").alias("min_gap_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast("int")
        .alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
        F.max_by("gap", "d").alias("last_gap_days"))
    return (agg.where(F.col("order_dates") >= 2)
            .join(star.dim_customer.select("customer_key",
                                           F.col("company_name").alias("customer")),
                  "customer_key")
            .select("customer_key", "customer", "order_dates", "min_gap_days",
                    "median_gap_days", "max_gap_days", "last_gap_days"))


# ------------------------------------------------------------ employees

def _employee_year(star: Star) -> DataFrame:
    return star.fact_order_lines.groupBy("employee_key", _year().alias("year")).agg(
        F.sum("net_amount").alias("annual_net_sales"),
        F.count_distinct("order_id").alias("orders_handled"))


def employee_yoy(star: Star) -> DataFrame:
    """Sales per rep and year with growth over the rep's previous year with sales."""
    prior = F.lag("annual_net_sales").over(Window.partitionBy("employee_key").orderBy("year"))
    return (_employee_year(star)
            .join(star.dim_employee.select("employee_key", F.col("full_name").alias("employee"),
                                           "title"), "employee_key")
            .select("employee_key", "employee", "title", "year", "annual_net_sales",
                    "orders_handled",
                    mean_rounded(F.col("annual_net_sales"), F.col("orders_handled"), 2)
                    .cast("decimal(22,2)").alias("avg_order_value"),
                    prior.alias("prior_year_sales"),
                    _growth(F.col("annual_net_sales"), prior).alias("yoy_growth_pct"))
            .orderBy(F.col("employee").asc_nulls_first(), "year", "employee_key")
            .drop("employee_key"))


def employee_rank_by_year(star: Star) -> DataFrame:
    """Reps ranked within each year by net sales, with their share of the year."""
    w = Window.partitionBy("year")
    return (_employee_year(star)
            .join(star.dim_employee.select("employee_key", "employee_id",
                                           F.col("full_name").alias("employee")),
                  "employee_key")
            .select("year", "employee_id", "employee", "annual_net_sales",
                    pct(F.col("annual_net_sales"), F.sum("annual_net_sales").over(w))
                    .alias("share_pct"),
                    F.rank().over(w.orderBy(F.col("annual_net_sales").desc())).cast("int")
                    .alias("sales_rank")))


def employee_ytd_sales(star: Star) -> DataFrame:
    """Year-to-date net sales per rep, month by month."""
    monthly = star.fact_order_lines.groupBy(
        "employee_key", _year().alias("year"), _month().alias("month")).agg(
        F.sum("net_amount").alias("month_net"), F.count_distinct("order_id").alias("orders"))
    ytd = F.sum("month_net").over(
        Window.partitionBy("employee_key", "year").orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.join(star.dim_employee.select("employee_key",
                                                  F.col("full_name").alias("employee")),
                         "employee_key")
            .select("employee_key", "employee", "year", "month", "month_net",
                    _dec22(ytd).alias("ytd_net"), "orders"))


# ------------------------------------------------------------ orders and time

def fact_orders(star: Star) -> DataFrame:
    """One row per fact order: its keys, lines, units and amounts. All lines of
    an order share its customer, employee, shipper, dates and freight."""
    return star.fact_order_lines.groupBy("order_id").agg(
        F.any_value("customer_key").alias("customer_key"),
        F.any_value("employee_key").alias("employee_key"),
        F.any_value("shipper_key").alias("shipper_key"),
        F.any_value("order_date_key").alias("order_date_key"),
        F.any_value("required_date_key").alias("required_date_key"),
        F.any_value("shipped_date_key").alias("shipped_date_key"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("gross_amount").alias("gross"),
        F.sum("net_amount").alias("net"),
        F.any_value("freight").alias("freight"))


def order_totals(star: Star) -> DataFrame:
    """Order-level summary with the freight counted once."""
    return fact_orders(star).select(
        "order_id", "customer_key", "employee_key", "shipper_key",
        date_of_key("order_date_key").alias("order_date"), "lines", "units", "gross", "net",
        "freight", (F.col("net") + F.col("freight")).cast("decimal(23,2)").alias("total_due"))


def monthly_net_sales(star: Star) -> DataFrame:
    """Lines, orders, units, gross, net and freight per month of the order date."""
    orders = fact_orders(star)
    return orders.groupBy(_year().alias("year"), _month().alias("month")).agg(
        F.sum("lines").cast("long").alias("lines"), F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("long").alias("units"), _dec22(F.sum("gross")).alias("gross_sales"),
        _dec22(F.sum("net")).alias("net_sales"),
        F.sum("freight").cast("decimal(20,2)").alias("freight"))


def shipper_performance(star: Star, sla_days: int = 7) -> DataFrame:
    """Orders, freight, shipping days and late orders per shipper; orders with
    no shipper form their own row."""
    orders = fact_orders(star)
    shipped = F.col("shipped_date_key").isNotNull()
    agg = orders.groupBy("shipper_key").agg(
        F.count(F.lit(1)).alias("orders"), _dec22(F.sum("net")).alias("net_sales"),
        F.sum("freight").cast("decimal(20,2)").alias("freight_total"),
        F.count_if(shipped).alias("shipped_orders"),
        F.sum(F.when(shipped, _days_to_ship())).alias("_days"),
        F.count_if(shipped & _late(sla_days)).alias("late_orders"))
    names = star.dim_shipper.select("shipper_key", "shipper_id",
                                    F.col("company_name").alias("shipper"))
    return agg.join(names, "shipper_key", "left").select(
        "shipper_id", "shipper", "orders", "net_sales", "freight_total", "shipped_orders",
        round_to_double(mean_rounded(F.col("_days"), F.col("shipped_orders"), 1), 1)
        .alias("avg_days_to_ship"), "late_orders")


ORDER_BANDS = [(None, 0, "<0"), (0, 50, "0-50"), (50, 100, "50-100"), (100, 250, "100-250"),
               (250, 500, "250-500"), (500, 1000, "500-1000"), (1000, 5000, "1000-5000"),
               (5000, None, "5000+")]


def order_size_distribution(star: Star) -> DataFrame:
    """Orders per year in fixed bands of order net value."""
    orders = fact_orders(star)
    band = None
    for lo, hi, name in ORDER_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("net") >= lo)
        if hi is not None:
            cond = cond & (F.col("net") < hi)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    agg = orders.groupBy(_year().alias("year"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), _dec22(F.sum("net")).alias("net"),
        F.sum("lines").alias("_lines"))
    return agg.select("year", "band", "orders", "net",
                      round_to_double(mean_rounded(F.col("_lines"), F.col("orders"), 2), 2)
                      .alias("avg_lines"))


def weekday_weekend_sales(star: Star) -> DataFrame:
    """Sales by day of week of the order date, with the calendar's weekend flag.
    An order has one order date, so distinct orders per date add up exactly."""
    per_day = star.fact_order_lines.groupBy("order_date_key").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("net_amount").alias("net"))
    cal = star.dim_date.select(F.col("date_key").alias("order_date_key"), "day_of_week",
                               "day_name", "is_weekend")
    agg = per_day.join(cal, "order_date_key").groupBy("day_of_week", "day_name", "is_weekend").agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("lines").cast("long").alias("lines"),
        _dec22(F.sum("net")).alias("net_sales"))
    return agg.select("day_of_week", "day_name", "is_weekend", "orders", "lines", "net_sales",
                      mean_rounded(F.col("net_sales"), F.col("orders"), 2).cast("decimal(22,2)")
                      .alias("avg_order_value"))


def rolling_12m_supplier_spend(star: Star) -> DataFrame:
    """Trailing twelve-month net spend per supplier and month, with months
    without sales as zero, from the supplier's first month to the last month
    with any sales. The month grid is suppliers × months, never lines."""
    midx = (_year() * 12 + _month() - 1).alias("m")
    monthly = star.fact_order_lines.groupBy("supplier_key", midx).agg(
        F.sum("net_amount").alias("net"), F.count(F.lit(1)).alias("lines"))
    last_m = monthly.select(F.max("m")).scalar()
    firsts = monthly.groupBy("supplier_key").agg(F.min("m").alias("first_m"))
    grid = firsts.select("supplier_key",
                         F.explode(F.sequence("first_m", last_m)).alias("m"))
    filled = grid.join(monthly, ["supplier_key", "m"], "left")
    w = Window.partitionBy("supplier_key").orderBy("m").rowsBetween(-11, Window.currentRow)
    month_net = _dec22(F.coalesce("net", F.lit(0)))
    return filled.select(
        "supplier_key", F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        month_net.alias("month_net"),
        _dec22(F.sum(month_net).over(w)).alias("rolling_12m_net"),
        F.sum(F.when(F.col("lines") > 0, 1).otherwise(0)).over(w).cast("int")
        .alias("months_with_sales"))


def landed_cost_by_product(star: Star) -> DataFrame:
    """Net revenue plus each product's share of order freight.

    Freight is split over an order's lines by gross amount (evenly when the
    order's gross is 0), so it is counted once per order instead of once per
    line. Order totals are computed by aggregation and joined back on
    order_id; no order's lines are gathered in one place.
    """
    f = star.fact_order_lines
    per_order = f.groupBy("order_id").agg(F.sum("gross_amount").alias("_og"),
                                          F.count(F.lit(1)).alias("_on"))
    j = f.join(per_order, "order_id")
    freight = F.col("freight").cast("decimal(12,2)")
    share = F.when(
        F.col("freight").isNotNull(),
        F.when(F.col("_og") != 0,
               F.try_divide(freight * F.col("gross_amount"), F.col("_og").cast("decimal(18,2)")))
        .otherwise(F.try_divide(freight, F.col("_on").cast("decimal(20,0)"))))
    agg = j.groupBy("product_key").agg(F.sum("net_amount").alias("net"),
                                       F.sum(share).alias("_freight"))
    alloc = F.round(F.coalesce("_freight", F.lit(0)), 2)
    return (agg.join(star.dim_product.select("product_key", "product_name"), "product_key")
            .select("product_key", "product_name", _dec22(F.col("net")).alias("net_revenue"),
                    _dec22(alloc).alias("allocated_freight"),
                    (F.col("net") - alloc)
                    .cast("decimal(23,2)").alias("landed_revenue")))


def supplier_country_spend(star: Star) -> DataFrame:
    """Net spend per supplier country and order year, with the year's share."""
    per_sup = star.fact_order_lines.groupBy("supplier_key", _year().alias("year")).agg(
        F.sum("net_amount").alias("net"))
    agg = (per_sup.join(star.dim_supplier.select("supplier_key", "country"), "supplier_key")
           .groupBy("country", "year")
           .agg(F.count(F.lit(1)).alias("suppliers"), _dec22(F.sum("net")).alias("net_spend")))
    year_total = F.sum("net_spend").over(Window.partitionBy("year"))
    return agg.select("country", "year", "suppliers", "net_spend",
                      pct(F.col("net_spend"), year_total).alias("year_share_pct"))


def stock_below_reorder(products: DataFrame, counts: DataFrame) -> DataFrame:
    """Per product: stock counts, breaches of the reorder level and stock-outs.

    ``products`` holds (product_id, reorder_level) and ``counts`` distinct
    (product_id, counted_at, units_in_stock) rows. Products are joined to the
    counts, then everything is one aggregation with partial aggregation.
    """
    j = counts.join(products, "product_id")
    breach = F.col("units_in_stock") <= F.col("reorder_level")
    agg = j.groupBy("product_id", "reorder_level").agg(
        F.count(F.lit(1)).alias("counts"), F.count_if(breach).alias("breaches"),
        F.min(F.when(breach, F.col("counted_at"))).alias("first_breach_at"),
        F.max(F.when(breach, F.col("counted_at"))).alias("last_breach_at"),
        F.count_if(F.col("units_in_stock") <= 0).alias("stockouts"))
    return agg.select("product_id", "reorder_level", "counts", "breaches",
                      pct(F.col("breaches"), F.col("counts")).alias("breach_pct"),
                      "first_breach_at", "last_breach_at", "stockouts")
