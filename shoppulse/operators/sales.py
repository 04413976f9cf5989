"""Sale detail: order lines widened with order, buyer and product, and the
search-page aggregates over it.

Joins are written as plain equi-joins so the planner picks the strategy from
sizes: the product table is small and becomes a broadcast side on its own,
while lines and orders meet in a shuffle join on the order id. A heavy buyer
(one user places about 5% of orders) is split by adaptive skew-join handling
rather than by hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoppulse.schemas import SALE_DETAIL_COLUMNS

AGE_BANDS = [("under_20", None, 19), ("20_30", 20, 30), ("over_30", 31, None)]
GENDERS = [("male", "M"), ("female", "F")]
PAGE_SIZES = (5, 100)


def user_dim_latest(user_versions: DataFrame) -> DataFrame:
    """The current version of each user: greatest operate_time, NULL oldest.

    Exact repeats fold into one; an aggregate over an ordering struct keeps
    the newest version and combines map-side.
    """
    columns = user_versions.columns
    newest = user_versions.groupBy("id").agg(
        F.max(
            F.struct(
                F.col("operate_time").isNotNull().alias("_has_time"),
                F.col("operate_time").alias("_time"),
                *[F.col(c) for c in columns if c != "id"],
            )
        ).alias("_u")
    )
    return newest.select("id", *[F.col(f"_u.{c}").alias(c) for c in columns if c != "id"])


def whole_years(birthday: Column, on: Column) -> Column:
    """Completed years of age from ``birthday`` to the date ``on``."""
    before_birthday = (F.month(on) * 100 + F.dayofmonth(on)) < (F.month(birthday) * 100 + F.dayofmonth(birthday))
    return (F.year(on) - F.year(birthday) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def sale_detail_join(lines: DataFrame, orders: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """One row per line id whose order is stored; buyer and product are optional.

    ``orders`` is the current order table (one row per id, ids as text),
    ``users`` the current user versions and ``skus`` the product table.
    """
    line = lines.dropDuplicates(["id"]).select(
        F.col("id").alias("order_detail_id"),
        "order_id",
        "sku_id",
        "sku_name",
        "order_price",
        "sku_num",
        F.col("order_id").cast("string").alias("_order_key"),
    )
    order = orders.select(
        F.col("id").alias("_order_key"),
        F.col("user_id").alias("_user_text"),
        "province_id",
        F.col("create_date").alias("dt"),
    )
    user = users.select(
        F.col("id").cast("string").alias("_user_text"),
        F.col("gender").alias("_gender"),
        F.col("birthday").alias("_birthday"),
        "user_level",
    )
    sku = skus.select(F.col("id").alias("sku_id"), F.col("price").alias("sku_price"), F.col("tm_id").alias("sku_tm_id"))
    gender = F.upper(F.trim(F.col("_gender")))
    return (
        line.join(order, "_order_key")
        .join(user, "_user_text", "left")
        .join(sku, "sku_id", "left")
        .select(
            "order_detail_id",
            "order_id",
            F.col("_user_text").try_cast("bigint").alias("user_id"),
            "sku_id",
            F.when(gender.isin("M", "F"), gender).alias("user_gender"),
            whole_years(F.col("_birthday"), F.col("dt")).alias("user_age"),
            "user_level",
            "sku_price",
            "order_price",
            "sku_name",
            "sku_tm_id",
            "sku_num",
            "province_id",
            "dt",
        )
    )


def keyword_terms(keyword: str | None) -> list[str]:
    """White-space separated search terms; an empty keyword has none."""
    return (keyword or "").split()


def search(sale_detail: DataFrame, date, keyword: str | None) -> DataFrame:
    """Rows of ``date`` whose product name holds every term, ignoring case.

    The date filter comes first so a stored table prunes to one partition.
    """
    rows = sale_detail.where(F.col("dt") == F.lit(date).cast("date"))
    name = F.lower(F.col("sku_name"))
    for term in keyword_terms(keyword):
        rows = rows.where(name.contains(F.lower(F.lit(term))))
    return rows.select(*SALE_DETAIL_COLUMNS)


def match_total(matches: DataFrame) -> DataFrame:
    return matches.agg(F.count("*").alias("total"))


def _in_band(low, high) -> Column:
    age = F.col("user_age")
    cond = age.isNotNull()
    if low is not None:
        cond = cond & (age >= low)
    if high is not None:
        cond = cond & (age <= high)
    return cond


def age_bands(matches: DataFrame) -> DataFrame:
    """Three rows: under_20, 20_30 (inclusive), over_30; NULL ages left out."""
    counts = matches.agg(*[F.count_if(_in_band(lo, hi)).alias(name) for name, lo, hi in AGE_BANDS])
    stacked = ", ".join(f"'{name}', `{name}`" for name, _, _ in AGE_BANDS)
    return counts.select(F.expr(f"stack({len(AGE_BANDS)}, {stacked}) AS (band, n)"))


def genders(matches: DataFrame) -> DataFrame:
    """Two rows: male ('M') and female ('F'); NULL genders left out."""
    counts = matches.agg(*[F.count_if(F.col("user_gender") == code).alias(name) for name, code in GENDERS])
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in GENDERS)
    return counts.select(F.expr(f"stack({len(GENDERS)}, {stacked}) AS (gender, n)"))


def percent_of(n: Column, total: Column) -> Column:
    """``n`` as a percentage of ``total``, rounded half up to 2 decimals; NULL when that is 0.

    Computed in integers (hundredths of a percent), so no binary fraction can tip the rounding.
    """
    hundredths = F.call_function("div", n * 20000 + total, total * 2)
    return F.when(total > 0, hundredths / F.lit(100.0))


def share_of_total(bands: DataFrame, gender_counts: DataFrame) -> DataFrame:
    """Each group's percentage of its chart. The window spans one chart of at most three rows."""
    groups = bands.select(F.lit("age").alias("facet"), F.col("band").alias("grp"), "n").unionByName(
        gender_counts.select(F.lit("gender").alias("facet"), F.col("gender").alias("grp"), "n")
    )
    with_total = groups.withColumn("facet_total", F.sum("n").over(Window.partitionBy("facet")))
    return with_total.select("facet", "grp", "n", percent_of(F.col("n"), F.col("facet_total")).alias("pct"))


def charts_by_date(sale_detail: DataFrame) -> DataFrame:
    """The age and gender charts over all lines of each ``dt``, with each group's amount.

    Lines are counted in one pass, so a date's lines never meet in one task.
    """
    amount = F.when(F.col("sku_num").isNotNull(), F.col("order_price") * F.col("sku_num"))
    groups = [("age", name, _in_band(low, high)) for name, low, high in AGE_BANDS]
    groups += [("gender", name, F.col("user_gender") == code) for name, code in GENDERS]
    counted = sale_detail.groupBy("dt").agg(
        F.array(
            *[
                F.struct(
                    F.lit(facet).alias("facet"), F.lit(name).alias("grp"), F.count_if(member).alias("n"),
                    F.sum(F.when(member, amount)).cast("double").alias("amount"),
                )
                for facet, name, member in groups
            ]
        ).alias("groups")
    )
    total = F.sum("n").over(Window.partitionBy("dt", "facet"))  # three rows at most
    return counted.select("dt", F.inline("groups")).withColumn("total", total).select(
        "dt", "facet", "grp", "n", percent_of(F.col("n"), F.col("total")).alias("pct"), "amount"
    )


def order_line_match(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order id found among ``orders`` or their ``lines``, with both amounts.

    Lines are dealt out by order once, which serves folding their copies, summing and the join.
    """
    amount = F.when(F.col("sku_num").isNotNull(), F.col("order_price") * F.col("sku_num"))
    per_order = (
        lines.select(F.col("order_id").cast("string").alias("order_id"), "id", amount.alias("amount"))
        .repartition("order_id").dropDuplicates(["order_id", "id"])
        .groupBy("order_id").agg(F.count("*").alias("n_lines"), F.sum("amount").cast("decimal(38,2)").alias("line_amount"))
    )
    stored = orders.select(F.col("id").alias("order_id"), "create_date", F.col("total_amount").alias("order_amount"), F.lit(True).alias("stored"))
    found = F.when(F.col("n_lines").isNull(), "order_only").when(F.col("stored"), "both").otherwise("lines_only")
    return stored.join(per_order, "order_id", "full").select(
        "order_id", found.alias("found"), "create_date", "order_amount", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        "line_amount", (F.col("order_amount") - F.col("line_amount")).cast("decimal(38,2)").alias("difference"),
    )


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products in one order: how often, and how much more often than by chance.

    ``lift`` is 1 for products that meet as often as independent ones would. The pairs of
    an order come from a join on its id, which splits an order of very many products.
    """
    baskets = lines.select("order_id", "sku_id").distinct()
    other = baskets.withColumnRenamed("sku_id", "sku_b")
    pairs = baskets.withColumnRenamed("sku_id", "sku_a").join(other, "order_id").where("sku_a < sku_b")
    together = pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_both"))
    orders = baskets.groupBy("sku_id").agg(F.count("*").alias("n"))
    of = lambda side: orders.select(F.col("sku_id").alias(f"sku_{side}"), F.col("n").alias(f"orders_{side}"))
    every = baskets.agg(F.count_distinct("order_id").alias("every"))  # one row
    lift = F.col("orders_both") * F.col("every") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.join(of("a"), "sku_a").join(of("b"), "sku_b").crossJoin(F.broadcast(every)).select(
        "sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")
    )


def units_by_province(sale_detail: DataFrame, provinces: DataFrame, width: int = 100) -> DataFrame:
    """Units per base province (0 when none) and a colour band 0..5."""
    units = sale_detail.groupBy("province_id").agg(F.sum("sku_num").alias("units"))
    province = provinces.select(
        F.col("id").alias("province_key"), F.trim(F.col("name")).alias("name"), F.col("id").cast("string").alias("province_id")
    )
    total = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return province.join(units, "province_id", "left").select(
        F.col("province_key").alias("province_id"),
        "name",
        total.alias("units"),
        F.least(F.floor(total / F.lit(width)), F.lit(5)).cast("int").alias("band"),
    )


def user_sku_daily(sale_detail: DataFrame) -> DataFrame:
    """Units, distinct orders and amount per (user_id, sku_id, dt)."""
    amount = F.when(F.col("sku_num").isNotNull(), F.col("order_price") * F.col("sku_num"))
    return sale_detail.groupBy("user_id", "sku_id", "dt").agg(
        F.sum("sku_num").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(amount).cast("double").alias("order_amount"),
    )


def page(matches: DataFrame, offset: int, size: int) -> DataFrame:
    """Matches ordered by line id, skipping ``offset`` rows, at most ``size``.

    A top-k over ``offset + size`` rows, so only that many reach one task. Use
    :func:`next_page` to go deep.
    """
    _check_size(size)
    if offset < 0:
        raise ValueError("offset must not be negative")
    return matches.orderBy("order_detail_id").offset(offset).limit(size)


def next_page(matches: DataFrame, after: int, size: int) -> DataFrame:
    """The next ``size`` matches behind line id ``after``, the last one of the page before.

    However deep the page, each task keeps at most ``size`` rows.
    """
    _check_size(size)
    return matches.where(F.col("order_detail_id") > after).orderBy("order_detail_id").limit(size)


def _check_size(size: int) -> None:
    low, high = PAGE_SIZES
    if not low <= size <= high:
        raise ValueError(f"page size must be between {low} and {high}")


def top_products(sale_detail: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with most units in each province, ties to smaller sku_id."""
    units = (
        sale_detail.where(F.col("province_id").isNotNull())
        .groupBy("province_id", "sku_id")
        .agg(F.sum(F.coalesce(F.col("sku_num"), F.lit(0))).alias("units"))
    )
    rank = F.row_number().over(Window.partitionBy("province_id").orderBy(F.desc("units"), F.asc("sku_id")))
    return units.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "province_id", F.col("rank").cast("int").alias("rank"), "sku_id", F.col("units").cast("bigint").alias("units")
    )


def search_response(total: DataFrame, bands: DataFrame, gender_counts: DataFrame, page_rows: DataFrame) -> DataFrame:
    """One row: total, chart JSON and the page rows as JSON.

    All four inputs are small (one row, 3 rows, 2 rows, at most 100 rows);
    they are stacked and folded by a single aggregate.
    """
    row = F.struct(*[F.col(c) for c in SALE_DETAIL_COLUMNS])
    row_type = page_rows.select(row.alias("r")).schema["r"].dataType
    no_row = F.lit(None).cast(row_type).alias("row")
    no_name = F.lit(None).cast("string").alias("name")
    stacked = (
        total.select(F.lit("total").alias("part"), F.col("total").alias("n"), no_name, no_row)
        .unionByName(bands.select(F.lit("age").alias("part"), "n", F.col("band").alias("name"), no_row))
        .unionByName(gender_counts.select(F.lit("gender").alias("part"), "n", F.col("gender").alias("name"), no_row))
        .unionByName(
            page_rows.select(F.lit("detail").alias("part"), F.lit(None).cast("bigint").alias("n"), no_name,
                             row.alias("row"))
        )
    )

    def options(part: str, order: list[str]) -> Column:
        """The chart's (name, value) pairs in the fixed order of ``order``."""
        picked = F.collect_list(F.when(F.col("part") == part, F.struct("name", "n")))
        order_col = F.array(*[F.lit(o) for o in order])
        ranked = F.transform(
            picked,
            lambda e: F.struct(F.array_position(order_col, e["name"]).alias("p"), e["name"].alias("name"),
                               e["n"].alias("value")),
        )
        return F.transform(F.sort_array(ranked), lambda e: F.struct(e["name"].alias("name"), e["value"].alias("value")))

    detail = F.sort_array(F.collect_list(F.when(F.col("part") == "detail", F.col("row"))))
    return stacked.agg(
        F.max(F.when(F.col("part") == "total", F.col("n"))).alias("total"),
        F.to_json(
            F.array(
                F.struct(options("age", [b for b, _, _ in AGE_BANDS]).alias("options")),
                F.struct(options("gender", [g for g, _ in GENDERS]).alias("options")),
            )
        ).alias("stat"),
        F.to_json(detail, {"ignoreNullFields": "false"}).alias("detail"),
    )
