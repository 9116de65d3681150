"""OLAP operations and analyses over the published star.

Slice, dice, drill-down, roll-up and pivot, plus the planned analyses (trends, rankings,
distributions, segments, outliers).  Every query joins the fact to the dimensions it
names (broadcast, with sizes recorded at publish time), aggregates with partial
aggregation, and does any windowing or re-shaping on the small aggregated result.  Exact
quantiles keep one counter per distinct price, so their memory does not grow with rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom import domain
from starloom.functions import conform, tier
from starloom.operators.joins import small_side
from starloom.operators.stats import exact_quantile, normal_quantile, pairwise_pearson, valid
from starloom.plans.star import current_members, fact_with

Star = Mapping[str, DataFrame]


def _count() -> Column:
    return F.count(F.lit(1)).alias("car_count")


def _avg_price() -> Column:
    return F.avg("price").alias("avg_price")


def olap_slice(star: Star, country: str = "Germany") -> DataFrame:
    """Fact rows whose current manufacturer member's home country is ``country``."""
    dim = current_members(star["dim_manufacturer"]).where(
        conform("country") == conform(F.lit(country)))
    dim = dim.select("manufacturer_tk", F.col("name").alias("manufacturer"))
    rows = getattr(star, "rows", {}).get("dim_manufacturer")
    return (star[domain.FACT].join(small_side(dim, rows=rows), "manufacturer_tk")
            .select("manufacturer", F.col("date_tk").alias("year"), "price", "mileage"))


def olap_dice(star: Star, country: str = "Germany", fuel: str = "Petrol",
              years: tuple[int, int] = (2018, 2022), min_price: int = 50000) -> DataFrame:
    """Fact rows matching several dimensions at once: home country, fuel, year range and
    a price floor (exclusive)."""
    f = fact_with(star, "dim_manufacturer", "dim_fuel", "dim_date")
    keep = ((conform("manufacturer__country") == conform(F.lit(country)))
            & (conform("fuel__type") == conform(F.lit(fuel)))
            & F.col("date__year").between(*years)
            & (F.col("price") > min_price))
    return f.where(keep).select(F.col("manufacturer__name").alias("manufacturer"),
                                F.col("fuel__type").alias("fuel_type"),
                                F.col("date__year").alias("year"), "price", "engine_size")


HIERARCHY = (("region", "manufacturer__region"), ("country", "manufacturer__country"),
             ("manufacturer", "manufacturer__name"), ("model", "vehicle__model_name"))


def olap_drill_down(star: Star, path: Sequence[str] = ("Europe", "Germany")) -> DataFrame:
    """Members of the level below ``path`` in region > country > manufacturer > model,
    among rows matching the path, with listings and mean price."""
    if len(path) >= len(HIERARCHY):
        raise ValueError(f"path {list(path)} has no level below it")
    f = fact_with(star, "dim_manufacturer", "dim_vehicle")
    for (_, col), want in zip(HIERARCHY, path):
        f = f.where(conform(col) == conform(F.lit(want)))
    level, col = HIERARCHY[len(path)]
    return (f.groupBy(F.col(col).alias("member"))
            .agg(_count(), _avg_price())
            .select(F.lit(level).alias("level"), "member", "car_count", "avg_price")
            .orderBy(F.desc("car_count"), "member"))


def olap_roll_up(star: Star) -> DataFrame:
    """Listings and mean price with subtotals at model, manufacturer, region and total."""
    f = fact_with(star, "dim_manufacturer", "dim_vehicle").select(
        F.col("manufacturer__region").alias("region"),
        F.col("manufacturer__name").alias("manufacturer"),
        F.col("vehicle__model_name").alias("model"), "price")
    g = f.rollup("region", "manufacturer", "model").agg(
        F.grouping_id().alias("_gid"), _count(), _avg_price())
    # grouping_id over (region, manufacturer, model): 0 detail, 1, 3, 7 for each roll-up.
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return g.select("region", "manufacturer", "model", level.cast("int").alias("grouping_level"),
                    "car_count", "avg_price")


PIVOT_FUELS = ("Petrol", "Diesel", "Hybrid", "Electric", "Other")


def olap_pivot(star: Star, fuels: Sequence[str] = PIVOT_FUELS) -> DataFrame:
    """Year by fuel matrix of mean price and listings (conditional aggregation in one
    pass; a missing cell has a NULL mean and a zero count)."""
    f = fact_with(star, "dim_date", "dim_fuel").where(F.col("date__year") != -1)
    aggs = []
    for fuel in fuels:
        hit = F.col("fuel__type") == fuel
        name = fuel.lower()
        aggs += [F.avg(F.when(hit, F.col("price"))).alias(f"{name}_avg_price"),
                 F.count(F.when(hit, F.lit(1))).alias(f"{name}_count")]
    return f.groupBy(F.col("date__year").alias("year")).agg(*aggs).orderBy("year")


def manufacturer_fuel_matrix(star: Star, fuels: Sequence[str] = PIVOT_FUELS) -> DataFrame:
    """Manufacturer by fuel matrix of mean price; a missing cell is NULL.  Other fuels count in
    no column, but their manufacturer keeps its row."""
    f = fact_with(star, "dim_manufacturer", "dim_fuel")
    cells = [F.avg(F.when(F.col("fuel__type") == fuel, F.col("price"))).alias(f"{fuel.lower()}_avg_price")
             for fuel in fuels]
    name = F.coalesce("manufacturer__name", F.lit(domain.UNKNOWN))
    return f.groupBy(name.alias("manufacturer")).agg(*cells)


# Labels a slice can be taken on, and the dimension column that holds each.
SLICE_LABELS = {
    "manufacturer": "manufacturer__name", "country": "manufacturer__country",
    "region": "manufacturer__region", "model": "vehicle__model_name",
    "transmission": "transmission__type", "fuel_type": "fuel__type", "year": "date__year",
    "decade": "date__decade", "mileage_category": "mileage_category__mileage_category",
    "engine_size_class": "engine_size_class__engine_size_class",
    "age_category": "age_category__age_category",
}


def slice_any_dimension(star: Star, attribute: str = "manufacturer", value: str | int = "BMW") -> DataFrame:
    """Fact rows, with all labels and measures, whose ``attribute`` has the given value.

    Text compares conformed on both sides, the year as a number.  Rows without a member carry
    the label 'Unknown' (year -1), which can be sliced on too.
    """
    if attribute not in SLICE_LABELS:
        raise ValueError(f"unknown attribute {attribute}; one of {', '.join(SLICE_LABELS)}")
    f = fact_with(star, "dim_manufacturer", "dim_vehicle", "dim_transmission", "dim_fuel", "dim_date",
                  "dim_mileage_category", "dim_engine_size_class", "dim_age_category")
    labels = {name: F.coalesce(F.col(column), F.lit(-1 if name == "year" else domain.UNKNOWN))
              for name, column in SLICE_LABELS.items()}
    wanted = (labels["year"] == int(value) if attribute == "year"
              else conform(labels[attribute]) == conform(F.lit(value)))
    return f.where(wanted).select(*[c.alias(name) for name, c in labels.items()],
                                  "price", "mileage", "tax", "mpg", "engine_size", "age")


def engine_class_trend(star: Star, fuel: str = "Petrol", engine_class: str = "Medium",
                       years: tuple[int, int] = (2015, 2020)) -> DataFrame:
    """Listings and prices per year of one fuel and engine size class, both years included."""
    f = fact_with(star, "dim_fuel", "dim_date", "dim_engine_size_class")
    keep = ((conform("fuel__type") == conform(F.lit(fuel)))
            & (conform("engine_size_class__engine_size_class") == conform(F.lit(engine_class)))
            & F.col("date__year").between(*years))
    return f.where(keep).groupBy(F.col("date__year").alias("year")).agg(
        _count(), _avg_price(), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def _yearly(star: Star) -> DataFrame:
    f = fact_with(star, "dim_date").where(F.col("date__year") != -1)
    return f.groupBy(F.col("date__year").alias("year"),
                     F.col("date__decade").alias("decade")).agg(_count(), _avg_price())


def year_over_year(star: Star) -> DataFrame:
    """Per year: decade, listings, mean price and its change from the year before (NULL
    after a gap)."""
    y = _yearly(star)
    prev = y.select((F.col("year") + 1).alias("year"), F.col("avg_price").alias("prev_avg_price"))
    out = y.join(prev, "year", "left")
    change = F.when(F.col("prev_avg_price") != 0,
                    100 * (F.col("avg_price") - F.col("prev_avg_price")) / F.col("prev_avg_price"))
    return out.select("year", "decade", "car_count", "avg_price", "prev_avg_price",
                      change.alias("change_pct")).orderBy("year")


def brand_ranking(star: Star) -> DataFrame:
    """Brands ranked by share, with mean price, tier, model count and price range."""
    f = fact_with(star, "dim_manufacturer")
    g = f.groupBy(F.col("manufacturer__name").alias("manufacturer")).agg(
        _count(), _avg_price(),
        F.count_distinct(F.when(F.col("vehicle_tk") != -1, F.col("vehicle_tk"))).alias("model_count"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    total = F.sum("car_count").over(Window.partitionBy())
    return g.select(
        "manufacturer",
        F.rank().over(Window.orderBy(F.desc("car_count"))).cast("int").alias("rank"),
        "car_count", (100 * F.col("car_count") / total).alias("share_pct"), "avg_price",
        tier("avg_price", domain.BRAND_TIERS, domain.BRAND_TIER_DEFAULT).alias("tier"),
        "model_count", "min_price", "max_price").orderBy("rank", "manufacturer")


CATEGORY_COLUMNS = (("engine_size_class", "dim_engine_size_class"),
                    ("age_category", "dim_age_category"),
                    ("mileage_category", "dim_mileage_category"))


def price_box_summary(star: Star) -> DataFrame:
    """Five-number price summary per engine size class, age and mileage category.

    The fact is joined to the three category dimensions once and unpivoted, so a single
    aggregation computes all groups.
    """
    f = fact_with(star, *[dim for _, dim in CATEGORY_COLUMNS]).where(F.col("price").isNotNull())
    pairs = F.array(*[F.struct(F.lit(name).alias("category_type"),
                               F.col(f"{name}__{name}").alias("category"))
                      for name, _ in CATEGORY_COLUMNS])
    long = f.select(F.explode(pairs).alias("c"), "price").select("c.*", "price")
    return (long.groupBy("category_type", "category").agg(
        F.count("price").alias("n"), F.min("price").cast("double").alias("min"),
        exact_quantile("price", 0.25).alias("q1"), exact_quantile("price", 0.5).alias("median"),
        exact_quantile("price", 0.75).alias("q3"), F.max("price").cast("double").alias("max"))
        .orderBy("category_type", "category"))


def correlation_matrix(star: Star, measures: Sequence[str] = domain.FACT_MEASURES) -> DataFrame:
    """Pearson correlation of every ordered pair of measures, graded against |r|.

    One pass over the fact serves all pairs.  r(x, x) is 1 when x varies, and r(y, x) is r(x, y).
    """
    f = star[domain.FACT]
    pairs = [(x, y) for i, x in enumerate(measures) for y in measures[i:]]
    found = pairwise_pearson(f, measures)
    # Each unordered pair's r serves both orders: (x, y) and (y, x).
    grid = f.sparkSession.createDataFrame(
        [(x, y, a, b) for x, y in pairs for a, b in {(x, y), (y, x)}],
        "x string, y string, ox string, oy string")
    r = F.col("r")
    out = grid.join(found, ["x", "y"], "left").select(
        F.col("ox").alias("x"), F.col("oy").alias("y"),
        F.when((F.col("ox") == F.col("oy")) & r.isNotNull(), F.lit(1.0)).otherwise(r).alias("r"))
    strength = (F.when(F.col("r").isNull(), F.lit(None).cast("string"))
                .when(F.abs("r") >= 0.5, "High").when(F.abs("r") >= 0.3, "Medium")
                .otherwise("Low"))
    return out.select("x", "y", "r", strength.alias("strength"))


def _brand_segments(star: Star) -> DataFrame:
    f = fact_with(star, "dim_manufacturer")
    return (f.groupBy(F.col("manufacturer__name").alias("manufacturer"))
            .agg(F.avg("price").alias("brand_avg"))
            .select("manufacturer",
                    tier("brand_avg", domain.SEGMENTS, domain.SEGMENT_DEFAULT).alias("segment")))


def _with_segments(star: Star, *dims: str) -> DataFrame:
    f = fact_with(star, "dim_manufacturer", *dims).withColumnRenamed(
        "manufacturer__name", "manufacturer")
    # One row per brand: bounded by the manufacturer dimension's size.
    rows = getattr(star, "rows", {}).get("dim_manufacturer")
    return f.join(small_side(_brand_segments(star), rows=rows), "manufacturer", "left")


def segment_performance(star: Star) -> DataFrame:
    """Listings, mean, median and price range for brand segments by brand mean price."""
    f = _with_segments(star)
    return (f.groupBy("segment").agg(
        _count(), F.count_distinct("manufacturer").alias("brands"), _avg_price(),
        exact_quantile("price", 0.5).alias("median_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
        .orderBy(F.desc("avg_price")))


def segment_trends(star: Star, segments: Sequence[str] = ("Luxury", "Budget")) -> DataFrame:
    """Yearly mean price of the chosen segments (luxury against budget by default)."""
    f = _with_segments(star, "dim_date").where(
        F.col("segment").isin(*segments) & (F.col("date__year") != -1))
    return (f.groupBy("segment", F.col("date__year").alias("year")).agg(_count(), _avg_price())
            .orderBy("segment", "year"))


def depreciation_curve(star: Star) -> DataFrame:
    """Mean price by age within each engine size class, and value lost against the
    youngest age present in the class."""
    f = fact_with(star, "dim_engine_size_class").where(F.col("age").isNotNull())
    g = f.groupBy(F.col("engine_size_class__engine_size_class").alias("engine_size_class"),
                  "age").agg(_count(), _avg_price())
    w = Window.partitionBy("engine_size_class").orderBy("age")
    base = F.first("avg_price").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    g = g.withColumn("base_price", base)
    lost = F.when(F.col("base_price") != 0, 100 * (1 - F.col("avg_price") / F.col("base_price")))
    return g.select("engine_size_class", "age", "car_count", "avg_price", "base_price",
                    lost.alias("value_lost_pct")).orderBy("engine_size_class", "age")


def value_for_money(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` (manufacturer, model) pairs with the best fuel economy per 1,000 of price."""
    f = fact_with(star, "dim_vehicle").where(F.col("vehicle_tk") != -1)
    g = f.groupBy(F.col("vehicle__manufacturer_name").alias("manufacturer"),
                  F.col("vehicle__model_name").alias("model")).agg(
        _count(), _avg_price(), F.avg(valid("mpg")).alias("avg_mpg"),
        F.avg(valid("engine_size")).alias("avg_engine_size"))
    score = F.when(F.col("avg_price") > 0, F.col("avg_mpg") / (F.col("avg_price") / 1000))
    return (g.withColumn("score", score).where(F.col("score").isNotNull())
            .orderBy(F.desc("score"), F.asc_nulls_first("manufacturer"), F.asc_nulls_first("model"))
            .limit(k))


def buyer_quadrants(star: Star) -> DataFrame:
    """Cheap or dear against young or old, split at the exact medians."""
    f = star[domain.FACT].where(F.col("price").isNotNull() & F.col("age").isNotNull())
    medians = f.agg(exact_quantile("price", 0.5).alias("_mp"), exact_quantile("age", 0.5).alias("_ma"))
    # A single row: broadcasting it is bounded.
    f = f.crossJoin(F.broadcast(medians))
    price_side = F.when(F.col("price") <= F.col("_mp"), "cheap").otherwise("dear")
    age_side = F.when(F.col("age") <= F.col("_ma"), "young").otherwise("old")
    return (f.groupBy(price_side.alias("price_side"), age_side.alias("age_side"))
            .agg(_count(), _avg_price(), F.avg("age").alias("avg_age"),
                 F.avg("mileage").alias("avg_mileage"))
            .orderBy("price_side", "age_side"))


FACTORS = (("age_category", "age_category__age_category", "dim_age_category"),
           ("mileage_category", "mileage_category__mileage_category", "dim_mileage_category"),
           ("fuel_type", "fuel__type", "dim_fuel"))


def price_factor_effects(star: Star) -> DataFrame:
    """Grand mean price, then each level's mean minus the grand mean for age category,
    mileage category and fuel type.

    One aggregation by all three labels gives a small cube; each factor is re-aggregated
    from it, so the fact is scanned once.
    """
    f = fact_with(star, *[dim for _, _, dim in FACTORS])
    cube = f.groupBy(*[F.col(col).alias(name) for name, col, _ in FACTORS]).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("price").cast("double").alias("psum"),
        F.count("price").alias("pn"))
    grand = cube.agg((F.sum("psum") / F.sum("pn")).alias("grand"), F.sum("rows").alias("total"))
    parts = [grand.select(F.lit("base").alias("factor"), F.lit(None).cast("string").alias("level"),
                          F.col("total").alias("car_count"), F.col("grand").alias("effect"))]
    for name, _, _ in FACTORS:
        lvl = cube.groupBy(F.col(name).alias("level")).agg(
            F.sum("rows").alias("car_count"), (F.sum("psum") / F.sum("pn")).alias("mean"))
        parts.append(lvl.crossJoin(grand).select(
            F.lit(name).alias("factor"), "level", "car_count",
            (F.col("mean") - F.col("grand")).alias("effect")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def hierarchy_shares(star: Star) -> DataFrame:
    """Share of each child within its parent: manufacturers within regions and fuel types
    within decades."""
    f = fact_with(star, "dim_manufacturer", "dim_date", "dim_fuel")
    pairs = F.array(
        F.struct(F.lit("region").alias("p"), F.col("manufacturer__region").alias("parent"),
                 F.col("manufacturer__name").alias("child")),
        F.struct(F.lit("decade").alias("p"), F.col("date__decade").alias("parent"),
                 F.col("fuel__type").alias("child")))
    names = {"region": "region-manufacturer", "decade": "decade-fuel_type"}
    long = f.select(F.explode(pairs).alias("c")).select("c.*")
    g = long.groupBy("p", "parent", "child").agg(F.count(F.lit(1)).alias("car_count"))
    parent_count = F.sum("car_count").over(Window.partitionBy("p", "parent"))
    pairing = F.when(F.col("p") == "region", names["region"]).otherwise(names["decade"])
    return (g.withColumn("parent_count", parent_count)
            .select(pairing.alias("pairing"), "parent", "child", "car_count", "parent_count",
                    (100 * F.col("car_count") / F.col("parent_count")).alias("share_pct"))
            .orderBy("pairing", "parent", "child"))


def distribution_shape(star: Star, bins: int = 20) -> DataFrame:
    """Equal-width price histogram (empty bins included) and price deciles against the
    matching normal quantiles."""
    f = star[domain.FACT].where(F.col("price").isNotNull()).select(
        F.col("price").cast("double").alias("price"))
    stats = f.agg(F.min("price").alias("lo"), F.max("price").alias("hi"),
                  F.avg("price").alias("mean"), F.stddev_samp("price").alias("sd"),
                  *[exact_quantile("price", i / 10).alias(f"d{i}") for i in range(1, 10)])
    width = (F.col("hi") - F.col("lo")) / bins
    idx = F.when(width > 0, F.least(F.floor((F.col("price") - F.col("lo")) / width) + 1,
                                    F.lit(bins))).otherwise(F.lit(1)).cast("int")
    # ``stats`` is one row, so broadcasting it is bounded.
    counts = (f.crossJoin(F.broadcast(stats.select("lo", "hi"))).groupBy(idx.alias("idx"))
              .agg(F.count(F.lit(1)).alias("n")))
    edges = stats.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("idx"), "lo", "hi")
    w = (F.col("hi") - F.col("lo")) / bins
    hist = (edges.join(counts, "idx", "left")
            .select(F.lit("bin").alias("kind"), "idx",
                    (F.col("lo") + (F.col("idx") - 1) * w).alias("lo"),
                    F.when(F.col("idx") == bins, F.col("hi"))
                    .otherwise(F.col("lo") + F.col("idx") * w).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n"),
                    F.lit(None).cast("double").alias("normal")))
    z = ", ".join(f"{i}, d{i}, {normal_quantile(i / 10)!r}D" for i in range(1, 10))
    deciles = stats.selectExpr("mean", "sd", f"stack(9, {z}) as (idx, q, z)").select(
        F.lit("decile").alias("kind"), F.col("idx").cast("int").alias("idx"),
        F.col("q").alias("lo"), F.col("q").alias("hi"), F.lit(None).cast("bigint").alias("n"),
        (F.col("mean") + F.col("sd") * F.col("z")).alias("normal"))
    return hist.unionByName(deciles).orderBy("kind", "idx")


def price_trend_forecast(star: Star, horizon: int = 5) -> DataFrame:
    """Least-squares line through yearly mean prices, projected ``horizon`` years on."""
    pts = _yearly(star).select("year", "avg_price")
    fit = pts.agg(F.regr_slope("avg_price", "year").alias("slope"),
                  F.regr_intercept("avg_price", "year").alias("intercept"),
                  F.count(F.lit(1)).alias("points"),
                  F.min("year").alias("first"), F.max("year").alias("last"))
    years = fit.select(F.explode(F.sequence("first", F.col("last") + horizon)).alias("year"),
                       F.when(F.col("points") >= 2, F.col("slope")).alias("slope"),
                       F.when(F.col("points") >= 2, F.col("intercept")).alias("intercept"))
    return (years.join(pts, "year", "left")
            .select(F.col("year").cast("int").alias("year"), F.col("avg_price").alias("actual"),
                    (F.col("intercept") + F.col("slope") * F.col("year")).alias("fitted"))
            .orderBy("year"))


def price_outliers(star: Star, factor: float = 1.5) -> DataFrame:
    """Rows priced beyond ``factor`` interquartile ranges outside their brand's quartiles."""
    f = fact_with(star, "dim_manufacturer").where(F.col("price").isNotNull()).withColumnRenamed(
        "manufacturer__name", "manufacturer")
    quartiles = f.groupBy(F.col("manufacturer").alias("_m")).agg(
        exact_quantile("price", 0.25).alias("q1"), exact_quantile("price", 0.75).alias("q3"))
    # One row per brand: bounded by the manufacturer dimension's size.
    rows = getattr(star, "rows", {}).get("dim_manufacturer")
    j = f.join(small_side(quartiles, rows=rows), F.col("manufacturer").eqNullSafe(F.col("_m")))
    iqr = F.col("q3") - F.col("q1")
    side = (F.when(F.col("price") < F.col("q1") - factor * iqr, "low")
            .when(F.col("price") > F.col("q3") + factor * iqr, "high"))
    return (j.select("manufacturer", "price", "q1", "q3", side.alias("side"))
            .where(F.col("side").isNotNull()))


def approx_price_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles and median per brand for very large facts.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy of
    the group size) and returns prices that occur in the group.
    """
    f = fact_with(star, "dim_manufacturer").where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (f.groupBy(F.col("manufacturer__name").alias("manufacturer"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("manufacturer", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


TREE_LEVELS = ("region", "country", "segment", "manufacturer", "model")


def market_tree(star: Star) -> DataFrame:
    """The market as a tree: region, country, brand segment, manufacturer and model, each node
    with its cars, mean price and share of the node above it.

    The fact is reduced once to its (manufacturer, vehicle) pairs; the levels and the brands'
    segments come from those.
    """
    pairs = fact_with({**star, domain.FACT: star[domain.FACT].groupBy("manufacturer_tk", "vehicle_tk").agg(
        _count(), F.sum(F.col("price").cast("bigint")).alias("total"), F.count("price").alias("priced"))},
        "dim_manufacturer", "dim_vehicle")
    brand = Window.partitionBy("manufacturer")
    pairs = pairs.select(
        F.col("manufacturer__region").alias("region"), F.col("manufacturer__country").alias("country"),
        F.col("manufacturer__name").alias("manufacturer"), F.col("vehicle__model_name").alias("model"),
        "car_count", "total", "priced").withColumn("segment", tier(
            F.sum("total").over(brand) / F.sum("priced").over(brand), domain.SEGMENTS, domain.SEGMENT_DEFAULT))
    # A node's depth is the number of levels that its subtotal keeps apart.
    nodes = pairs.rollup(*TREE_LEVELS).agg(
        (len(TREE_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("car_count").alias("car_count"), (F.sum("total") / F.sum("priced")).alias("avg_price"))
    above = [F.when(F.col("depth") > i + 1, F.col(c)) for i, c in enumerate(TREE_LEVELS)]
    siblings = Window.partitionBy("depth", *above)
    return nodes.where("depth > 0").select(
        F.element_at(F.array(*map(F.lit, TREE_LEVELS)), F.col("depth")).alias("level"), *TREE_LEVELS, "car_count",
        "avg_price", (100 * F.col("car_count") / F.sum("car_count").over(siblings)).alias("parent_share_pct"))
