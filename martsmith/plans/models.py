"""Learned reports: customer spend clusters, line return and lateness risk,
and a monthly revenue forecast.

Model fitting uses Spark ML, which trains from partitioned data with
tree/gradient aggregations; only fitted parameters (a few numbers per
cluster or feature) come back to the driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.dates import day_diff
from martsmith.operators.resolve import resolved_orders, resolved_parts
from martsmith.plans.customers import customer_order_history
from martsmith.runtime import cut_lineage

# ------------------------------------------------------------ clusters


def _nearest(centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest center (lowest index on ties)."""
    dist = [
        (F.col("f1") - F.lit(c[0])) * (F.col("f1") - F.lit(c[0])) + (F.col("f2") - F.lit(c[1])) * (F.col("f2") - F.lit(c[1]))
        for c in centers
    ]
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        closer = dist[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dist[i]).otherwise(best_d)
    return best


def _farthest(points: DataFrame, centers: list[tuple[float, float]], count: int) -> list[tuple[float, float]]:
    """Up to ``count`` points, each the farthest from all centers before it."""
    found: list[tuple[float, float]] = []
    for _ in range(count):
        apart = F.least(*[(F.col("f1") - a) ** 2 + (F.col("f2") - b) ** 2 for a, b in [*centers, *found] * 2])
        point = points.withColumn("apart", apart).where("apart > 0").orderBy(F.desc("apart"), "f1", "f2").first()
        if point is None:
            break
        found.append((point.f1, point.f2))
    return found


def customer_spend_clusters(clean_orders: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Four spending groups of ordering customers by order count and value.

    Spark ML k-means (k-means|| seeding) gives the start; Lloyd rounds then
    continue until no customer changes cluster, so every centroid is the
    mean of its members and every customer is nearest its own centroid.  A
    cluster without members starts again at the farthest point.
    Each round is one pass over the customers with the centers inlined as
    literals; clusters are numbered by ascending centroid_f2.
    """
    points = cut_lineage(
        customer_order_history(clean_orders)
        .where(F.col("total_value").isNotNull())
        .select(
            "o_custkey",
            F.log1p(F.col("orders").cast("double")).alias("f1"),
            F.log1p(F.greatest(F.col("total_value"), F.lit(0.0))).alias("f2"),
        )
    )
    vectors = VectorAssembler(inputCols=["f1", "f2"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(vectors)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    settled = False
    while not settled:
        assigned = points.withColumn("cluster", _nearest(centers))
        means = assigned.groupBy("cluster").agg(F.avg("f1").alias("f1"), F.avg("f2").alias("f2")).orderBy("cluster")
        moved = [(r.f1, r.f2) for r in means.collect()]
        if not moved:
            break
        full = len(moved) == len(centers)
        moved += _farthest(points, moved, k - len(moved))
        settled = (full or len(moved) == len(centers) < k) and not points.where(_nearest(centers) != _nearest(moved)).limit(1).count()
        centers = moved
    assigned = points.withColumn("_c", _nearest(centers))
    means = assigned.groupBy("_c").agg(F.avg("f1").alias("centroid_f1"), F.avg("f2").alias("centroid_f2"))
    order = {
        r._c: i
        for i, r in enumerate(sorted(means.collect(), key=lambda r: (r.centroid_f2, r.centroid_f1)))
    }
    relabel = F.create_map(*[x for kv in order.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return assigned.join(F.broadcast(means), "_c").select(
        "o_custkey", "f1", "f2", relabel[F.col("_c")].alias("cluster"), "centroid_f1", "centroid_f2"
    )


# ------------------------------------------------------------ classifiers


def _auc(scored: DataFrame, label: str) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored))


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_v" for c in categorical] + numeric, outputCol="features", handleInvalid="keep"
    )
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _fit_and_score(
    spark, lines: DataFrame, train: Column, categorical: list[str], numeric: list[str], label: str, model_path: str
) -> DataFrame:
    lines = cut_lineage(lines)
    train_rows = lines.where(train)
    test_rows = lines.where(~train)
    fitted = _classifier(categorical, numeric, label).fit(train_rows)
    fitted.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(test_rows)
    return spark.createDataFrame(
        [(train_rows.count(), test_rows.count(), _auc(scored, label))],
        "train_lines bigint, test_lines bigint, auc double",
    )


def _type_words(p_type: Column) -> list[Column]:
    """The three words of a part type (unknown words as ``?``)."""
    words = F.split(F.coalesce(p_type, F.lit("?")), " ")
    return [F.coalesce(F.get(words, i), F.lit("?")).alias(f"type_{i}") for i in range(3)]


def return_risk_model(lines: DataFrame, clean_part: DataFrame, model_path: str, split: str = "1994-01-01") -> DataFrame:
    """Chance that a received line is returned (flag R), learned on lines
    shipped before ``split`` and scored on the later ones.

    Features known at delivery: discount, quantity, price, tax, ship mode and
    instruction, days late against the commit date, transit days, and the
    part type's words.  Returns counts and the test AUC; the fitted pipeline
    is saved at ``model_path``.
    """
    parts = resolved_parts(clean_part)
    received = lines.where(F.col("l_returnflag").isin("A", "R") & F.col("l_shipdate").isNotNull())
    data = received.join(parts, received.l_partkey == parts.p_partkey, "left").select(
        (F.col("l_returnflag") == "R").cast("double").alias("label"),
        (F.col("l_shipdate") < F.lit(split).cast("date")).alias("_train"),
        F.coalesce("l_discount", F.lit(0.0)).alias("discount"),
        F.coalesce("l_quantity", F.lit(0.0)).alias("quantity"),
        F.coalesce("l_extendedprice", F.lit(0.0)).alias("price"),
        F.coalesce("l_tax", F.lit(0.0)).alias("tax"),
        F.coalesce(day_diff("l_receiptdate", "l_commitdate"), F.lit(0)).cast("double").alias("days_late"),
        F.coalesce(day_diff("l_receiptdate", "l_shipdate"), F.lit(0)).cast("double").alias("transit_days"),
        (F.coalesce(day_diff("l_receiptdate", "l_commitdate"), F.lit(0)) > 0).cast("double").alias("is_late"),
        F.coalesce("l_shipmode", F.lit("?")).alias("shipmode"),
        F.coalesce("l_shipinstruct", F.lit("?")).alias("shipinstruct"),
        *_type_words(F.col("p_type")),
    )
    return _fit_and_score(
        lines.sparkSession,
        data,
        F.col("_train"),
        ["shipmode", "shipinstruct", "type_0", "type_1", "type_2"],
        ["discount", "quantity", "price", "tax", "days_late", "transit_days", "is_late"],
        "label",
        model_path,
    )


def late_delivery_model(
    lines: DataFrame, clean_orders: DataFrame, model_path: str, split: str = "1996-01-01"
) -> DataFrame:
    """Chance, known at shipping, that a line is received after its commit
    date; trained on lines shipped before ``split``, tested on later ones.

    Features: ship mode and instruction, order priority, days between ship
    and commit, quantity, discount and price.
    """
    priorities = resolved_orders(clean_orders).select("o_orderkey", "o_orderpriority")
    known = lines.where(
        F.col("l_shipdate").isNotNull() & F.col("l_commitdate").isNotNull() & F.col("l_receiptdate").isNotNull()
    )
    data = known.join(priorities, known.l_orderkey == priorities.o_orderkey, "left").select(
        (F.col("l_receiptdate") > F.col("l_commitdate")).cast("double").alias("label"),
        (F.col("l_shipdate") < F.lit(split).cast("date")).alias("_train"),
        day_diff("l_commitdate", "l_shipdate").cast("double").alias("slack_days"),
        F.coalesce("l_quantity", F.lit(0.0)).alias("quantity"),
        F.coalesce("l_discount", F.lit(0.0)).alias("discount"),
        F.coalesce("l_extendedprice", F.lit(0.0)).alias("price"),
        F.coalesce("l_shipmode", F.lit("?")).alias("shipmode"),
        F.coalesce("l_shipinstruct", F.lit("?")).alias("shipinstruct"),
        F.coalesce("o_orderpriority", F.lit("?")).alias("priority"),
    )
    return _fit_and_score(
        lines.sparkSession,
        data,
        F.col("_train"),
        ["shipmode", "shipinstruct", "priority"],
        ["slack_days", "quantity", "discount", "price"],
        "label",
        model_path,
    )


# ------------------------------------------------------------ forecast


def monthly_revenue_forecast(monthly: DataFrame, last_day: date | None, horizon: int = 3) -> DataFrame:
    """The next ``horizon`` months of net revenue per nation.

    ``monthly`` has ``n_name``, ``order_month`` (yyyy-MM) and ``revenue``, and
    its orders end on ``last_day``.  A month that has not ended by then is left
    out, and every nation's forecast begins with the month after the last full one.  A linear trend is
    fitted by least squares to all full months.  The fit is one aggregation per
    nation, so no series is gathered.
    """
    after = (last_day or date(1970, 1, 1)) + timedelta(days=1)
    first = after.year * 12 + after.month - 1  # the first month without all its days
    idx = F.substring("order_month", 1, 4).cast("int") * 12 + F.substring("order_month", 6, 2).cast("int") - 1
    full = monthly.withColumn("t", (idx - first).cast("double")).where("t < 0")
    fit = full.groupBy("n_name").agg(
        F.count(F.lit(1)).alias("fitted_months"),
        F.avg("t").alias("_tm"),
        F.avg("revenue").alias("_ym"),
        F.covar_pop("t", "revenue").alias("_cov"),
        F.var_pop("t").alias("_var"),
    )
    slope = F.coalesce(F.try_divide("_cov", F.nullif("_var", F.lit(0.0))), F.lit(0.0))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_t")
    month = F.date_format(F.add_months(F.lit(date(after.year, after.month, 1)), F.col("_t")), "yyyy-MM")
    return fit.select("*", slope.alias("trend_per_month"), ahead).select(
        "n_name",
        month.alias("forecast_month"),
        (F.col("_t") + 1).alias("months_ahead"),
        (F.col("_ym") + F.col("trend_per_month") * (F.col("_t") - F.col("_tm"))).alias("forecast_revenue"),
        "trend_per_month",
        "fitted_months",
    )


def nation_monthly_revenue(lines, clean_orders, clean_customer, nation) -> DataFrame:
    """Monthly net revenue per customer nation (the forecast's history)."""
    from martsmith.plans.revenue import running_monthly_revenue

    return running_monthly_revenue(lines, clean_orders, clean_customer, nation).select(
        "n_name", "order_month", "revenue"
    )


__all__ = [
    "customer_spend_clusters",
    "late_delivery_model",
    "monthly_revenue_forecast",
    "nation_monthly_revenue",
    "return_risk_model",
]
