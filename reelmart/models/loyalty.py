"""Customer retention prediction and segmentation."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    col,
    collect_set,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    max_by,
    stddev_pop,
    struct,
    when,
)

from reelmart.models.linear import fit_linear
from reelmart.rules import SEED
from reelmart.sources.scratch import materialize
from reelmart.warehouse import Source, Warehouse, open_warehouse

Point = Sequence[float]


def predict_customer_return(
    spark: SparkSession, source: Source, *, year: int = 2026
) -> DataFrame:
    """Predict the probability that each customer active in ``year - 1`` buys again in ``year``.

    A logistic regression on recency, frequency and tenure is trained on the previous year's
    outcomes, so sales from ``year`` never leak into the scores. ``returned`` holds the actual
    outcome. With less training data, the model stays closer to a prior in which the probability
    decreases with the time since the last purchase.
    """
    customers_df = materialize(
        _aggregate_by_customer(
            open_warehouse(spark, source),
            _aggregate_history_before(year - 1).alias("then"),
            _aggregate_history_before(year).alias("now"),
        ).filter("then.last_year > 0 or now.last_year > 0")
    )
    training_df = customers_df.select("then.*").filter("last_year > 0")
    recency = col("recency_days")
    purchases = col("purchases")
    features = [
        lit(1),
        recency / 365,
        log(recency),
        log(purchases),
        log("last_year"),
        log("tenure_days"),
        log("last_year") * recency / 365,
    ]

    def sigmoid(log_odds: Column) -> Column:
        return 1 / (1 + exp(-log_odds))

    def log_loss_derivatives(log_odds: Column) -> tuple[Column, Column]:
        probability = sigmoid(log_odds)
        return probability - col("returned").cast("double"), probability * (
            1 - probability
        )

    prior = [1, -2, *[0] * (len(features) - 2)]
    log_odds = fit_linear(
        training_df, features, log_loss_derivatives, prior=prior, firmness=1
    )
    score = sigmoid(log_odds).alias("return_score")
    scoring_df = customers_df.select("customer_key", "now.*").filter("last_year > 0")
    return scoring_df.select("customer_key", purchases, recency, "returned", score)


def segment_customers(
    spark: SparkSession, source: Source, *, segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster customers by purchase recency, frequency and online share using k-means.

    Recency and frequency are log-transformed, and all three features are standardised. Segments
    are numbered starting with the most recently active. Fewer than ``segments`` are returned only
    if there are fewer distinct feature vectors.
    """
    customers_df = materialize(
        _aggregate_by_customer(
            open_warehouse(spark, source),
            F.count("*").alias("purchases"),
            F.max("full_date").alias("last_date"),
            (count_if("is_online") / F.count("*")).alias("online_share"),
        )
    )
    latest_date = lit(customers_df.agg(F.max("last_date")).first()[0]).cast("date")
    recency = datediff(latest_date, "last_date").alias("recency_days")
    customers_df = customers_df.select(
        "customer_key", "purchases", recency, "online_share"
    )
    features = _standardise_features(
        customers_df, [log1p("recency_days"), log("purchases"), col("online_share")]
    )
    # Many customers share a feature vector, so deduplicate the points and weight them by count.
    points_df = materialize(
        customers_df.groupBy(features.alias("point")).agg(F.count("*").alias("weight"))
    )
    centroids = _fit_centroids(points_df, segments, seed)
    features_df = customers_df.withColumn("point", features)
    return features_df.withColumn(
        "segment", _nearest_centroid(centroids)["segment"]
    ).drop("point")


def _aggregate_by_customer(warehouse: Warehouse, *aggregates: Column) -> DataFrame:
    """Aggregate dated transactions per known customer, deduplicating replayed transactions."""
    return (
        warehouse.sales(date=["full_date", "sale_year"])
        .select("transaction_id", "customer_key", "full_date", "sale_year", "is_online")
        .distinct()
        .groupBy("customer_key")
        .agg(*aggregates)
        .join(warehouse["customer_dt"].select("customer_key"), "customer_key")
    )


def _aggregate_history_before(year: int) -> Column:
    """Aggregate a customer's features as of the start of ``year``, plus the ``returned`` label."""
    year_start = lit(date(year, 1, 1))
    sale_year = col("sale_year")
    prior_sale_date = when(sale_year < year, col("full_date"))
    return struct(
        F.count(prior_sale_date).alias("purchases"),
        count_if(sale_year == year - 1).alias("last_year"),
        datediff(year_start, F.max(prior_sale_date)).alias("recency_days"),
        datediff(year_start, F.min(prior_sale_date)).alias("tenure_days"),
        bool_or(sale_year == year).alias("returned"),
    )


def _standardise_features(rows: DataFrame, features: Sequence[Column]) -> Column:
    """Return the features as an array of z-scores. Constant features are set to 0."""
    stats = rows.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    return array(
        *(
            (feature - mean) / stddev if has_variance else lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(features, stats)
        )
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the squared ``distance`` and ``segment`` of the centroid nearest to ``point``."""

    def squared_distance(centroid: Point) -> Column:
        diffs = [col("point")[axis] - value for axis, value in enumerate(centroid)]
        return sum((diff * diff for diff in diffs), lit(0.0))

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"), lit(segment).alias("segment")
        )
        for segment, centroid in enumerate(centroids or [()])
    )
    return array_min(array(*candidates))


def _fit_centroids(points_df: DataFrame, count: int, seed: int) -> list[Point]:
    """Return centroids of ``count`` non-empty clusters, or all points if at most ``count``."""
    head_rows = points_df.limit(count + 1).collect()
    if len(head_rows) <= count:
        return sorted(row.point for row in head_rows)
    kmeans = KMeans(
        k=count, seed=seed, weightCol="weight", maxIter=100, tol=1e-3, initSteps=3
    )
    model = kmeans.fit(points_df.withColumn("features", array_to_vector("point")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # K-means can leave empty clusters. Reseed each with the point farthest from any centroid.
    while True:
        assignments_df = points_df.select(
            "point", _nearest_centroid(centroids).alias("to")
        ).select("point", "to.*")
        used_segments, farthest_point = assignments_df.agg(
            collect_set("segment"), max_by("point", "distance")
        ).first()
        if len(used_segments) == count:
            return sorted(centroids)
        centroids = [*(centroids[segment] for segment in used_segments), farthest_point]
