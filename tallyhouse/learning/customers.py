"""Segmentation and repeat purchase prediction for registered customers.

Models are fitted with Spark ML, then their parameters are applied as plain column expressions.
These compile with the rest of the query and avoid serialising the model and its session per task.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.layers.gold import load_fact
from tallyhouse.layers.silver import is_purchase
from tallyhouse.learning.history import add_age_in_days
from tallyhouse.learning.scaling import standardise
from tallyhouse.reports.customers import compute_rfm_metrics
from tallyhouse.storage.scratch import materialise


def segment_customers(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means `segment` to the output of `compute_rfm_metrics`, numbered by descending spend.

    The metrics are long-tailed, so they are log-transformed and scaled to unit variance first.
    """
    features = {
        f"scaled_{name}": F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in ("recency_days", "frequency", "monetary")
    }
    features_df = standardise(rfm_df, **features).withColumn(
        "features", array_to_vector(F.array(*features))
    )
    if features_df.isEmpty():
        return rfm_df.withColumn("segment", F.lit(1))
    centroids = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005)
        .fit(features_df)
        .clusterCenters()
    )
    distances = F.array(
        *(
            sum((F.col(x) - float(c)) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    clustered_df = features_df.withColumn(
        "cluster", F.array_position(distances, F.array_min(distances))
    )
    cluster_spend = (
        clustered_df.groupBy("cluster")
        .agg(F.avg("scaled_monetary").alias("mean"))
        .collect()
    )
    ranked_clusters = [
        row.cluster for row in sorted(cluster_spend, key=lambda row: -row.mean)
    ]
    segment = F.array_position(F.lit(ranked_clusters), F.col("cluster")).cast("int")
    return clustered_df.select(*rfm_df.columns, segment.alias("segment"))


def _build_customer_snapshots(
    fact_df: DataFrame, horizon_days: int, num_training_cutoffs: int
) -> DataFrame:
    """Build point-in-time features and labels per customer and `cut_off` (days before the end)."""
    daily_df = fact_df.groupBy("customer_id", "date_id").agg(
        F.count_if(is_purchase()).alias("lines")
    )
    cutoffs = [horizon_days * (step + 1) for step in range(num_training_cutoffs + 1)]
    days_before = F.col("age") - F.col("cut_off")
    is_observed = days_before >= 0
    recency = F.min(F.when(is_observed, days_before))
    features = [
        recency,
        F.max(days_before),
        F.count_if(is_observed),
        F.count_if(days_before.between(0, horizon_days)),
        F.count_if(days_before.between(0, 4 * horizon_days)),
        total("lines", is_observed),
    ]
    return (
        add_age_in_days(daily_df)
        .filter(F.col("lines") > 0)
        .withColumn("cut_off", F.explode(F.lit(cutoffs)))
        .groupBy("customer_id", "cut_off")
        .agg(
            recency.alias("recency_days"),
            F.bool_or(days_before.between(-horizon_days, -1)).alias("bought_again"),
            F.array(*map(F.log1p, features)).alias("features"),
        )
        .filter(F.isnotnull("recency_days"))
    )


def predict_repeat_purchase(
    fact_df: DataFrame, horizon_days: int = 90, num_training_cutoffs: int = 4
) -> DataFrame:
    """Predict each customer's probability of buying again in the held-out last `horizon_days`.

    Fits a logistic regression on recency, tenure and frequency at `num_training_cutoffs` earlier
    cutoffs, one horizon apart, whose labels are all known at prediction time. The default of four
    90-day horizons covers every season.
    """
    snapshots_df = materialise(
        _build_customer_snapshots(fact_df, horizon_days, num_training_cutoffs)
    )
    training_df = snapshots_df.filter(F.col("cut_off") > horizon_days).withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("bought_again").cast("double"),
        }
    )
    positive_count, total_count = training_df.agg(
        F.count_if("bought_again"), F.count("*")
    ).first()
    if 0 < positive_count < total_count:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
        terms = [
            F.col("features")[i] * float(w) for i, w in enumerate(model.coefficients)
        ]
        probability = 1 / (1 + F.exp(-model.intercept - sum(terms)))
    else:
        probability = F.lit((positive_count + 1) / (total_count + 2))
    return snapshots_df.filter(F.col("cut_off") == horizon_days).select(
        "customer_id",
        "recency_days",
        "bought_again",
        probability.alias("repeat_probability"),
    )


def learned_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registered customers into five segments by recency, frequency and monetary value."""
    return segment_customers(compute_rfm_metrics(load_fact(spark, data_dir)))


def learned_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the last 90 days."""
    return predict_repeat_purchase(load_fact(spark, data_dir))
