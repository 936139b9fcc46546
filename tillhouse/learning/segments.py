"""Customer segmentation by purchasing behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import build_customer_profiles
from tillhouse.sources.scratch import materialize

FEATURE_COLUMNS = ("recencia", "frecuencia", "revenue_bruto")


def segment_customers(
    facts: DataFrame, customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each buyer a k-means segment based on recency, frequency and revenue (RFM).

    The features are long-tailed, so they are log-transformed and standardised; otherwise a few
    wholesalers would dominate the clustering.
    """
    profiles = build_customer_profiles(facts, customers).select(
        "customer_id", *FEATURE_COLUMNS
    )
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segmento", F.lit(0))
    log_features = F.array(
        *(F.log1p(F.greatest(column, F.lit(0))) for column in FEATURE_COLUMNS)
    )
    vectors = profiles.withColumn("point", array_to_vector(log_features))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct points than clusters.
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005, solver="row"),
    ]
    model = Pipeline(stages=stages).fit(vectors)
    return model.transform(vectors).select(
        *profiles.columns, F.col("prediction").alias("segmento")
    )
