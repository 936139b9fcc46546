"""Predict a product's category from the tokens in its name."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import words
from tillhouse.tables import TEXT
from tillhouse.vocabulary import CATEGORIES, NO_DESCRIPTION

TRAINING = "entrenamiento"
TEST = "prueba"
UNLABELLED = "sin_etiqueta"

# One in every N labelled products is held out for evaluation.
TEST_SPLIT_MODULUS = 5
# Feature hashing dimension, which keeps the model size independent of the catalog size.
NUM_FEATURES = 2**16


def predict_categories(products_df: DataFrame) -> DataFrame:
    """Return each named product with its dataset split and naive Bayes category prediction."""
    split = (
        F.when(~F.col("categoria").isin(*CATEGORIES), UNLABELLED)
        .when(F.col("producto_id") % TEST_SPLIT_MODULUS == 0, TEST)
        .otherwise(TRAINING)
    )
    dataset_df = products_df.where(F.col("nombre") != NO_DESCRIPTION).withColumns(
        {"conjunto": split, "words": words("nombre")}
    )
    train_df = dataset_df.where(F.col("conjunto") == TRAINING)
    labels = sorted(
        label for (label,) in train_df.select("categoria").distinct().collect()
    )
    predicted_category = F.lit(None).cast(TEXT)
    if labels:
        hashing_tf = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        )
        label = F.array_position(F.lit(labels), F.col("categoria")) - 1
        model = Pipeline(stages=[hashing_tf, NaiveBayes()]).fit(
            train_df.withColumn("label", label)
        )
        dataset_df = model.transform(dataset_df)
        predicted_category = F.lit(labels)[F.col("prediction").cast("int")]
    return dataset_df.select(
        "producto_id",
        "stock_code",
        "conjunto",
        "categoria",
        predicted_category.alias("categoria_predicha"),
    )


def compute_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the fraction of test products whose predicted category matches the stored one."""
    is_correct = F.col("categoria") == F.col("categoria_predicha")
    return (
        predictions_df.where(F.col("conjunto") == TEST)
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
    )
