"""Predict a product's category from its name, product line and cost."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of feature hashing buckets. The model has one weight per category and bucket.
NUM_HASH_FEATURES = 2**16
_SMOOTHING = 0.1


def predict_categories(training: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` to product dimension rows using naive Bayes.

    ``training`` holds product rows with a known category and is scanned twice. If it is empty, both columns are null.
    """
    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training)
    if not indexer.labels:
        return products.selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    model = NaiveBayes(smoothing=_SMOOTHING).fit(
        hashing_tf.transform(_with_feature_tokens(indexer.transform(training)))
    )
    return model.transform(hashing_tf.transform(_with_feature_tokens(products))).select(
        *products.columns,
        F.get(F.lit(indexer.labels), F.col("prediction").cast("int")).alias(
            "predicted_category"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _with_feature_tokens(products: DataFrame) -> DataFrame:
    """Add ``words``: all lowercased name tokens, plus one token each for the product line and log2 cost bucket."""
    name_tokens = F.regexp_extract_all(
        F.lower(F.upper(F.ifnull("product_name", F.lit("")))),
        F.lit(r"[\p{L}\p{N}]+"),
        0,
    )
    line_token = F.concat_ws(":", F.lit("line"), "product_line")
    cost_token = F.concat_ws(":", F.lit("cost:"), F.floor(F.log2("cost")))
    return products.withColumn(
        "words", F.concat(name_tokens, F.array(line_token, cost_token))
    )
