"""Product classification with naive Bayes on words, trained on the catalogue's manual labels.

The model is a table of word counts per label. Out-of-fold counts train all cross-validation models
in one pass, so a product's own label never leaks into its prediction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog.enrichment import with_listing
from tallyhouse.catalog.records import load_catalog
from tallyhouse.functions.measures import total
from tallyhouse.functions.text import has_text, match_code
from tallyhouse.layers.gold import build_dim_products
from tallyhouse.layers.silver import load_transactions
from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialise

FOLDS = 10
MIN_LABELLED = 20
SMOOTHING = 0.3


def _out_of_fold_sums(weight: Column) -> Column:
    """Return sums where entry i excludes fold i. The last, for unlabelled rows, uses all folds."""
    return F.array(*(total(weight, F.col("fold") != fold) for fold in range(FOLDS + 1)))


def _predict_labels(examples_df: DataFrame, label_counts_df: DataFrame) -> DataFrame:
    """Predict each product's most likely label among those that co-occur with any of its words."""
    fold = F.col("fold")
    words_df = examples_df.select(
        "stock_code",
        "label",
        fold,
        F.size("words").alias("size"),
        F.explode("words").alias("word"),
    )
    vocab_size = words_df.select("word").distinct().count()
    word_counts_df = (
        words_df.filter(F.isnotnull("label"))
        .groupBy("word", "label")
        .agg(_out_of_fold_sums(F.lit(1)).alias("times"))
    )
    likelihoods_df = (
        salted_join(words_df.drop("label"), word_counts_df, ["word"])
        .filter(F.col("times")[fold] > 0)
        .groupBy("stock_code", "fold", "size", "label")
        .agg(F.sum(F.log1p(F.col("times")[fold] / SMOOTHING)).alias("evidence"))
    )
    score = (
        F.log(F.col("label_products")[fold])
        + F.col("evidence")
        - F.col("size") * F.log(F.col("label_words")[fold] + SMOOTHING * vocab_size)
    )
    return (
        salted_join(likelihoods_df, label_counts_df, ["label"])
        .groupBy("stock_code")
        .agg(F.max_by("label", F.struct(F.round(score, 9), "label")).alias("likeliest"))
    )


def predict_categories(products_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the keyword, catalogue and predicted category of each product with a description.

    Descriptions with only out-of-vocabulary words get the majority label. With too few labelled
    examples to train on, the prediction falls back to the keyword category.
    """
    label = F.col("listing.category")
    # Variants of a product code share a label, so assign them to the same fold to avoid leakage.
    fold = F.when(label.isNotNull(), F.pmod(F.hash(match_code("stock_code")), FOLDS))
    examples_df = materialise(
        with_listing(products_df.filter(has_text("description")), catalog).select(
            "stock_code",
            F.col("category").alias("keyword_category"),
            label.alias("label"),
            fold.otherwise(FOLDS).alias("fold"),
            F.array_distinct(
                F.regexp_extract_all("description", F.lit(r"\pL+"), 0)
            ).alias("words"),
        )
    )
    output_columns = [
        "stock_code",
        "keyword_category",
        F.col("label").alias("catalog_category"),
    ]
    labelled_df = examples_df.filter(F.isnotnull("label"))
    if labelled_df.count() < MIN_LABELLED:
        return examples_df.select(
            *output_columns, F.col("keyword_category").alias("predicted_category")
        )

    label_counts_df = labelled_df.groupBy("label").agg(
        _out_of_fold_sums(F.lit(1)).alias("label_products"),
        _out_of_fold_sums(F.size("words")).alias("label_words"),
    )
    majority_labels_df = (
        label_counts_df.select(
            "label", F.posexplode("label_products").alias("fold", "products")
        )
        .filter(F.col("products") > 0)
        .groupBy("fold")
        .agg(F.max_by("label", F.struct("products", "label")).alias("commonest"))
    )
    prediction = F.coalesce("likeliest", "commonest", "keyword_category")
    return (
        examples_df.join(
            _predict_labels(examples_df, label_counts_df), "stock_code", "left"
        )
        .join(F.broadcast(majority_labels_df), "fold", "left")
        .select(*output_columns, prediction.alias("predicted_category"))
    )


def learned_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product with a description, even if not in the catalogue."""
    products_df = build_dim_products(load_transactions(spark, data_dir))
    return predict_categories(products_df, load_catalog(spark, data_dir))
