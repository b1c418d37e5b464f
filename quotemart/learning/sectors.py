"""Sector classification from company descriptions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    md5,
    substring,
    when,
)

from quotemart.operators.frames import max_per_key
from quotemart.schemas import EXTRACTED_AT, SECTORS
from quotemart.sources.scratch import materialize

# Tickers whose MD5 digest starts with one of these digits (3/16 of them) form the holdout set.
_HOLDOUT_HASH_DIGITS = ("0", "1", "2")

# Feature hashing needs no vocabulary, so the model size is independent of the corpus.
_WORD_BUCKETS = 1 << 16

# Most buckets are empty, so add-one smoothing would dominate the word counts of small sectors.
_SMOOTHING = 0.005


def get_latest_descriptions(raw_profiles_df: DataFrame) -> DataFrame:
    """Return each ticker's latest non-null description as ``text``."""
    descriptions_df = raw_profiles_df.where(isnotnull("Description")).select(
        col("symbol").alias("ticker"), EXTRACTED_AT, col("Description").alias("text")
    )
    return max_per_key(descriptions_df, ["ticker"], (EXTRACTED_AT, "text")).drop(
        EXTRACTED_AT
    )


def predict_sectors(companies_df: DataFrame, descriptions_df: DataFrame) -> DataFrame:
    """Predict each company's sector from its description using naive Bayes.

    Companies with a sector in ``SECTORS`` get the ``role`` 'train' or 'test' based on a hash of the
    ticker; the others are 'unlabelled'. If the training set is empty, every prediction defaults
    to the first entry of ``SECTORS``.
    """
    is_labelled = col("sector").isin(*SECTORS)
    is_holdout = substring(md5("ticker"), 1, 1).isin(*_HOLDOUT_HASH_DIGITS)
    role = (
        when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    examples_df = materialize(
        companies_df.join(descriptions_df, "ticker", "left").select(
            "ticker",
            "sector",
            role.alias("role"),
            coalesce("text", lit("")).alias("text"),
        ),
        "descriptions",
    )
    train_df = examples_df.where(col("role") == "train")
    if train_df.isEmpty():
        predicted_sector = lit(SECTORS[0])
    else:
        stages = [
            StringIndexer(
                inputCol="sector",
                outputCol="label",
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            ),
            RegexTokenizer(
                inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"
            ),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS
            ),
            NaiveBayes(smoothing=_SMOOTHING),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        examples_df = model.transform(examples_df)
        predicted_sector = lit(model.stages[0].labels)[col("prediction").cast("int")]
    return examples_df.select(
        "ticker", "sector", "role", predicted_sector.alias("suggested_sector")
    )


def compute_holdout_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute the accuracy of the predicted sectors on the 'test' split."""
    is_correct = (col("suggested_sector") == col("sector")).cast("double")
    return predictions_df.where(col("role") == "test").agg(
        count("*").alias("test_tickers"), avg(is_correct).alias("accuracy")
    )
