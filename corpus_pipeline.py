"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``labels`` and ``benchmark``
tables. Its output is materialized as Parquet and read back as the next stage's ``docs``, so losing
an executor recomputes at most the current stage.

Every stage processes texts of any length without truncation, preserves its input columns whatever
their names, and returns empty output for empty input. Null and empty texts pass all three filters,
and a row without an id is identified by its text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemart.llm.decontamination import decontaminate
from quotemart.llm.jaccard_join import drop_near_duplicates
from quotemart.llm.mixing import assign_round_robin_weights, plan_mix, apply_mix
from quotemart.llm.queries import NUM_SHARDS, read_table, read_training_labels
from quotemart.llm.sharding import assign_shards, write_shards
from quotemart.llm.toxicity import drop_toxic, fit_toxicity_from_labels
from quotemart.session import build_session
from quotemart.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on ``docs`` and drop flagged rows. Duplicates get the same result."""
    return drop_toxic(
        docs, fit_toxicity_from_labels(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster linked by 0.8 Jaccard on 5-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of each document that contains a benchmark item anywhere in its text."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to round-robin weights 1, 2, 3 (max 3 copies per row)."""
    return apply_mix(docs, plan_mix(docs, assign_round_robin_weights(docs)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a unique (``shard``, ``slot``), overwriting both."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("destination", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.folder), args.destination)


if __name__ == "__main__":
    main()
