"""Weighted mixing of sources by hash-threshold sampling, without sorting the documents.

Each document has a deterministic sampling hash of its id (``draw``). A source is repeated for as
many full epochs as its target allows, and documents whose hash is below a threshold are included
once more. A histogram of word counts by source and leading hash bits locates the bucket containing
the threshold. Only that bucket is refined by the next bits, until it holds a single document.
Because the hashes are fixed, the mix for a smaller budget is a subset of the mix for any larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_mod,
    when,
    xxhash64,
)

from quotemart.llm.frames import broadcast_if_small, document_id, unique_column_name
from quotemart.operators.frames import union_all
from quotemart.sources.scratch import materialize

HASH_BITS = 60
BUCKET_BITS = 10
MAX_BROADCAST_SOURCES = 100_000


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. A null text counts as 0."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, in code point order with nulls last.

    Sources can have high cardinality (e.g. web hosts), so they are numbered within range
    partitions, and only the partition sizes go through a single-partition window.
    """
    order = col("source").asc_nulls_last()
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    sources = materialize(
        partitioned.withColumn("range", spark_partition_id()), "mix-order"
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = sources.groupBy("range").count().select("range", offset.alias("before"))
    index = (
        col("before")
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weights = array(*(lit(float(w)) for w in weight_cycle))
    weight = get(weights, (index % len(weight_cycle)).cast("int"))
    return sources.join(offsets, "range").select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute sampling thresholds for each budget, given as a multiple of the words in ``docs``.

    ``weights`` has the columns ``source`` and ``weight``. A source's target is its weighted share
    of the budget, capped at ``max_epochs`` times its size. The excess is redistributed to the other
    sources by weight. The sampled word count is within half a document of the target. Returns one
    row per ``source`` and ``budget``, with ``source_size``, ``target``, the number of full
    ``epochs``, ``threshold`` and ``seed``.

    A null source is treated like any other. A source with no positive weight or no words has a
    target of 0. Multiple weights for a source are summed. Empty input gives an empty plan.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "give at least one budget, none negative, and allow at least one epoch"
        )
    doc_sizes = docs.select(
        "source", _sampling_hash(lit(seed)).alias("draw"), word_count().alias("size")
    )
    doc_sizes = materialize(doc_sizes, "mix-sizes")
    sources = (
        union_all(
            [doc_sizes.select("source", "size"), weights.select("source", "weight")]
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight"),
        )
    )
    sources = materialize(sources.where(col("source_size").isNotNull()), "mix-sources")
    targets = union_all(
        _allocate_budget(sources, float(budget), max_epochs) for budget in set(budgets)
    )

    target_words = F.round("target").cast("long")
    epochs = expr("cast(round(target) AS long) div nullif(source_size, 0)")
    remainders = targets.withColumn("missing", try_mod(target_words, "source_size"))
    thresholds = _compute_thresholds(doc_sizes, remainders.where(col("missing") > 0))
    join_condition = col("source").eqNullSafe(col("of")) & (
        col("budget") == col("under")
    )
    plan = targets.join(thresholds, join_condition, "left").select(
        *targets.columns,
        coalesce(epochs, lit(0)).cast("int").alias("epochs"),
        coalesce("threshold", lit(0)).alias("threshold"),
        lit(seed).alias("seed"),
    )
    return materialize(plan, "mix-plan")


def with_copy_counts(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0
) -> DataFrame:
    """Add ``copies`` (the document's count in the mix), ``source_size`` and ``target``.

    Null and empty texts have zero words and are sampled like any other document. Long documents are
    never truncated. Rows with the same id, or with null ids and the same text, share a hash and are
    included or excluded together. Sources missing from the plan get zero copies. Empty input gives
    an empty result, and existing columns with these three names are replaced.
    """
    rule_col_name = unique_column_name(docs, "rule")
    rules = plan.where(col("budget") == budget).select(struct("*").alias(rule_col_name))
    rule = col(rule_col_name)
    copies = rule["epochs"] + (_sampling_hash(rule["seed"]) < rule["threshold"]).cast(
        "int"
    )
    plan_cols = {name: rule[name] for name in ("source_size", "target")}
    join_condition = col("source").eqNullSafe(rule["source"])
    return (
        docs.join(
            broadcast_if_small(rules, MAX_BROADCAST_SOURCES), join_condition, "left"
        )
        .withColumns({**plan_cols, "copies": coalesce(copies, lit(0))})
        .drop(rule_col_name)
    )


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its count from ``with_copy_counts``."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    with_counts = with_copy_counts(packed, plan, budget)
    return with_counts.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _sampling_hash(seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(document_id(), seed), 64 - HASH_BITS)


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    size = col("source_size")
    weight = col("weight")
    max_words = size * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        rate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if rate <= words_per_weight:
            break
        words_per_weight = rate
    target = least(weight * words_per_weight, max_words.cast("double"))
    return sources.select(
        "source", lit(budget).alias("budget"), size, target.alias("target")
    )


def _compute_thresholds(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the hash cutoff that samples ``missing`` words per source (``of``) and budget (``under``)."""
    boundary = remainders.selectExpr(
        "source AS of", "budget AS under", "missing", "0L AS bucket"
    )
    num_thresholds = boundary.count()
    bucket_window = Window.partitionBy("of", "under").orderBy("bucket")
    words_before = F.sum("words").over(bucket_window) - col("words")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        in_bucket = col("source").eqNullSafe(col("of")) & (
            shiftright("draw", shift + BUCKET_BITS) == col("bucket")
        )
        histogram = (
            doc_sizes.where(col("size") > 0)
            .join(
                (
                    broadcast(boundary)
                    if num_thresholds <= MAX_BROADCAST_SOURCES
                    else boundary
                ),
                in_bucket,
            )
            .groupBy(
                "of", "under", "missing", shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("least"),
                F.max("draw").alias("greatest"),
            )
        )
        boundary = histogram.withColumn("missing", col("missing") - words_before)
        boundary = materialize(
            boundary.where("0 <= missing AND missing < words"), "mix-boundary"
        )
        if boundary.where("least < greatest").isEmpty():
            break
    round_up = (2 * col("missing") > col("words")).cast("long")
    return boundary.select("of", "under", (col("least") + round_up).alias("threshold"))
