import random

import pytest

from quotemart.llm.mixing import (
    assign_round_robin_weights,
    plan_mix,
    apply_mix,
    with_copy_counts,
    word_count,
)
from quotemart.sources.inputs import literal_rows
from tests.builders import to_sorted_tuples


def make_corpus_df(spark, sizes_by_source: dict):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return literal_rows(
        spark, rows_with_ids, "doc_id long, source string, text string"
    ).repartition(3)


def weights(spark, **by_source):
    return literal_rows(spark, by_source.items(), "source string, weight int")


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = make_corpus_df(spark, dict.fromkeys([None, "b", "𝔸", "B", "￮"], [1]))
    assert to_sorted_tuples(assign_round_robin_weights(docs)) == [
        ("B", 1),
        ("b", 2),
        ("￮", 3),
        ("𝔸", 1),
        (None, 2),
    ]


def test_round_robin_weights_continue_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [*(f"host-{i:04}" for i in range(1000)), None]
    result = assign_round_robin_weights(
        make_corpus_df(session, dict.fromkeys(reversed(names), [1, 2]))
    )
    assert len(result.inputFiles()) > 1
    assert to_sorted_tuples(result) == [
        (name, i % 3 + 1) for i, name in enumerate(names)
    ]


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # Splitting 1,000 words 1:1:2 gives "tiny" 250, which exceeds its cap. Redistributing the
    # excess then pushes "small" from 250 past its cap of 270.
    docs = make_corpus_df(
        spark, {"tiny": [10], "small": [45] * 2, "large": [10] * 90, "blank": [0]}
    )
    plan = plan_mix(docs, weights(spark, tiny=1, small=1, large=2, blank=5, absent=9))
    assert to_sorted_tuples(plan, "source", "source_size", "target", "epochs") == [
        ("blank", 0, 0, 0),
        ("large", 900, 700, 0),
        ("small", 90, 270, 3),
        ("tiny", 10, 30, 3),
    ]
    sampled = apply_mix(docs, plan)
    assert to_sorted_tuples(sampled.groupBy("source").count()) == [
        ("large", 70),
        ("small", 6),
        ("tiny", 3),
    ]


def test_mixes_are_within_half_a_document_of_target_and_nested_across_budgets(spark):
    rng = random.Random(2)
    doc_counts = {"hot": 4000, "a": 900, None: 500, "b": 3}
    docs = make_corpus_df(
        spark,
        {name: rng.choices(range(40), k=count) for name, count in doc_counts.items()},
    )
    budgets = (0.0, 0.1, 0.55, 1.0, 5.0)
    plan = plan_mix(docs, assign_round_robin_weights(docs), budgets)
    previous_copies = 0
    for budget in budgets:
        copy_counts = with_copy_counts(docs, plan, budget).withColumn(
            "words", word_count()
        )
        result = copy_counts.toPandas().set_index("doc_id").sort_index()
        result["taken"] = result.words * result.copies
        source_totals = result.groupby("source", dropna=False).agg(
            {"taken": "sum", "target": "max"}
        )
        assert (source_totals.taken - source_totals.target).abs().max() <= 20
        assert source_totals.target.sum() == pytest.approx(
            min(budget, 3) * result.words.sum()
        )
        assert (result.copies >= previous_copies).all() and result.copies.max() <= 3
        previous_copies = result.copies


def test_excludes_sources_without_weight(spark):
    docs = make_corpus_df(spark, {"in": [5, 5], "out": [10]})
    assert to_sorted_tuples(
        apply_mix(docs, plan_mix(docs, weights(spark, **{"in": 1}))), "doc_id"
    ) == [
        *[(0,)] * 2,
        *[(1,)] * 2,
    ]
