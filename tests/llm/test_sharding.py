import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from quotemart.llm import sharding
from quotemart.llm.sharding import assign_shards, stored_size, write_shards
from tests.builders import to_sorted_tuples
from tests.llm.corpus import make_documents_df, prose


def collect_shard_layout(docs_df, num_shards, **options):
    layout = (
        assign_shards(docs_df, num_shards, **options)
        .withColumn("size", stored_size())
        .toPandas()
    )
    for _, slots in layout.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert sorted(layout.doc_id) == list(range(docs_df.count()))
    return layout


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    return [prose(rng, min(int(rng.paretovariate(1.5)), 20)) for _ in range(3000)]


def test_shards_are_balanced_and_colocate_small_duplicate_groups(spark, texts):
    layout = collect_shard_layout(
        make_documents_df(spark, texts + texts[:300]), 4, ranges_per_shard=32
    )
    sizes = layout.groupby("shard")["size"].sum()
    assert list(sizes.index) == [0, 1, 2, 3] and sizes.max() / sizes.min() < 1.08
    assert layout.groupby("text").shard.nunique().max() == 1


def test_heavily_duplicated_text_is_split_across_shards(spark, texts):
    layout = collect_shard_layout(
        make_documents_df(spark, texts + ["again " * 25] * 1500), 8
    )
    sizes = layout.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() / sizes.min() < 1.04


def test_oversized_ranges_are_subdivided(spark, texts, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_FAN_OUT", 5)
    sizes = (
        collect_shard_layout(make_documents_df(spark, texts), 4)
        .groupby("shard")["size"]
        .sum()
    )
    assert sizes.max() / sizes.min() < 1.05


def test_shards_are_ordered_by_key_and_independent_of_partitioning(spark, texts):
    docs_df = make_documents_df(spark, [None, *texts[:500], "𝔸", "￮"])
    layout = collect_shard_layout(docs_df, 3, key=col("text")).sort_values(
        ["shard", "slot"]
    )
    assert list(layout.text) == [None, *sorted(layout.text[1:])]
    assert to_sorted_tuples(assign_shards(docs_df, 3)) == to_sorted_tuples(
        assign_shards(docs_df.repartition(7), 3)
    )


def test_write_shards_stores_documents_in_slot_order(spark, texts, tmp_path):
    sharded_df = assign_shards(make_documents_df(spark, texts[:200]), 3)
    write_shards(sharded_df, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_sorted_tuples(written_df, *sharded_df.columns) == to_sorted_tuples(
        sharded_df
    )
    for file in tmp_path.glob("out/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)
