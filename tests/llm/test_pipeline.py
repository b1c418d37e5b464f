import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from quotemart.llm import queries
from quotemart.sources.inputs import literal_rows
from tests.builders import to_sorted_tuples
from tests.llm.corpus import apply_random_edits, prose


def test_pipeline_drops_duplicate_contaminated_and_toxic_docs_then_mixes_and_shards(
    spark, tmp_path
):
    # "Grumk" is a placeholder for a toxic word.
    rng = random.Random(19)
    clean = [prose(rng, 25) for _ in range(300)]
    benchmark_text = prose(rng, 4)
    duplicates = clean[:10] + [
        apply_random_edits(rng, text, 2) for text in clean[10:20]
    ]
    contaminated = [
        f"{prose(rng, 9)} {benchmark_text} {prose(rng, 9)}" for _ in range(10)
    ]
    toxic = [f"{prose(rng, 12)} Grumk! {prose(rng, 12)} grumks" for _ in range(40)]
    texts = clean + duplicates + contaminated + toxic
    tables = {
        "documents": (
            [(n, text, "abc"[n % 3]) for n, text in enumerate(texts)],
            "doc_id long, text string, source string",
        ),
        "labels": (
            [(n, int(n >= 330)) for n in range(0, 370, 2)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(0, benchmark_text)], "item_id long, text string"),
    }
    for name, table in tables.items():
        literal_rows(spark, *table).write.parquet(f"{tmp_path}/{name}.parquet")

    actual = to_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path)))
    assert all(doc_id < 300 and text == texts[doc_id] for doc_id, text, *_ in actual)
    assert Counter(source for _, _, source, *_ in actual) == {
        "a": 50,
        "b": 100,
        "c": 150,
    }
    assert {doc_id for doc_id, *_ in actual} >= {n for n in range(300) if n % 3}
    shard_sizes = Counter(shard for *_, shard, _ in actual)
    assert {row[-2:] for row in actual} == {
        (s, slot) for s in range(16) for slot in range(shard_sizes[s])
    }
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 2


@pytest.mark.parametrize("query", [queries.sharding, queries.source_mix])
def test_native_operator_plans_have_no_python_udfs_or_nested_loop_joins(
    spark, data_dir, capsys, query
):
    query(spark, str(data_dir / "sf0.001")).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
