import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from quotemart.llm import queries
from quotemart.llm.boosting import fit_boosted_trees, sigmoid
from quotemart.llm.frames import sample_by_hash
from quotemart.llm.positive_unlabelled import non_negative_risk
from quotemart.llm.quality import compute_document_features
from quotemart.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    fit_toxicity_from_labels,
)
from quotemart.llm.words import RaggedArray
from quotemart.sources.inputs import literal_rows
from tests.builders import to_sorted_tuples
from tests.llm.corpus import make_documents_df, prose, words


def test_boosted_trees_learn_xor_and_match_recursive_traversal():
    features = np.random.default_rng(14).normal(size=(3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(int)
    model = fit_boosted_trees(features[:2000], labels[:2000])
    assert ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.98

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= (n_internal_nodes := model.features.shape[1]):
            return model.leaves[tree, node - n_internal_nodes]
        go_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + 1 + go_right)

    margins = [
        sum(traverse(row, tree) for tree in range(len(model.leaves)))
        for row in features[:20]
    ]
    expected = sigmoid(model.base + np.array(margins))
    assert model.probabilities(features[:20]) == pytest.approx(expected)


def test_boosted_trees_handle_empty_and_single_class_input():
    assert (
        fit_boosted_trees(np.empty((0, 2)), np.empty(0)).probabilities(np.ones((1, 2)))
        == 0.5
    )
    assert (
        fit_boosted_trees(np.ones((9, 2)), np.ones(9)).probabilities(np.ones((1, 2)))
        > 0.9
    )


def test_document_features_match_hand_computed_values():
    features = compute_document_features(pa.array(["Go go 42.\n\n#é\n#é", None]))
    expected = {
        "bytes": 18,
        "words": 5,
        "lines": 3,
        "upper_case_bytes": 1 / 18,
        "other_bytes": 2 / 18,
        "space_bytes": 5 / 18,
        "echoed_words": 2 / 5,
        "repeated_lines": 1 / 3,
        "words_begun_by_letter": 2 / 5,
        "word_length": 13 / 5,
    }
    assert {name: features[name][0] for name in expected} == expected
    assert not any(values[1] for values in features.values())


def test_risk_is_non_negative_and_gradient_matches_finite_differences():
    positive = RaggedArray.from_arrow(pa.array([[0], [0, 1], [1]]))
    unlabelled = RaggedArray.from_arrow(pa.array([[0], [1], *[[]] * 18]))
    overfitted_weights = np.array([40.0, 40.0, -20.0])
    assert (
        0 <= non_negative_risk(positive, unlabelled, 0.5, overfitted_weights)[0] < 1e-6
    )
    for weights in (np.array([0.5, 1.0, -0.3]), overfitted_weights / 5):
        risk, gradient = non_negative_risk(positive, unlabelled, 0.5, weights)
        perturbed_weights = weights + np.eye(3) / 1e6
        perturbed_risks = [
            non_negative_risk(positive, unlabelled, 0.5, w)[0]
            for w in perturbed_weights
        ]
        assert gradient == pytest.approx(
            (np.array(perturbed_risks) - risk) * 1e6, abs=1e-6
        )


def test_detects_unlabelled_toxic_documents_from_few_positives(spark):
    # "Grumk" and "snarf" are placeholder insults that take a random suffix.
    rng = random.Random(15)

    def make_insult() -> str:
        return rng.choice(["grumk", "SNARF"]) + words(rng, 1)[0]

    toxic = [
        f"{prose(rng, 4)} {make_insult()}! {prose(rng, n % 40)} {make_insult()}"
        for n in range(200)
    ]
    toxic.append(f"{prose(rng, 5000)} {make_insult()} {make_insult()}")
    docs = make_documents_df(spark, toxic + [prose(rng, n % 45) for n in range(1800)])
    model = fit_toxicity_model(
        docs, docs.where("doc_id < 60"), 0.1, TrainingConfig(max_unlabelled=1500)
    )
    assert to_sorted_tuples(drop_toxic(docs, model), "doc_id") == [
        (n,) for n in range(201, 2001)
    ]


def test_heavily_duplicated_toxic_text_does_not_affect_scores(spark):
    # "Grumk" and "snarf" are placeholder insults made up for this test.
    rng = random.Random(17)
    texts = [f"{prose(rng, 4)} {insult}" for insult in ["grumk", "snarf"] * 30]
    texts += [prose(rng, 4) for _ in range(540)]
    duplicates = [(doc_id, texts[0]) for doc_id in [*range(600, 700), *[0, None] * 100]]
    labels = [(n, int(n < 60 or n >= 600)) for n in range(700) if n % 3 < 2]

    def fit_and_score(rows: list[tuple], labels: list[tuple]) -> np.ndarray:
        docs = literal_rows(spark, rows, "doc_id long, text string")
        model = fit_toxicity_from_labels(
            docs, literal_rows(spark, labels, "doc_id long, toxic int")
        )
        return model.score(pa.array(texts)).to_numpy()

    scores = fit_and_score([*enumerate(texts), *duplicates], labels)
    assert np.flatnonzero(scores >= 0.5).tolist() == list(range(60))
    assert scores == pytest.approx(fit_and_score(list(enumerate(texts)), labels[:400]))


def test_learns_every_word_of_large_toxic_vocabulary(spark):
    # The insults are random strings generated for this test.
    rng = random.Random(18)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(2500)]
    toxic = [f"{prefix} {insult}" for insult in insults for prefix in ("a", "of", "to")]
    clean = [f"{prefix} {n}" for n in range(22_500) for prefix in ("a", "of", "to")]
    docs = spark.createDataFrame(
        pa.table({"doc_id": np.arange(75_000), "text": toxic + clean})
    )
    model = fit_toxicity_model(
        docs, docs.where("doc_id < 7500"), 0.1, TrainingConfig(portion_cues=10_000)
    )
    flagged = model.score(pa.array(toxic + clean)).to_numpy() >= 0.5
    assert (flagged[:7500].sum(), flagged[7500:].sum()) == (7500, 0)


def test_sample_by_hash_is_independent_of_partitioning(spark):
    first, second = (
        sample_by_hash(spark.range(5000, numPartitions=n), "id", 40) for n in (1, 7)
    )
    assert first.count() == 40 and to_sorted_tuples(first) == to_sorted_tuples(second)


@pytest.mark.parametrize(
    ("query", "column", "recalls"),
    [
        (queries.toxicity, "toxic", [0.99, 0.88]),
        (queries.quality, "quality", [0.97, 0.99]),
    ],
)
def test_held_out_recall_meets_thresholds(spark, data_dir, query, column, recalls):
    input_dir = str(data_dir / "sf0.1")
    predictions = query(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    recall_expr = avg((col("predicted") == col(column)).cast("int")).alias("recall")
    for label, recall in to_sorted_tuples(
        predictions.where("held_out").groupBy(column).agg(recall_expr)
    ):
        assert recall >= recalls[label]


@pytest.mark.parametrize("query", [queries.toxicity, queries.quality])
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, data_dir, tmp_path, query
):
    input_dir = str(data_dir / "sf0.01")
    docs, labels = (
        queries.read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    docs.select("doc_id", "text").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out_flag = queries.is_held_out().cast("int")
    flipped_labels = {
        name: col(name).bitwiseXOR(held_out_flag) for name in ("toxic", "quality")
    }
    labels.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    assert to_sorted_tuples(query(spark, str(tmp_path))) == to_sorted_tuples(
        query(spark, input_dir)
    )
