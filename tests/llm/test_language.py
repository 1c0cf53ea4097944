"""Tests for language identification: held-out accuracy and edge-case handling."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from recordflow.llm.jobs import document_languages
from recordflow.llm.language import filter_by_language, train_language_model
from recordflow.llm.svm import fit_linear_svm
from tests.llm.corpus import (
    SYLLABLES,
    document,
    edge_case_documents,
    generate_text,
    table,
)
from tests.support import collect_dicts, collect_sorted_rows, read_table_rows


@pytest.fixture(scope="module")
def model(odd_docs):
    return train_language_model(odd_docs)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy(spark, corpus_data):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(corpus_data, "documents")
    }
    rows = collect_dicts(document_languages(spark, corpus_data))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        (
            document(n, generate_text(n, 30, "de"), "de")
            if is_held_out(n)
            else document(n, generate_text(n, 30))
        )
        for n in range(40)
    ]
    table(spark, "documents", docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert set(
        collect_sorted_rows(document_languages(spark, str(tmp_path)), "lang_pred")
    ) == {("en",)}


def test_classifies_by_family_then_by_language(model):
    germanic, romance = ("de", "en"), ("es", "fr")
    assert set(model.machines) == {
        (germanic, romance),
        (("de",), ("en",)),
        (("es",), ("fr",)),
    }
    assert [
        model.classify(generate_text(999, 8, lang))[0] for lang in SYLLABLES
    ] == list(SYLLABLES)


def test_four_language_family_trains_six_one_vs_one_classifiers(odd_docs):
    model = train_language_model(
        odd_docs, sample_size=5, families={"all": list(SYLLABLES)}
    )
    assert len(model.machines) == 6
    assert [
        model.classify(generate_text(999, 30, lang))[0] for lang in SYLLABLES
    ] == list(SYLLABLES)


def test_texts_without_letters_are_undetermined_and_filtered_out(model, odd_docs):
    predictions = odd_docs.select("doc_id", model.predict("text").alias("found"))
    undetermined = predictions.select("doc_id", "found.*").filter(
        col("lang_pred") == "und"
    )
    assert collect_sorted_rows(undetermined) == [
        (n, "und", 0.0) for n in (None, 201, 202, 203, 204)
    ]
    filtered_docs = filter_by_language(odd_docs, model, min_score=0)
    assert filtered_docs.dtypes == odd_docs.dtypes
    assert filtered_docs.count() == len(edge_case_documents()) - 5


def test_filters_out_unknown_and_unselected_languages(spark, model):
    texts = [
        generate_text(500, 40, "fr"),
        generate_text(501, 40, "de"),
        "совсем другой язык",
    ]
    docs = table(
        spark, "documents", [document(n, text, None) for n, text in enumerate(texts)]
    )
    assert collect_sorted_rows(filter_by_language(docs, model), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs, model, languages=["de"]), "doc_id"
    ) == [(1,)]


def test_model_is_independent_of_duplicates_and_partitioning(model, odd_docs):
    retrained = train_language_model(odd_docs.union(odd_docs).repartition(5))
    assert all(
        np.array_equal(retrained.machines[key], weights)
        for key, weights in model.machines.items()
    )


def test_model_trained_on_empty_table_predicts_undetermined(no_docs, odd_docs):
    model = train_language_model(no_docs)
    assert model.classify("some words") == ("und", 0.0)
    assert filter_by_language(odd_docs, model).count() == len(edge_case_documents()) - 5


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5)) / 3
    labels = np.where(features[:, 0] + rng.normal(size=200) / 6 > 0, 1, -1)
    examples = [(np.arange(5), vector) for vector in features]
    weights = fit_linear_svm(examples, labels, 5, tolerance=1e-7, max_epochs=1000)
    hinge_loss = np.maximum(0, 1 - labels * (features @ weights))
    assert np.allclose(weights, 2 * (hinge_loss * labels) @ features, atol=1e-4)
