"""Tests that each corpus pipeline stage processes only the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from recordflow.sources.workspace import stage
from tests.support import collect_dicts


def test_each_stage_output_propagates_downstream(spark, odd_docs):
    docs, results = odd_docs, []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        docs = stage(run_stage(spark, docs, "unused"))
        results.append(collect_dicts(docs))
    filtered, deduped, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in results[:3]
    )
    assert set(range(80)) <= set(filtered) and not {201, 202, 203, 204} & set(filtered)
    assert filtered - deduped == Counter({3: 2, 12: 1, None: 1, 2**62: 1})
    assert mixed <= deduped + deduped and mixed.total() > deduped.total()
    assert (
        Counter(piece["doc_id"] for piece in results[3] if piece["start"] == 0) == mixed
    )


def test_empty_corpus_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
