"""The whole chain of text stages on odd and on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.helpers import scratch_dir
from tests.llm.helpers import documents, odd_texts, prose


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_on_odd_and_empty_tables(spark, is_empty):
    item = prose(70, 15)
    texts = [] if is_empty else [*odd_texts(), *[(100 + i, prose(i, 300)) for i in range(20)], (200, prose(9, 60) + " " + item)]
    tables = scratch_dir()
    documents(spark, texts).write.parquet(f"{tables}/documents.parquet")
    labels = [] if is_empty else [(100, 0, 0), (101, 1, 0), (None, 1, 1), (102, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([] if is_empty else [(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, tables).collect()
    found = {r.doc_id for r in rows}
    assert found <= {i for i, _ in texts}
    if not is_empty:
        assert 200 not in found and len({6, 7} & found) <= 1 and found & set(range(100, 120))
    place = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == place
        place += r.n_tokens
