"""The pipeline's stages keep extra columns, whatever their names; all texts are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import tables


@pytest.mark.parametrize("repeated", [False, True])
def test_stages_keep_extra_columns(spark, repeated):
    names = ["copies", "copy", "row_id", "toxicity_score", "kept", "id", "size", "n", "target"]
    rows = [(i, f"words of text {i} " * 3, "en", "ab"[i % 2], 9) for i in range(60)]
    rows += [(3, "another text of the same id", "en", "a", 9), (None, None, None, None, None)] * repeated
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables("sf0.001"))
        assert out.columns == docs.columns
        some = out.collect()
        assert some and all(r[name] == (None if r["doc_id"] is None else f"{name}{r['doc_id']}") for r in some for name in names)
