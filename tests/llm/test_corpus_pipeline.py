"""The stages that prepare a corpus, over tables that are written and read again."""

import corpus_pipeline
from verdant.llm import mixing
from verdant.session import checkpointed


def test_tokens_come_in_training_order(spark):
    rows = [(i, "some words " * (i % 17 + 1), "en", "abc"[i % 3], 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    # Many files that are read in another order than they were written.
    stored = checkpointed(mixed.repartition(7, "doc_id"), spark)
    coded = corpus_pipeline.encode_tokens(spark, stored, "").collect()
    expected = mixing.in_training_order(mixing.mix_sources(spark, docs)).collect()
    assert [(r["position"], r["doc_id"]) for r in coded] == [(r["position"], r["doc_id"]) for r in expected]
