"""The stages of the corpus pipeline, one after the other, on rows that a corpus should not have but does."""

from __future__ import annotations

import os

import corpus_pipeline

# Both the key and the texts are made up for the test.
SECRET = "password = hunter22x"
TEXTS = [
    (1, "A quiet walk along the river before the rain came down on the old town. " + SECRET),
    (2, "A quiet walk along the river before the rain came down on the old town. " + SECRET),
    (3, None),
    (4, ""),
    (5, "Bread needs flour, water, salt and a good deal of patience in a warm kitchen. " * 400),
    (None, "Tickets for the evening train are sold at the small window near the gate."),
]


def test_each_stage_keeps_what_it_should(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in TEXTS], "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["drop_toxic"](spark, docs, data_dir)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS)
    single = stages["drop_near_duplicates"](spark, docs, data_dir)
    ids = {r["doc_id"] for r in single.collect()}
    assert single.columns == docs.columns and {1, 5, None} <= ids and 2 not in ids
    clean = {r["doc_id"]: r for r in stages["redact_secrets"](spark, docs, data_dir).collect()}
    assert clean[1]["text"] == TEXTS[0][1].replace(SECRET, "[SECRET]") and clean[1]["n_chars"] == len(clean[1]["text"])
    assert clean[3]["text"] is None and clean[5]["text"] == TEXTS[4][1] and len(clean) == len(TEXTS)
    mixed = stages["mix_sources"](spark, docs, data_dir)
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= set(clean)
    pieces = stages["pack"](spark, docs, data_dir).collect()
    assert {r["doc_id"] for r in pieces} == set(clean) and max(r["offset"] + r["length"] for r in pieces) <= 1024
