"""All stages from raw documents to tokens over a small corpus, which is made up."""

from __future__ import annotations

import os

import corpus_pipeline
from pnlspread.llm import pieces
from tests.llm.conftest import edited, prose


def test_every_stage_takes_effect(spark, scratch_dir):
    item = prose(900, 30)
    plain = {k: prose(k, 80) for k in range(40)}
    rows = {
        **plain,
        100: plain[3].upper().replace("A", "a"),  # the larger doc_id of equal texts stays
        101: edited(plain[4], 1, 0.01),  # the smaller one of near copies stays
        102: f"{prose(50, 40)} {item} {prose(51, 40)}",
        103: None,
        104: "12 34 !",
    }
    docs = spark.createDataFrame([(k, t, "en", "clash") for k, t in rows.items()], "doc_id long, text string, lang string, ids string")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(found) == (set(plain) - {3}) | {100}
    library = pieces.Pieces(pieces.default_model()).library
    assert all(r.ids == library.encode(rows[k]) for k, r in found.items())
