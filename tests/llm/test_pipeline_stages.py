"""Each stage of the corpus pipeline on small rows whose columns clash with those that operators add."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

STORY = ("A river runs past the old mill and turns its wheel while nine boys fish from the low stone bridge until dusk falls. "
         "Their mothers call them home, but the water is warm and nobody wants to leave before the last light has gone.")
QUESTION = "Which river runs through the capital of the country that lies south of the old stone wall?"
# made up: a clean text and its copy, one with a benchmark question, one with an address, and one of a few words
DOCS = [(1, STORY), (2, STORY), (3, f"{STORY[::-1]} {QUESTION} {STORY[:40]}"), (4, f"Write to a.b@c.example for the rest of it. {STORY[60:]}"),
        (5, "Too short."), (6, None)]
CLASHING = ["failed", "measured", "found", "spans", "base_spans", "component", "_digest", "item_id"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, len(t or ""), *[f"{c}{i}" for c in CLASHING]) for i, t in DOCS]
    return spark.createDataFrame(rows, f"doc_id long, text string, n_chars long, {', '.join(f'{c} string' for c in CLASHING)}")


@pytest.fixture()
def base(spark, scratch):
    # the benchmark holds a common word too, which must not empty the corpus
    spark.createDataFrame([(1, QUESTION), (2, "the"), (None, "river")], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    return scratch


@pytest.mark.parametrize("stage, kept", [("quality rules", {1, 2, 4}), ("near copies", {1, 3, 4, 5, 6}), ("benchmark passages", {1, 2, 4, 5, 6}),
                                         ("personal data", {1, 2, 3, 4, 5, 6})])
def test_stages_keep_all_columns(spark, docs, base, stage, kept):
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, base)
    assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert set(rows) - {3} == kept - {3} and (stage != "benchmark passages" or 3 not in rows)
    for i, r in rows.items():
        assert [r[c] for c in CLASHING] == [f"{c}{i}" for c in CLASHING]
        masked = "Write to [EMAIL] for" if i == 4 and stage == "personal data" else (dict(DOCS)[i] or "")[:20]
        assert (r.text or "").startswith(masked) and (r.n_chars or 0) == len(r.text or "")
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.limit(0), base).count() == 0
