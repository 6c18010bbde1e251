"""Tests for the corpus pipeline, stage by stage and end to end."""

import pytest

import corpus_pipeline
from marketbars.llm.corpus import stored
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    add_dirty_data,
    generate_text,
)

pytestmark = pytest.mark.slow


def test_each_stage_drops_only_expected_documents(spark, rng, tmp_path):
    clean_docs = [
        {
            "text": generate_text(rng, 150, lang),
            "lang": lang,
            "source": rng.choice(["a", "src1", None]),
        }
        for lang in [*SYLLABLES] * 40
    ]
    clean_docs[2][
        "text"
    ] = f"{generate_text(rng, 75, 'aa')} {generate_text(rng, 75, 'cc')}"
    multilingual_text = " ".join(generate_text(rng, 40, lang) for lang in SYLLABLES)
    exact_duplicate = clean_docs[0]["text"].replace(". ", ".")
    near_duplicate = clean_docs[1]["text"] + " end"
    docs_df = make_documents_df(
        spark,
        [
            *clean_docs,
            None,
            "",
            "404 !!",
            multilingual_text,
            exact_duplicate,
            near_duplicate,
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, add_dirty_data(docs_df), str(tmp_path)), name)
        assert docs_df.dtypes == list(DOCUMENT_SCHEMA.items())
        ids_by_stage[name] = set(collect_by_id(docs_df, "text"))
    assert ids_by_stage["language_id"] == {*range(120), 124, 125}
    assert ids_by_stage["exact_dedup"] == {*range(120), 125}
    assert ids_by_stage["near_dedup"] == {*range(120)} > ids_by_stage["mixing"]
    assert 96 <= len(ids_by_stage["mixing"]) <= 96 + 9

    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in pieces_df.collect()} == ids_by_stage["mixing"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
