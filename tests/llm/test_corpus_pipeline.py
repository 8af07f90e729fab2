from collections import Counter

import corpus_pipeline
from tests.llm.corpora import generate_text, table, with_conflicting_columns
from tidewire.llm.plans import load_tokenizer
from tidewire.llm.sentence_pieces import decode

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"xx": "abcdefgh", "yy": "stuvwxyz"}


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 150, ALPHABETS[lang]), lang, f"s{n % 3}", None)
        for n, lang in enumerate(["xx", "yy"] * 15)
    ]
    original = clean_rows[0][1]
    unique_text = generate_text(99, 150, ALPHABETS["xx"])
    dirty_rows = enumerate(
        [None, "", "12 34", original, original + " ab", unique_text + original[:400]],
        start=40,
    )
    rows = [
        *clean_rows,
        clean_rows[1],
        *((*row, None, None, 0) for row in dirty_rows),
        (None, generate_text(98, 9, "stuv"), "yy", "s0", 0),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "score", "kept"
    )
    outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert id_counts["language_id"] == Counter([*range(30), 1, 43, 44, 45, None])
    assert (
        id_counts["jaccard_join"]
        == id_counts["suffix_dedup"]
        == Counter([*range(30), 45, None])
    )
    texts = {
        row.doc_id: row.text
        for row in outputs["suffix_dedup"]
        if row.n_chars == len(row.text)
    }
    assert texts == {row[0]: row[1] for row in [*clean_rows, rows[-1]]} | {
        45: unique_text
    }
    source_counts = Counter(row.source for row in outputs["source_mixing"])
    assert (
        source_counts[None] == 3
        and source_counts["s0"] < source_counts["s1"] < source_counts["s2"]
    )
    assert id_counts["sentence_pieces"] == id_counts["source_mixing"]
    decoded = decode(docs, load_tokenizer()).collect()
    assert all(
        row.text == texts[row.doc_id] and row.shard == "extra" for row in decoded
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_end_to_end(spark, small_tables):
    result = corpus_pipeline.run(spark, small_tables).collect()
    assert len(result) > 100 and all(
        row.round_trip and row.n_tokens > 0 for row in result
    )
