import random
from collections import Counter

import corpus_pipeline
from sitetally import storage
from sitetally.llm import corpus
from tests.llm.samples import make_documents, edge_case_rows, random_text


def test_every_stage_takes_effect_on_edge_case_rows(spark, tmp_path):
    rng = random.Random(19)
    clean_rows = [
        (i, f"{random_text(rng, 60)}\n{random_text(rng, 60)}", "en", "ab"[i % 2])
        for i in range(40)
    ]
    injected_rows = [
        (100, "12345 67890"),
        (101, clean_rows[0][1]),
        (102, f"a line of its own {random_text(rng, 30)}\n{clean_rows[1][1]}"),
        (103, clean_rows[2][1].replace("\n", " ")),
    ]
    docs = make_documents(
        spark, [*clean_rows, *injected_rows, *edge_case_rows(rng)], clashing=True
    )
    columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = storage.stage(stage(spark, docs, str(tmp_path)))
        stage_outputs[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert id_counts["near_dedup"] == Counter(
        [*range(40), 102, 10_003, 10_004, 10_004, 10_005, None]
    )
    assert id_counts["line_dedup"] == id_counts["near_dedup"] + Counter([103])
    assert id_counts["language_id"] == id_counts["line_dedup"] + Counter([101, 10_005])
    texts = {row.doc_id: row.text for row in stage_outputs["near_dedup"]}
    assert (
        all(texts[doc_id] == text for doc_id, text, *_ in clean_rows)
        and "\n" not in texts[102]
    )
    assert id_counts["bpe_encode"] == id_counts["source_mix"] != id_counts["near_dedup"]
    assert all(
        row.round_trip and row.n_tokens * 4 == len(row.token_ids) > 0
        for row in stage_outputs["bpe_encode"]
    )


def test_downstream_stages_accept_null_and_empty_texts(spark, tmp_path):
    docs = make_documents(
        spark,
        [(1, None, None, None), (2, ""), (None, None), (3, "two words")],
        clashing=True,
    )
    counts = [
        stage(spark, docs, str(tmp_path)).count()
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert counts[0] == counts[1] == counts[3] == 4 and counts[2] > 0


def test_pipeline_end_to_end_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        > 0.6 * corpus.read_documents(spark, data_dir).count()
    )
    assert max(Counter(row.text_sha256 for row in rows).values()) == 2 and all(
        row.round_trip for row in rows
    )


def test_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
