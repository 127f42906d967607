import random

from pyspark.sql import functions as F

from sitetally import storage
from sitetally.llm import banding, lines
from tests.llm.samples import (
    make_documents,
    apply_random_edits,
    jaccard,
    edge_case_rows,
    random_text,
    similar_pairs,
    connected_components,
    sorted_rows,
)


def shingles(line):
    line = line.strip(" ")
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def test_keeps_first_line_per_component_matching_brute_force(spark):
    rng = random.Random(4)
    base_lines = [random_text(rng, rng.choice([1, 3, 25, 50])) for _ in range(25)]

    def random_line():
        return rng.choice(
            [
                "",
                " ",
                random_text(rng, 12),
                *(
                    apply_random_edits(rng, rng.choice(base_lines), n)
                    for n in (0, 0, 1, 2, 4)
                ),
            ]
        )

    texts = [[random_line() for _ in range(rng.randint(1, 8))] for _ in range(100)]
    positions = [
        (doc_id, line_no)
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text)
        if line.strip()
    ]
    roots = connected_components(
        len(positions),
        similar_pairs(
            [shingles(texts[doc_id][line_no]) for doc_id, line_no in positions]
        ),
    )
    removed = {
        position for index, position in enumerate(positions) if roots[index] != index
    }

    docs = make_documents(spark, ["\n".join(text) for text in texts])
    for row in lines.remove_repeated_lines(docs, bands=16, band_rows=2).collect():
        expected_lines = [
            line
            for line_no, line in enumerate(texts[row.doc_id])
            if (row.doc_id, line_no) not in removed
        ]
        assert (row.text, row.n_chars) == (
            "\n".join(expected_lines),
            len("\n".join(expected_lines)),
        )
        assert row.n_removed_lines == len(texts[row.doc_id]) - len(expected_lines)
        assert row.n_lines == sum(doc_id == row.doc_id for doc_id, _ in positions)


def test_default_bands_find_pairs_just_above_threshold(spark):
    rng = random.Random(5)
    pairs = []
    while len(pairs) < 1000:
        word_count = rng.choice([15, 30, 100, 300])
        original = random_text(rng, word_count)
        edited = rng.choice(
            [
                apply_random_edits(rng, original, max(word_count // 18, 1)),
                f"{original} {random_text(rng, word_count // 5)}",
            ]
        )
        pairs += [(original, edited)] * (
            0.8 <= jaccard(shingles(original), shingles(edited)) < 0.85
        )
    lines_df = make_documents(
        spark, [line for pair in pairs for line in pair]
    ).selectExpr("doc_id as unit", "text as line")
    bands = dict(lines.compute_signatures(lines_df, 8, 8, 4).collect())
    assert (
        sum(bool(set(bands[2 * i]) & set(bands[2 * i + 1])) for i in range(1000)) >= 980
    )


def test_long_lines_with_few_distinct_shingles_share_bands(spark):
    rng = random.Random(20)
    phrases = [
        "=",
        "la ",
        *(random_text(rng, word_count) + " " for word_count in (2, 5, 20)),
    ]
    docs = make_documents(
        spark,
        [phrase * repetitions for phrase in phrases for repetitions in (300, 7000)],
    )
    bands = dict(
        lines.compute_signatures(
            docs.selectExpr("doc_id as unit", "text as line"), 8, 8, 4
        ).collect()
    )
    assert all(bands[2 * i] == bands[2 * i + 1] for i in range(len(phrases)))


def test_signatures_fall_back_to_all_hashes_when_probes_miss_repeats(spark):
    rng = random.Random(21)
    repetitive_lines = [
        f"{'=' * 20_000} {random_text(rng, 12)} {'=' * 20_000} {random_text(rng, 12)}"
        for _ in range(10)
    ]
    docs = make_documents(
        spark, [*repetitive_lines, *(f"{line}!" for line in repetitive_lines)]
    )
    fast_path_signatures = lines.compute_signatures(
        docs.selectExpr("doc_id as unit", "text as line"), 8, 8, 4
    ).collect()
    assert [row.bands for row in fast_path_signatures] == [None] * 20
    assert sorted(row.doc_id for row in lines.keep_first_lines(docs).collect()) == list(
        range(10)
    )


def test_large_bucket_finds_all_components_when_most_members_differ_from_leader(
    spark, monkeypatch
):
    monkeypatch.setattr(banding, "TILE_SIDE", 16)
    rng = random.Random(6)
    shingle_sets = [
        set(range(start, start + 50)) for start in rng.sample(range(600), 150)
    ]
    rows = [
        (unit, 1, sorted(shingle_set)) for unit, shingle_set in enumerate(shingle_sets)
    ]
    contents = spark.createDataFrame(
        rows, "unit long, copies long, content array<long>"
    )
    with storage.scratch_folder(spark, "test") as scratch:
        members = banding.find_candidate_buckets(
            contents.withColumn("bands", F.lit([7])), scratch
        )
        roots = dict(
            banding.find_similar_components(
                members, contents, lambda content: content, 0.8, scratch
            ).collect()
        )
    assert [roots.get(unit, unit) for unit in range(150)] == connected_components(
        150, similar_pairs(shingle_sets)
    )


def test_preserves_edge_case_rows_and_conflicting_columns_and_drops_emptied_documents(
    spark,
):
    rows = edge_case_rows(random.Random(7))
    docs = make_documents(
        spark,
        [*rows, (None, f" {rows[4][1]} \n"), (20_000, rows[3][1] + "!")],
        clashing=True,
    )
    deduplicated_df = lines.keep_first_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.collect()) == sorted_rows(
        set(docs.collect()[:-2])
    )


def test_handles_empty_input_and_uses_no_python_udfs_or_rdds(spark, monkeypatch):
    staged_dfs, original_stage = [], storage.stage
    monkeypatch.setattr(
        storage,
        "stage",
        lambda df, *args: staged_dfs.append(df) or original_stage(df, *args),
    )
    result = lines.remove_repeated_lines(
        make_documents(spark, []).withColumn("n_lines", F.lit("stale"))
    )
    assert result.collect() == [] and result.columns[5:] == [
        "n_lines",
        "n_removed_lines",
    ]
    plan_text = "".join(
        df._jdf.queryExecution().analyzed().toString() for df in [*staged_dfs, result]
    )
    assert not any(
        keyword in plan_text for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
