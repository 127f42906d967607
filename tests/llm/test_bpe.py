import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sitetally.llm import bpe, corpus, queries
from sitetally.llm.vocabulary import Vocabulary
from tests.llm.samples import make_documents, edge_case_rows, sorted_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.get_vocabulary_path())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(bpe.get_vocabulary_path())


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_pair_is_compatible_iff_it_round_trips(vocabulary):
    rng = np.random.default_rng(1)
    left, right = np.concatenate(
        [rng.integers(high, size=(2, 5000)) for high in (600, 5000, 50_256)], axis=1
    )
    right[::10] = left[::10]
    expected = [
        vocabulary.merge(bytes(vocabulary.decode(pair, [0])[0])) == tuple(pair)
        for pair in np.c_[left, right]
    ]
    assert (
        vocabulary.compatible(left, right, np.full(len(left), vocabulary.size)).tolist()
        == expected
    )


def test_merge_fallback_runs_only_for_failing_words(vocabulary, monkeypatch):
    merged_indices = []
    merge_words = vocabulary.merge_words
    monkeypatch.setattr(
        vocabulary,
        "merge_words",
        lambda *args: merged_indices.extend(args[-1]) or merge_words(*args),
    )
    vocabulary.encode(pa.array([" the", " tokenizer", " thering", "a" * 7]))
    assert merged_indices == [2]


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(spark, library):
    rng = random.Random(11)
    # Fuzz input: random mixes of whitespace, contractions, special tokens and characters from across Unicode.
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 \x00'sa1=.🙂é՘",
        "'ll",
        "'S",
        "  ",
        "<|endoftext|>",
        "<|endof",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)]
    unicode_code_points = [*range(0xD800), *range(0xE000, 0x32000)]
    for code_points in (unicode_code_points, range(128)):
        texts += ["".join(map(chr, rng.choices(code_points, k=12))) for _ in range(500)]
    docs_df = make_documents(
        spark,
        [*texts, "=" * 5001, "ab" * 20_000, " " * 3000, *edge_case_rows(rng)],
        clashing=True,
    )
    encoded_df = bpe.encode(docs_df.withColumn("n_tokens", docs_df.text))
    expected = [
        (row.doc_id, library.encode(row.text or "", add_special_tokens=False).ids)
        for row in docs_df.collect()
    ]
    actual = [
        (row.doc_id, row.n_tokens, bytes(row.token_ids)) for row in encoded_df.collect()
    ]
    assert actual == [(doc_id, len(ids), pack_ids(ids)) for doc_id, ids in expected]
    assert [
        row.asDict() for row in bpe.decode(encoded_df.drop("n_tokens")).collect()
    ] == [row.asDict() | {"text": row.text or ""} for row in docs_df.collect()]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library):
    rng = random.Random(12)
    id_lists = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(6)] for _ in range(200)
    ] + [[50_256], []]
    tokens_df = spark.createDataFrame(
        [*((pack_ids(ids),) for ids in id_lists), (None,)], "token_ids binary"
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in [*id_lists, []]
    ]
    assert [row.text for row in bpe.decode(tokens_df).collect()] == expected


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        Vocabulary(bpe.get_vocabulary_path("word_bpe_49k.json"))


def test_handles_empty_input_and_null_text(spark):
    assert bpe.encode(make_documents(spark, [])).collect() == []
    assert [
        row[-3:]
        for row in bpe.encode(make_documents(spark, [None]), round_trip=True).collect()
    ] == [(0, b"", "")]


def test_token_digests_match_reference_tokenizer(spark, sample, library):
    expected = []
    for row in corpus.read_documents(spark, sample).collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(ids), library.decode(ids, False).encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted_rows(queries.token_digests(spark, sample).collect()) == sorted_rows(
        expected
    )
