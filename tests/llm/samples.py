"""Synthetic words and documents, and brute-force reference implementations shared across tests."""

import random
from itertools import combinations

import pyarrow as pa

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "order",
    "mark",
    "row",
    "key",
    "unit",
    "size",
    "set",
    "lines",
    "kept",
    "slot",
    "copies",
    "rest",
    "a.b",
)


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß한"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def make_documents(spark, rows, clashing=False):
    """Build a documents DataFrame from texts (IDs assigned by position) or ``(id, text[, lang[, source]])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT.names, row)) for row in full_rows], DOCUMENT
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def edge_case_rows(rng: random.Random, first_id: int = 10_000) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, a duplicate ID and a duplicate row."""
    duplicate_row = (first_id + 5, random_text(rng, 90))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t\r\n"),
        (first_id + 3, random_text(rng, 30_000)),
        (first_id + 4, random_text(rng, 70), None, None),
        (first_id + 4, random_text(rng, 70)),
        duplicate_row,
        duplicate_row,
        (None, random_text(rng, 70)),
        (None, None, None, None),
    ]


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return (
        intersection_size / (len(left) + len(right) - intersection_size)
        if intersection_size
        else 0.0
    )


def word_ngrams(text: str | None, size: int = 5) -> set[tuple]:
    words = (text or "").lower().split()
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def similar_pairs(sets: list[set], threshold: float = 0.8) -> list[tuple[int, int]]:
    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if jaccard(sets[i], sets[j]) >= threshold
    ]


def connected_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    while any(roots[i] != roots[j] for i, j in edges):
        for i, j in edges:
            roots[i] = roots[j] = min(roots[i], roots[j])
    return roots


def sorted_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)
