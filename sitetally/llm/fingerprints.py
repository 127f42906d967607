"""Merkle trees over the paragraphs and sections of documents.

Each line is a paragraph, and blank lines separate sections. A paragraph's hash is the SHA-256 of its text; sections
and the root hash their children's hashes. Two texts are therefore equal if and only if their root hashes match,
and an edit changes only the hashes on its path to the root. Each leaf also stores a short hash per sentence, to
measure how much of an edited paragraph is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.llm.corpus import sanitize_text

# Each sentence is packed into one integer: its length in the low bits and its hash in the high bits.
_LENGTH_MASK = (1 << 20) - 1


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a non-null text: the root ``hash`` and its ``sections``, each with ``paragraphs``."""
    leaves = F.transform(
        F.split(text, "\n\n"),
        lambda section: F.transform(F.split(section, "\n"), _build_leaf),
    )
    sections = F.transform(
        leaves, lambda children: _build_branch(children, "paragraphs")
    )
    return F.transform(
        F.array(sections), lambda children: _build_branch(children, "sections")
    )[0]


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, root hash (``fingerprint``) and Merkle ``tree``, without a shuffle.

    Null text is treated as empty, and text is never truncated. Null ids and duplicate rows are passed
    through, other columns are ignored, and empty input produces empty output.
    """
    trees = docs.select("doc_id", merkle_tree(sanitize_text()).alias("tree"))
    return trees.select("doc_id", F.col("tree.hash").alias("fingerprint"), "tree")


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two trees' sentences, or 1 if their root hashes match."""
    left_set, right_set = (
        F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
        for tree in (left, right)
    )
    jaccard = F.try_divide(
        _total_length(F.array_intersect(left_set, right_set)),
        _total_length(F.array_union(left_set, right_set)),
    )
    return F.when(left["hash"] == right["hash"], 1.0).otherwise(
        F.coalesce(jaccard, F.lit(0.0))
    )


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two :func:`fingerprint` results, without reading any text.

    Each row has ``doc_id``, ``change`` (``removed`` or ``added``), and the 0-based ``section`` and ``paragraph``
    indices in the version that contains the paragraph. Only branches whose hash is missing from the other version
    are expanded, so paragraphs that were only moved or duplicated are not reported. Rows with null ids are ignored.
    """
    old, new = (
        trees.filter(F.col("doc_id").isNotNull()).select(
            "doc_id", F.col("tree").alias("node")
        )
        for trees in (before, after)
    )
    for child_field, index_col in (
        ("sections", "section"),
        ("paragraphs", "paragraph"),
    ):
        old, new = (
            _explode_children(
                _find_unmatched_nodes(left, right), child_field, index_col
            )
            for left, right in ((old, new), (new, old))
        )
    removed, added = (
        _find_unmatched_nodes(left, right).select(
            "doc_id", F.lit(change).alias("change"), "section", "paragraph"
        )
        for change, left, right in (("removed", old, new), ("added", new, old))
    )
    return removed.unionByName(added)


def _build_leaf(paragraph: Column) -> Column:
    def pack_hash_and_length(sentence: Column) -> Column:
        return F.xxhash64(sentence).bitwiseAND(~_LENGTH_MASK) + F.least(
            F.length(sentence), F.lit(_LENGTH_MASK)
        )

    sentences = F.transform(F.split(paragraph, r"\."), pack_hash_and_length)
    return F.struct(
        _digest("text", paragraph).alias("hash"), sentences.alias("sentences")
    )


def _build_branch(children: Column, kind: str) -> Column:
    return F.struct(
        _digest(kind, F.array_join(children["hash"], "")).alias("hash"),
        children.alias(kind),
    )


def _digest(kind: str, content: Column) -> Column:
    """Hash the content with a ``kind`` prefix for domain separation, so text cannot collide with a list of hashes."""
    return F.sha2(F.concat(F.lit(f"{kind}:"), content), 256)


def _total_length(sentences: Column) -> Column:
    return F.aggregate(
        sentences,
        F.lit(0).cast("long"),
        lambda acc, x: acc + x.bitwiseAND(_LENGTH_MASK),
    )


def _find_unmatched_nodes(nodes: DataFrame, other_nodes: DataFrame) -> DataFrame:
    hashed = nodes.withColumn("hash", F.col("node.hash"))
    return hashed.join(
        other_nodes.select("doc_id", "node.hash"), ["doc_id", "hash"], "left_anti"
    ).drop("hash")


def _explode_children(nodes: DataFrame, child_field: str, index_col: str) -> DataFrame:
    key_cols = [name for name in nodes.columns if name != "node"]
    return nodes.select(
        *key_cols, F.posexplode(F.col("node")[child_field]).alias(index_col, "node")
    )
