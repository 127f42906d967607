"""A byte-level BPE vocabulary that encodes batches of words by greedy matching followed by validation.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of that pair's
bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Longest-match tokenization and pair
validation are therefore vectorized across all words, and only words with an invalid pair fall back to
iterative merging.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from sitetally.llm.batches import (
    counts_to_offsets,
    flatten_bytes,
    group_offsets,
    expand_ranges,
)

# Bytes that byte-level vocabulary files store unescaped; the rest map to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Words up to this many bytes use vectorized merging, which takes one pass per merge.
_SHORT_WORD_LIMIT = 64


class Vocabulary:
    """The tokens and merges of a ``tokenizer.json`` file. A merge's ``rank`` is its index in the merge list."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        ids = config["model"]["vocab"]
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        unescape = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        bytes_by_token = {
            token: text.translate(unescape).encode("latin-1")
            for text, token in ids.items()
        }
        byte_tokens = [
            token for token, text in bytes_by_token.items() if len(text) == 1
        ]
        self.byte_tokens = np.array(sorted(byte_tokens, key=bytes_by_token.get))
        self.special = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        bytes_by_token |= {token: text.encode() for text, token in self.special.items()}

        self.size = max(bytes_by_token) + 1
        token_texts = [bytes_by_token.get(token, b"") for token in range(self.size)]
        self.lengths = np.array([len(text) for text in token_texts])
        self.offsets = counts_to_offsets(self.lengths)
        self.data = np.frombuffer(b"".join(token_texts), np.uint8)

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        left, right, merged = (
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64)
            .reshape(-1, 3)
            .T
        )
        ranks = np.arange(len(merged))
        self.left, self.right, self.rank = np.full((3, self.size), -1)
        self.left[merged], self.right[merged], self.rank[merged] = left, right, ranks
        in_order = (
            (self.rank[merged] == ranks)
            & (self.rank[left] < ranks)
            & (self.rank[right] < ranks)
        )
        if len(self.byte_tokens) != 256 or not in_order.all():
            raise ValueError(
                "every byte needs a token, and every other token one merge of earlier tokens"
            )
        self.pairs = pd.Index(left * self.size + right)
        self.rank_of_pair = dict(zip(self.pairs.tolist(), ranks.tolist()))
        self.merged = merged

        # A token whose own bytes encode differently is unreachable and must be excluded from greedy matching.
        reachable = set(self.byte_tokens)
        for rank in np.flatnonzero(self.compatible(left, right, ranks)):
            if left[rank] in reachable and right[rank] in reachable:
                reachable.add(merged[rank])
        self.branches, self.node_token = _build_trie(
            {token_texts[token]: token for token in sorted(reachable)}
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the token IDs and per-word offsets."""
        data, offsets = flatten_bytes(words)
        tokens, word_ids = self.propose(data, offsets)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        is_valid = self.compatible(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), len(self.merged)),
        )
        failed = np.bincount(word_ids[pair_starts[~is_valid]], minlength=len(words)) > 0

        accepted = tokens[~failed[word_ids]], word_ids[~failed[word_ids]]
        tokens, word_ids = map(
            np.concatenate,
            zip(accepted, *self.merge_words(data, offsets, np.flatnonzero(failed))),
        )
        return tokens[np.argsort(word_ids, kind="stable")], counts_to_offsets(
            np.bincount(word_ids, minlength=len(words))
        )

    def propose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize all words by greedy longest match, returning the tokens and each token's word index."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = np.empty(len(data), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self.branches.get_indexer(nodes * 256 + data[starts + depth]) + 1
            tokens = self.node_token[nodes]
            longest_match[starts[tokens >= 0]] = tokens[tokens >= 0]
            depth += 1
            is_active = (nodes > 0) & (starts + depth < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]

        # Traverse the tokens from each word's start, using pointer doubling so long words need few passes.
        jump = np.append(np.arange(len(data)) + self.lengths[longest_match], len(data))
        jump[:-1][jump[:-1] == word_ends] = len(data)
        token_starts = offsets[:-1]
        while len(new_starts := (targets := jump[token_starts])[targets < len(data)]):
            token_starts = np.concatenate([token_starts, new_starts])
            jump = jump[jump]
        token_starts = np.sort(token_starts)
        return (
            longest_match[token_starts],
            np.searchsorted(offsets, token_starts, "right") - 1,
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below ``rank_limit``.

        The merges that built both tokens are undone in reverse order. A pair is invalid if the newly adjacent
        subtokens would have merged before the merge just undone. Ties go to the leftmost merge.
        """
        is_valid = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        while len(pair_ids):
            boundary_ranks = self.pairs.get_indexer(left * self.size + right)
            has_conflict = (boundary_ranks >= 0) & (boundary_ranks < rank_limit)
            is_valid[pair_ids[has_conflict]] = False
            is_active = ~has_conflict & (
                np.maximum(self.rank[left], self.rank[right]) >= 0
            )
            pair_ids = pair_ids[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = self.rank[left] > self.rank[right]
            rank_limit = np.where(undo_left, self.rank[left], self.rank[right] + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
        return is_valid

    def merge_words(
        self, data: np.ndarray, offsets: np.ndarray, selected_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode the selected words as :meth:`merge` would, yielding batches of tokens and their word indices."""
        lengths = np.diff(offsets)
        for long_id in selected_ids[lengths[selected_ids] > _SHORT_WORD_LIMIT]:
            tokens = np.array(
                self.merge(data[offsets[long_id] : offsets[long_id + 1]].tobytes())
            )
            yield tokens, np.full(len(tokens), long_id)

        short_ids = selected_ids[lengths[selected_ids] <= _SHORT_WORD_LIMIT]
        no_merge_rank = len(self.merged)
        tokens = self.byte_tokens[
            data[expand_ranges(offsets[short_ids], lengths[short_ids])]
        ]
        word_ids = np.repeat(short_ids, lengths[short_ids])
        ranks = np.empty(len(tokens), np.int64)
        is_stale = np.ones(len(tokens), bool)
        while len(tokens):
            ranks[is_stale] = no_merge_rank
            pair_starts = np.flatnonzero(
                is_stale[:-1] & (word_ids[1:] == word_ids[:-1])
            )
            pair_ranks = self.pairs.get_indexer(
                tokens[pair_starts] * self.size + tokens[pair_starts + 1]
            )
            ranks[pair_starts] = np.where(pair_ranks < 0, no_merge_rank, pair_ranks)

            word_offsets = group_offsets(word_ids)
            min_ranks, pos = np.divmod(
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(ranks)), word_offsets[:-1]
                ),
                1 << 32,
            )
            is_active = np.repeat(min_ranks < no_merge_rank, np.diff(word_offsets))
            yield tokens[~is_active], word_ids[~is_active]

            pos = pos[min_ranks < no_merge_rank]
            is_stale = np.zeros(len(tokens), bool)
            tokens[pos], is_active[pos + 1] = self.merged[ranks[pos]], False
            is_stale[pos] = is_stale[pos - 1] = True
            remaining = np.flatnonzero(is_active)
            tokens = tokens[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            is_stale = is_stale[remaining]

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Encode one word with standard BPE: repeatedly apply the lowest-ranked merge at its leftmost position."""
        get_rank = self.rank_of_pair.get
        vocab_size = self.size
        end = len(word)
        tokens: list[int | None] = self.byte_tokens[list(word)].tolist()
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [
            *(
                get_rank(left * vocab_size + right)
                for left, right in zip(tokens, tokens[1:])
            ),
            None,
        ]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                int(self.merged[rank]),
                next_pos[removed_pos],
                pos,
            )
            tokens[removed_pos] = ranks[removed_pos] = ranks[pos] = None
            for pair_start in (prev_pos[pos], pos):
                if pair_start >= 0 and next_pos[pair_start] < end:
                    ranks[pair_start] = get_rank(
                        tokens[pair_start] * vocab_size + tokens[next_pos[pair_start]]
                    )
                    if ranks[pair_start] is not None:
                        heapq.heappush(heap, (ranks[pair_start], pair_start))
        return tuple(token for token in tokens if token is not None)

    def decode(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode token sequences into bytes and per-sequence offsets. Unknown IDs are skipped."""
        is_known = tokens < self.size
        tokens = np.where(is_known, tokens, 0)
        lengths = self.lengths[tokens] * is_known
        return (
            self.data[expand_ranges(self.offsets[tokens], lengths)],
            counts_to_offsets(lengths)[offsets],
        )


def _build_trie(tokens: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return each non-root trie node's incoming edge (``parent * 256 + byte``) and every node's token ID or -1."""
    nodes = {b"": 0}
    for text in tokens:
        for length in range(1, len(text) + 1):
            nodes.setdefault(text[:length], len(nodes))
    branches = pd.Index(
        [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
    )
    return branches, np.array([tokens.get(prefix, -1) for prefix in nodes])


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, unsupported_options))
        )
        and not any(
            added[flag]
            for added in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without normalizer, prefixes or suffixes is supported"
        )
