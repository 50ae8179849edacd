"""Vectorised byte-pair encoding: propose tokens, verify them, and re-encode only words that fail.

A token sequence is a word's encoding if and only if every token encodes to itself and every
adjacent pair encodes to that pair. Pairs can be tested independently, so any cheap candidate can
be verified with array operations. The candidate used here is the greedy longest match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

from daybook.llm.batches import lengths_to_offsets, run_start_mask

# Vectorised merging is quadratic in word length, so longer words are merged individually.
_LONG_WORD_THRESHOLD = 64


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class MergeTable:
    """Ranked BPE merges, each ``(left id, right id, merged id)``, over token ids below ``size``."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int) -> None:
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._made = [merged for _, _, merged in merges]
        self._left, self._right, merged_ids = (
            np.array(merges, np.int32).reshape(-1, 3).T
        )
        self._pairs = pd.Index(_pair_keys(self._left, self._right))
        # The rank of the merge that produces each token, or -1 for base tokens.
        self._birth = np.full(size, -1)
        self._birth[merged_ids] = np.arange(len(merged_ids))
        max_part_ranks = np.maximum(self._birth[self._left], self._birth[self._right])
        if len(set(self._made)) < len(merged_ids) or np.any(
            max_part_ranks >= self._birth[merged_ids]
        ):
            raise ValueError(
                "every token must have one merge, ranked after those of its parts"
            )

        token_symbols = {
            token: [token] for token in np.flatnonzero(self._birth < 0).tolist()
        }
        for left, right, merged in merges:
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        # Build a trie of the tokens that encode to themselves. Edge n leads to node n + 1.
        edges, token_by_node = {}, {}
        for token, symbols in token_symbols.items():
            if self.merge(symbols) == [token]:
                node = 0
                for symbol in symbols:
                    node = edges.setdefault(node << 32 | symbol, len(edges) + 1)
                token_by_node[node] = token
        self._arcs = pd.Index(list(edges))
        self._token_at = np.full(len(edges) + 1, -1, np.int32)
        self._token_at[list(token_by_node)] = list(token_by_node.values())

    def merge(self, word: list[int]) -> list[int]:
        """Encode one word in O(n log n), applying the lowest-rank merge first, leftmost on ties."""
        ranks, tokens = self._ranks, [*word, None]
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in ranks
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if ranks.get((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = self._made[rank], None
            next_pos[pos] = successor = next_pos[right_pos]
            prev_pos[successor] = pos
            for left, right in ((prev_pos[pos], pos), (pos, successor)):
                if (rank := ranks.get((tokens[left], tokens[right]))) is not None:
                    heappush(heap, (rank, left))
        return [token for token in tokens if token is not None]

    def merge_in_step(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Run :meth:`merge` on many words at once, yielding tokens and word ids as words finish."""
        merged_ids = np.array(self._made, np.int32)
        no_merge_rank = len(self._made)
        while size := len(tokens):
            starts = np.flatnonzero(run_start_mask(word_ids))
            ranks = self._pairs.get_indexer(_pair_keys(tokens, np.roll(tokens, -1)))
            ranks[ranks < 0] = ranks[starts - 1] = no_merge_rank
            priorities = ranks * size + np.arange(size)
            best_ranks, positions = np.divmod(
                np.minimum.reduceat(priorities, starts), size
            )
            has_merge = best_ranks < no_merge_rank
            remaining = np.repeat(has_merge, np.diff(starts, append=size))
            yield np.stack([tokens[~remaining], word_ids[~remaining]])
            tokens[positions[has_merge]] = merged_ids[best_ranks[has_merge]]
            remaining[positions[has_merge] + 1] = False
            tokens = tokens[remaining]
            word_ids = word_ids[remaining]

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize all words by greedy longest match, returning the tokens and their word ids."""
        word_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        word_ends = offsets[1:][word_ids]
        longest = symbols.copy()
        token_ends = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(starts):
            nodes = (
                self._arcs.get_indexer(_pair_keys(nodes, symbols[starts + depth])) + 1
            )
            depth += 1
            tokens = self._token_at[nodes]
            matched = starts[tokens >= 0]
            longest[matched], token_ends[matched] = tokens[tokens >= 0], matched + depth
            can_extend = (nodes > 0) & (starts + depth < word_ends[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        is_token_start = np.zeros(len(symbols), bool)
        starts = offsets[:-1]
        while len(starts):
            is_token_start[starts] = True
            starts = token_ends[starts[token_ends[starts] < word_ends[starts]]]
        return longest[is_token_start], word_ids[is_token_start]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check for each token pair whether its concatenated bytes encode to that same pair.

        Merges are undone in reverse rank order, tracking the two tokens adjacent to the boundary.
        A pair fails if those two could have merged before either was consumed by another merge.
        """
        is_compatible, pending = np.ones(len(left), bool), np.arange(len(left))
        rank_limit = np.full(len(left), len(self._made))
        while len(pending):
            rank = self._pairs.get_indexer(_pair_keys(left, right))
            is_compatible[pending] = (rank < 0) | (rank >= rank_limit)
            last_rank = np.maximum(self._birth[left], self._birth[right])
            undecided = is_compatible[pending] & (last_rank >= 0)
            pending, left, right, last_rank = (
                a[undecided] for a in (pending, left, right, last_rank)
            )
            # Ties resolve leftmost first, so a merge across the boundary precedes one to its right.
            split_right = self._birth[right] == last_rank
            left = np.where(split_right, left, self._right[last_rank])
            right = np.where(split_right, self._left[last_rank], right)
            rank_limit = last_rank + split_right
        return is_compatible

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words delimited by ``offsets``, returning tokens and new offsets."""
        tokens, word_ids = self.propose(symbols, offsets)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True
        chunks = [np.stack([tokens, word_ids])[:, ~failed[word_ids]]]
        lengths = np.diff(offsets)

        symbol_word_ids = np.repeat(np.arange(len(lengths)), lengths)
        batch_mask = (failed & (lengths <= _LONG_WORD_THRESHOLD))[symbol_word_ids]
        chunks += self.merge_in_step(symbols[batch_mask], symbol_word_ids[batch_mask])
        for word_id in np.flatnonzero(failed & (lengths > _LONG_WORD_THRESHOLD)):
            merged = self.merge(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            chunks.append(np.stack([merged, np.full(len(merged), word_id)]))
        tokens, word_ids = np.hstack(chunks)
        sorted_tokens = tokens[np.argsort(word_ids, kind="stable")].astype(np.int32)
        return sorted_tokens, lengths_to_offsets(np.bincount(word_ids))
