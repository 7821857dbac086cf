"""Byte-pair encoding in linear time, using dynamic programming over the prefixes of a pre-token.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*:
applying the merges to the pair's bytes reproduces the same two tokens. Among the tokens that are suffixes
of a prefix, exactly one is therefore compatible with the last token of the preceding bytes. An Aho-Corasick
automaton enumerates the candidates, the compatible one is stored, and backtracking recovers the encoding.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

from slopewise.llm.vocabulary import BYTE_TO_UNICODE, Vocabulary

WORD_END = 256
"""Offset added to the last byte of a pre-token when the vocabulary has separate end-of-word tokens."""

N_SYMBOLS = 2 * WORD_END
NO_TOKEN = -1
PAIR_CACHE_SIZE = 1 << 18


class PrefixEncoder:
    """BPE encoder backed by a vocabulary's Aho-Corasick automaton and merge tables."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        self._n_ids = max(ids.values()) + 1
        self._marks_ends = bool(vocabulary.word_end)
        alphabet = BYTE_TO_UNICODE + [
            char + vocabulary.word_end for char in BYTE_TO_UNICODE if self._marks_ends
        ]
        token_symbols = {ids[char]: (symbol,) for symbol, char in enumerate(alphabet)}
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in vocabulary.merges
        ]
        self._pair_rank = {
            left * self._n_ids + right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._rank, self._left, self._right = (
            [NO_TOKEN] * self._n_ids for _ in range(3)
        )
        for rank, (left, right, token) in enumerate(merges):
            # Skip unreachable tokens, which earlier merges always prevent from forming.
            if (
                left in token_symbols
                and right in token_symbols
                and self.compatible(left, right, rank)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                self._rank[token], self._left[token], self._right[token] = (
                    rank,
                    left,
                    right,
                )
        self._length = [
            len(token_symbols.get(token, ())) for token in range(self._n_ids)
        ]
        self._verdicts: dict[int, bool] = {}
        self._build_automaton(token_symbols)

    def compatible(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` would cross the boundary between two tokens.

        Undoes the merges that built the tokens, latest first. The sub-tokens adjacent to the boundary must
        not have a merge that precedes the one just undone. On equal ranks, the leftmost merge applies first.
        """
        rank = self._rank
        while self._pair_rank.get(left * self._n_ids + right, rank_limit) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], self._right[left]
            elif rank[right] >= 0:
                rank_limit = rank[right] + 1
                right = self._left[right]
            else:
                return True
        return False

    def encodings(self, pre_tokens: Iterable[bytes]) -> Iterator[list[int]]:
        """Yield each pre-token's ids. A prefix shared with the previous one is reused, so sorted input is faster."""
        if len(self._verdicts) > PAIR_CACHE_SIZE:
            self._verdicts.clear()
        prev_symbols = []
        states = [0]
        last_tokens = [NO_TOKEN]
        for pre_token in pre_tokens:
            symbols, n_shared = list(pre_token), 0
            if self._marks_ends and symbols:
                symbols[-1] += WORD_END
            for symbol, prev_symbol in zip(symbols, prev_symbols):
                if symbol != prev_symbol:
                    break
                n_shared += 1
            del states[n_shared + 1 :], last_tokens[n_shared + 1 :]
            self._extend(states, last_tokens, symbols[n_shared:])
            prev_symbols = symbols
            end = len(symbols)
            reversed_ids = []
            while end:
                reversed_ids.append(last_tokens[end])
                end -= self._length[last_tokens[end]]
            yield reversed_ids[::-1]

    def _extend(
        self, states: list[int], last_tokens: list[int], symbols: list[int]
    ) -> None:
        """Consume ``symbols``, appending the automaton state and last token for each new prefix."""
        transitions = self._moves
        length = self._length
        cache = self._verdicts
        n_ids = self._n_ids
        state = states[-1]
        for symbol in symbols:
            while (next_state := transitions.get(state * N_SYMBOLS + symbol)) is None:
                state = self._fallback[state]
            state = next_state
            token = self._longest[state]
            while (prev_token := last_tokens[-length[token]]) != NO_TOKEN:
                is_compatible = cache.get(pair_key := prev_token * n_ids + token)
                if is_compatible is None:
                    is_compatible = cache[pair_key] = self.compatible(prev_token, token)
                if is_compatible:
                    break
                token = self._shorter[token]
            states.append(state)
            last_tokens.append(token)

    def _build_automaton(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build a state per token prefix with its ``_longest`` suffix token; link tokens to the next ``_shorter``."""
        symbols_to_token = {symbols: token for token, symbols in token_symbols.items()}
        prefixes = sorted(
            {
                symbols[:end]
                for symbols in symbols_to_token
                for end in range(len(symbols) + 1)
            },
            key=len,
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self._moves: dict[int, int] = {}
        self._fallback, self._longest, self._shorter = (
            [0],
            [NO_TOKEN],
            [NO_TOKEN] * self._n_ids,
        )
        for state, prefix in enumerate(prefixes[1:], start=1):
            self._moves[prefix_to_state[prefix[:-1]] * N_SYMBOLS + prefix[-1]] = state
            suffix = prefix[1:]
            while suffix not in prefix_to_state:
                suffix = suffix[1:]
            suffix_token = self._longest[prefix_to_state[suffix]]
            self._fallback.append(prefix_to_state[suffix])
            self._longest.append(symbols_to_token.get(prefix, suffix_token))
            if prefix in symbols_to_token:
                self._shorter[symbols_to_token[prefix]] = suffix_token
