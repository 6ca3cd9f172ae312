"""Batch byte-pair encoding of words in a single trie traversal.

Removing the last token of an encoding leaves the encoding of the remaining prefix, so storing the last
token of each prefix is enough to reconstruct them all. That token is the only suffix in the vocabulary
that is compatible with the preceding token, meaning no merge crosses their boundary. It is computed once
per prefix in the trie and reused by all words that share the prefix.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

WORDS_PER_TRIE = 1 << 12
MAX_CACHE_SIZE = 1 << 19
# All byte-level symbols are below this code point; adding it marks the last symbol of a word.
_WORD_END_OFFSET = 0x1000
_WORD_KEY = ""


def build_merge_tables(
    vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]], word_end: str | None
) -> dict:
    """Build the ``TrieEncoder`` lookup tables as plain data, excluding tokens unreachable through merges."""

    def to_symbols(token: str) -> str:
        return (
            _mark_word_end(token.removesuffix(word_end))
            if word_end and token.endswith(word_end)
            else token
        )

    vocab_size = max(vocabulary.values()) + 1
    tokens = {
        to_symbols(token): token_id
        for token, token_id in vocabulary.items()
        if len(to_symbols(token)) == 1
    }
    tables = {
        "tokens": tokens,
        "ranks": {},
        "origins": [(-1, 0, 0)] * vocab_size,
        "prefixes": set(),
        "word_end": word_end,
    }
    encoder = TrieEncoder(**tables)
    defined_ids = set(tokens.values())
    reachable_ids = set(tokens.values())
    for rank, (left_token, right_token) in enumerate(merges):
        left_id = vocabulary[left_token]
        right_id = vocabulary[right_token]
        merged_id = vocabulary[left_token + right_token]
        if merged_id in defined_ids or not {left_id, right_id} <= defined_ids:
            raise ValueError("Each merge must make a new token from earlier ones")
        if {left_id, right_id} <= reachable_ids and encoder.stay_apart(
            left_id, right_id
        ):
            tokens[to_symbols(left_token + right_token)] = merged_id
            reachable_ids.add(merged_id)
        defined_ids.add(merged_id)
        tables["ranks"][left_id * vocab_size + right_id] = rank
        tables["origins"][merged_id] = rank, left_id, right_id
    tables["prefixes"].update(
        token[:length] for token in tokens for length in range(len(token) + 1)
    )
    return tables


class TrieEncoder:
    """Trie-based BPE encoder. ``origins`` holds each token's (rank, left, right) merge; ``ranks`` maps pairs to ranks."""

    def __init__(
        self,
        tokens: dict[str, int],
        ranks: dict,
        origins: list,
        prefixes: set[str],
        word_end: str | None,
    ):
        self._tokens = tokens
        self._ranks = ranks
        self._origins = origins
        self._prefixes = prefixes
        self._marks_ends = bool(word_end)
        self._moves: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self._apart: dict[int, bool] = {}
        self.n_prefixes_encoded = 0

    def encode(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Map distinct, non-empty words to token IDs. Words are sorted and batched to bound the trie size."""
        encodings = {}
        for batch in batched(sorted(words), WORDS_PER_TRIE):
            self._walk(self._trie(batch), max(map(len, batch)), encodings)
            if len(self._apart) + len(self._moves) > MAX_CACHE_SIZE:
                self._apart.clear()
                self._moves.clear()
        return encodings

    def stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether the concatenation of two tokens encodes back to the same pair.

        Merges are undone in reverse order. No pair exposed at the boundary may take priority over the
        merge that consumed one of its tokens. Ties go to the leftmost pair.
        """
        ranks = self._ranks
        origins = self._origins
        vocab_size = len(self._origins)
        rank_limit = vocab_size
        while ranks.get(left_id * vocab_size + right_id, vocab_size) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                origins[left_id],
                origins[right_id],
            )
            if left_rank > right_rank:
                rank_limit, left_id = left_rank, inner_left
            elif right_rank >= 0:
                rank_limit, right_id = right_rank + 1, inner_right
            else:
                return True
        return False

    def _trie(self, words: Iterable[str]) -> dict:
        """Build a radix trie to store long words compactly. Nodes map each edge's first symbol to (label, child)."""
        root = {}
        for word in words:
            node = root
            remaining = _mark_word_end(word) if self._marks_ends else word
            while remaining:
                edge, child = node.get(remaining[0]) or node.setdefault(
                    remaining[0], (remaining, {})
                )
                if not remaining.startswith(edge):
                    n_shared = 1
                    while remaining.startswith(edge[n_shared], n_shared):
                        n_shared += 1
                    edge, child = node[remaining[0]] = edge[:n_shared], {
                        edge[n_shared]: (edge[n_shared:], child)
                    }
                node, remaining = child, remaining[len(edge) :]
            node[_WORD_KEY] = word
        return root

    def _walk(
        self, root: dict, max_depth: int, encodings: dict[str, tuple[int, ...]]
    ) -> None:
        """Encode prefixes depth-first. ``path[d]`` is the (ID, length) of the last token in the length-``d`` prefix."""
        transitions = self._moves
        compatibility_cache = self._apart
        vocab_size = len(self._origins)
        path = [(0, 0)] * (max_depth + 1)
        stack = [(branch, 0, "") for branch in root.values()]
        while stack:
            (edge, node), depth, suffix = stack.pop()
            for symbol in edge:
                depth += 1
                suffix, suffix_tokens = transitions.get(suffix + symbol) or self._move(
                    suffix + symbol
                )
                for candidate in suffix_tokens:
                    token_id, length = candidate
                    if length == depth:
                        break
                    prev_id = path[depth - length][0]
                    is_compatible = compatibility_cache.get(
                        prev_id * vocab_size + token_id
                    )
                    if is_compatible is None:
                        is_compatible = compatibility_cache[
                            prev_id * vocab_size + token_id
                        ] = self.stay_apart(prev_id, token_id)
                    if is_compatible:
                        break
                else:
                    raise ValueError(f"The vocabulary lacks the symbol {symbol!r}")
                path[depth] = candidate
            self.n_prefixes_encoded += len(edge)
            for first_symbol, branch in node.items():
                if first_symbol == _WORD_KEY:
                    encodings[branch] = _backtrack_tokens(path, depth)
                else:
                    stack.append((branch, depth, suffix))

    def _move(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """Cache and return the longest suffix that is a token prefix, and all suffixes that are complete tokens."""
        suffixes = [
            text[start:]
            for start in range(len(text) + 1)
            if text[start:] in self._prefixes
        ]
        tokens = [
            (self._tokens[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._tokens
        ]
        return self._moves.setdefault(text, (suffixes[0], tokens))


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_OFFSET)


def _backtrack_tokens(path: list[tuple[int, int]], depth: int) -> tuple[int, ...]:
    token_ids = []
    while depth:
        token_id, length = path[depth]
        token_ids.append(token_id)
        depth -= length
    return tuple(token_ids[::-1])
