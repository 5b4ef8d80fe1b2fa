"""Compile byte-pair encoding (BPE) merges into a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that BPE can produce, so every word corresponds to exactly one path. The
construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts from
a single state with a self-loop for every base symbol, which accepts unmerged words. Each merge of `left` and `right`
then adds a transition for the merged token wherever the two could be adjacent, and a copy of the target state of
`left` without the transition for `right`.

A dense transition table would have tokens x tokens cells. Two properties allow a compact representation. First, all
transitions for a token share a target state. Second, a merged token inherits the column of its left token, so with
columns in depth-first order, the transitions removed by one merge form a contiguous range. Each state's row stores
only the sorted bounds of those ranges.
"""

from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from ahocorasick import Automaton

# Token IDs: (left, right, merged).
Merge = tuple[int, int, int]

# Index of the target state's row in a transition tuple: (token, token length, column, target row).
_TARGET = 3


def _assign_token_columns(
    symbols: Sequence[int], merges: Sequence[Merge]
) -> tuple[dict[int, int], list[int]]:
    """Return each token's column and, per merge, the number of columns for its right token and later descendants."""
    widths = defaultdict(lambda: 1)
    offsets = {}
    range_widths = []
    for left, right, merged in reversed(merges):
        offsets[merged] = widths[left]
        widths[left] += widths[merged]
        range_widths.append(widths[right])

    columns = dict(
        zip(symbols, accumulate((widths[symbol] for symbol in symbols), initial=0))
    )
    for left, right, merged in merges:
        if merged in columns or left not in columns or right not in columns:
            raise ValueError(
                f"Token {merged} is not made exactly once, after both of its parts"
            )
        columns[merged] = columns[left] + offsets[merged]
    return columns, range_widths[::-1]


class MergeAutomaton:
    """BPE tokenization DFA built from single-character base tokens and merges in priority order."""

    def __init__(self, symbols: Mapping[int, str], merges: Sequence[Merge]):
        columns, range_widths = _assign_token_columns(list(symbols), merges)
        token_strings = dict(symbols)
        target_rows = dict.fromkeys(symbols, array("i"))

        for (left, right, merged), range_width in zip(merges, range_widths):
            if left not in target_rows or right not in target_rows:
                continue
            row, column = target_rows[left], columns[right]
            index = bisect_right(row, column)
            if index % 2 == 0:
                token_strings[merged] = token_strings[left] + token_strings[right]
                target_rows[merged] = target_rows[right]
                target_rows[left] = (
                    row[:index]
                    + array("i", (column, column + range_width))
                    + row[index:]
                )

        self._arcs = Automaton()
        for token, token_string in token_strings.items():
            self._arcs.add_word(
                token_string,
                (token, len(token_string), columns[token], target_rows[token]),
            )
        self._arcs.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode a word of base symbols as token IDs in linear time.

        Among the tokens ending at a given position, exactly one has a transition from the state at its start position.
        """
        selected = [None] * len(word)
        for end_index, transition in self._arcs.iter(word):
            if selected[end_index] is None:
                _, length, column, _ = transition
                # The start state has a transition for every token.
                if (
                    length > end_index
                    or bisect_right(selected[end_index - length][_TARGET], column) % 2
                    == 0
                ):
                    selected[end_index] = transition

        tokens, end_index = [], len(word) - 1
        while end_index >= 0:
            token, length, _, _ = selected[end_index]
            tokens.append(token)
            end_index -= length
        return tokens[::-1]
