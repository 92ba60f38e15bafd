"""Fuzzy matching of words against a lexicon by edit distance."""

from collections.abc import Iterable

# Minimum term lengths that allow one edit and two edits, respectively.
LENGTHS_FOR_EDITS = (4, 9)
# The automaton is built lazily and is reset once it exceeds this many states.
MAX_STATES = 100_000

_DEAD, _START = 0, 1

Positions = dict[int, int]


class FuzzyLexicon:
    """Fuzzy matcher that runs the Levenshtein automata of all terms together over a shared trie.

    An edit is a single-character insertion, deletion or substitution. Each state maps the trie
    nodes reachable from the input so far to their minimum edit distance. A node is pruned once no
    term in its subtree allows that many edits, so most words reach the dead state early.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._tolerance = [0]
        self._terms: dict[int, str] = {}
        for term in terms:
            path = [0]
            for character in term:
                path.append(
                    self._children[path[-1]].setdefault(character, len(self._children))
                )
                if path[-1] == len(self._children):
                    self._children.append({})
                    self._tolerance.append(0)
            for node in path:
                self._tolerance[node] = max(self._tolerance[node], allowed_edits(term))
            self._terms[path[-1]] = term
        self._restart()

    def match(self, word: str) -> tuple[int, str] | None:
        """Return `(edit distance, term)` for the closest term within its edit limit, or None.

        Ties are broken alphabetically.
        """
        if len(self._states) > MAX_STATES:
            self._restart()
        state_id = _START
        for character in word:
            transitions = self._moves[state_id]
            if character not in transitions:
                transitions[character] = self._number(
                    self._step(self._states[state_id], character)
                )
            state_id = transitions[character]
            if state_id == _DEAD:
                return None
        return self._accepted[state_id]

    def _restart(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._moves: list[dict[str, int]] = []
        self._accepted: list[tuple[int, str] | None] = []
        start: Positions = {}
        self._number(start)
        self._reach(start, 0, 0)
        self._number(start)

    def _step(self, state: tuple, character: str) -> Positions:
        next_positions: Positions = {}
        for node, edits in zip(*state):
            children = self._children[node]
            if character in children:
                self._reach(next_positions, children[character], edits)
            if edits < self._tolerance[node]:
                for target in (node, *children.values()):
                    self._reach(next_positions, target, edits + 1)
        return next_positions

    def _reach(self, positions: Positions, node: int, edits: int) -> None:
        """Add `node` and its epsilon closure (deletions from a term) to `positions`."""
        if edits < positions.get(node, self._tolerance[node] + 1):
            positions[node] = edits
            if edits < self._tolerance[node]:
                for child in self._children[node].values():
                    self._reach(positions, child, edits + 1)

    def _number(self, positions: Positions) -> int:
        state = tuple(zip(*sorted(positions.items())))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
            candidates = (
                (n, self._terms[node])
                for node, n in positions.items()
                if node in self._terms
            )
            matches = (
                (edits, term)
                for edits, term in candidates
                if edits <= allowed_edits(term)
            )
            self._accepted.append(min(matches, default=None))
        return self._numbers[state]


def allowed_edits(term: str) -> int:
    return sum(len(term) >= min_length for min_length in LENGTHS_FOR_EDITS)
