"""Fuzzy matching of lexicon terms using Levenshtein automata intersected with a trie."""

from collections.abc import Mapping

# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_WILDCARD = "*"
DEAD, START = 0, 1


class LexiconAutomaton:
    """Match words against lexicon terms, each with its own maximum edit distance.

    A state is the set of trie nodes reachable from the input so far, each with its minimum number
    of insertions, deletions and substitutions. States are built lazily and cached, so matching
    costs one lookup per letter and stops early once no term can match.
    """

    def __init__(self, allowed_edits: Mapping[str, int]) -> None:
        self.allowed_edits = allowed_edits
        self.children: list[dict[str, int]] = [{}]
        self.budgets = [max(allowed_edits.values(), default=0)]
        self.terms: dict[int, str] = {}
        self.stems: dict[int, str] = {}
        for term, max_edits in allowed_edits.items():
            self._insert(term, max_edits)

        self.states: list[tuple[frozenset, frozenset]] = []
        self.numbers: dict[tuple[frozenset, frozenset], int] = {}
        self.moves: list[dict[str, int]] = []
        self.accepted: list[dict[str, int]] = []
        self._state({}, frozenset())
        self._state({0: 0}, frozenset())

    def match(self, word: str) -> dict[str, int]:
        """Return the matching terms mapped to their edit distances (0 for stems)."""
        state, transitions = START, self.moves
        for letter in word:
            next_state = transitions[state].get(letter)
            if next_state is None:
                next_state = transitions[state][letter] = self._step(state, letter)
            state = next_state
            if state == DEAD:
                break
        return self.accepted[state]

    def _insert(self, term: str, max_edits: int) -> None:
        node = 0
        for letter in term.removesuffix(STEM_WILDCARD):
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
                self.budgets.append(0)
            node = self.children[node][letter]
            self.budgets[node] = max(self.budgets[node], max_edits)
        (self.stems if term.endswith(STEM_WILDCARD) else self.terms)[node] = term

    def _step(self, state: int, letter: str) -> int:
        nodes, stems = self.states[state]
        distances: dict[int, int] = {}
        for node, edits in nodes:
            self._offer(distances, node, edits + 1)
            for label, child in self.children[node].items():
                self._offer(distances, child, edits + (label != letter))
        return self._state(distances, stems)

    def _offer(self, distances: dict[int, int], node: int, edits: int) -> bool:
        improved = edits < distances.get(node, self.budgets[node] + 1)
        if improved:
            distances[node] = edits
        return improved

    def _state(self, distances: dict[int, int], stems: frozenset) -> int:
        """Get or create the state id for these nodes' epsilon closure over omitted letters."""
        stack = list(distances)
        while stack:
            node = stack.pop()
            children = self.children[node].values()
            stack += [
                child
                for child in children
                if self._offer(distances, child, distances[node] + 1)
            ]
        stems |= {
            self.stems[node]
            for node in distances
            if node in self.stems and not distances[node]
        }
        key = (frozenset(distances.items()), stems)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            candidates = {
                self.terms[node]: edits
                for node, edits in distances.items()
                if node in self.terms
            }
            matches = {
                term: edits
                for term, edits in candidates.items()
                if edits <= self.allowed_edits[term]
            }
            self.accepted.append(matches | dict.fromkeys(stems, 0))
        return self.numbers[key]
