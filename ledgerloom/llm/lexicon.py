"""A lexicon trie searched with a Levenshtein automaton, so misspelled terms are found too.

The two are run as one machine: a state is the set of trie nodes that some prefix of a word
can have reached, each with the edits it took. States are built when a word first needs
them, and most words leave the lexicon within their first letters.
"""

from __future__ import annotations

from collections.abc import Iterable

#: Words of so many letters may differ from a term in one letter.
FUZZY_LETTERS = 5


class Lexicon:
    """Terms to find; one that ends with ``*`` stands for all words that begin so.

    Whole terms of ``FUZZY_LETTERS`` letters or more also match with one letter added, left out
    or replaced. Stems match exactly.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[tuple[str, int] | None] = [None]  # a node's term, and the edits it allows
        self.fuzzy: list[bool] = [True]  # whether a term below may be misspelled
        for term in sorted(set(terms)):
            stem = term.removesuffix("*")
            edits = int(stem == term and len(stem) >= FUZZY_LETTERS)
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.terms.append(None)
                    self.fuzzy.append(False)
                node = self.children[node][letter]
                self.fuzzy[node] |= bool(edits)
            self.terms[node] = (term, edits)
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[str, int] | None] = []
        self.reached: list[frozenset] = []
        self.dead = self._state({})
        self.start = self._state(self._skipping({0: 0}))

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that a word stands for, and the letters it has wrong."""
        state, moves = self.start, self.moves
        for letter in word:
            to = moves[state].get(letter)
            if to is None:
                to = moves[state][letter] = self._move(state, letter)
            if to == self.dead:
                return None
            state = to
        return self.found[state]

    def _skipping(self, nodes: dict[int, int]) -> dict[int, int]:
        """With the nodes that leaving out a letter of the term reaches."""
        for node, edits in list(nodes.items()):
            if not edits:
                for child in self.children[node].values():
                    if self.fuzzy[child]:
                        nodes.setdefault(child, 1)
        return nodes

    def _move(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in self.reached[state]:
            term = self.terms[node]
            if term and term[0].endswith("*") and not edits:
                nodes[node] = 0  # whatever follows a stem belongs to it
            exact = self.children[node].get(letter)
            if exact is not None and (not edits or self.fuzzy[exact]):
                nodes[exact] = min(edits, nodes.get(exact, 1))
            if not edits and self.fuzzy[node]:
                for other in (node, *self.children[node].values()):
                    if self.fuzzy[other]:
                        nodes.setdefault(other, 1)
        return self._state(self._skipping(nodes))

    def _state(self, nodes: dict[int, int]) -> int:
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.moves)
            self.moves.append({})
            self.reached.append(key)
            hits = [(edits, self.terms[n][0]) for n, edits in nodes.items()
                    if self.terms[n] and edits <= self.terms[n][1]]
            self.found.append(min(hits)[::-1] if hits else None)
        return self.states[key]
