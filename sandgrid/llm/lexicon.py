"""Find the words of a lexicon in text, misspelled ones included."""

from __future__ import annotations

#: Shortest term that is also found with one letter missing, added or wrong, or two neighbours swapped.
FUZZY_LETTERS = 4
#: What may follow a term that is matched as a whole word.
ENDINGS = ("", "s", "es", "ed", "er", "ers", "ing", "ic", "ish")
#: Words whose match is remembered, at most.
KNOWN_WORDS = 300_000


class Lexicon:
    """A trie of terms. A word matches a term that it equals, with or without one of ``ENDINGS``, or but for one edit.

    Terms given as stems also match every word that starts with them.

    An edit is a letter missing, added or wrong, or a swap of two neighbours. Swapped spellings of a
    term are few and are looked up as they are. The others are found by running the Levenshtein automaton of the word along the trie: its
    state after a trie node is the row of edit distances between the node's prefix and every prefix
    of the word, and a branch ends when no distance in the row is within the limit.
    """

    def __init__(
        self,
        terms: dict[str, float],
        exact: frozenset[str] = frozenset(),
        swapped: frozenset[str] = frozenset(),
        stems: frozenset[str] = frozenset(),
    ):
        """``terms`` with their weights; those in ``exact`` aren't matched with an edit, but for swaps if in ``swapped``."""
        self.terms = terms
        self.forms = {term + ending: term for term in terms for ending in ENDINGS}
        self.trie: dict = {}
        self.by_length: dict[int, set[str]] = {}
        # One edit leaves the first or the second half of a term whole.
        self.halves: dict[int, dict[str, set[int]]] = {}
        self.ends: dict[int, dict[str, set[int]]] = {}
        self.swaps: dict[str, str] = {}
        for term in terms:
            if term in stems:
                self.by_length.setdefault(len(term), set()).add(term)
            if len(term) >= FUZZY_LETTERS and (term not in exact or term in swapped):
                for at in range(len(term) - 1):
                    self.swaps.setdefault(term[:at] + term[at + 1] + term[at] + term[at + 2 :], term)
            if len(term) < FUZZY_LETTERS or term in exact:
                continue
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
            half = len(term) // 2
            for found, part in ((self.halves, term[:half]), (self.ends, term[half:])):
                found.setdefault(len(part), {}).setdefault(part, set()).update(range(len(term) - 1, len(term) + 2))

        self.first = {term[:2] for term in terms}
        self.last = {part[-2:] for parts in self.ends.values() for part in parts}
        self.known: dict[str, tuple[str, int] | None] = {}

    def matches(self, words: set[str]) -> dict[str, tuple[str, int]]:
        """The words that stand for a term, each as :meth:`match` gives it."""
        # Either the first or the last two letters of a match are those of its term, unless letters are swapped.
        near = [word for word in words if word[:2] in self.first or word[-2:] in self.last or word in self.swaps]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in near:
            if word not in self.known:
                self.known[word] = self.match(word)
        return {word: hit for word in near if (hit := self.known[word])}

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` stands for and 0 if it is spelled right, 1 for a wrong letter, 2 for a swap."""
        for length, terms in self.by_length.items():
            if word[:length] in terms:
                return word[:length], 0
        if word in self.forms:
            return self.forms[word], 0
        if word in self.swaps:
            return self.swaps[word], 2
        size = len(word)
        if any(size in parts.get(word[:n], ()) for n, parts in self.halves.items()) or any(
            size in parts.get(word[-n:], ()) for n, parts in self.ends.items()
        ):
            term = self._walk(self.trie, word, range(size + 1))
            return (term, 1) if term else None
        return None

    def _walk(self, node: dict, word: str, row: range | list[int]) -> str | None:
        if "" in node and row[-1] <= 1:
            return node[""]
        for letter, below in node.items():
            if not letter:
                continue
            following = [row[0] + 1]
            for at, own in enumerate(word):
                following.append(min(following[at] + 1, row[at + 1] + 1, row[at] + (own != letter)))
            if min(following) <= 1 and (term := self._walk(below, word, following)):
                return term
        return None
