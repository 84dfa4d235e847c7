"""A byte-pair tokenizer as a deterministic machine over characters that counts tokens.

A text's tokens are the one way to cut it in which no two neighbours would have been merged differently. So the
last token of a prefix is found from the last tokens of shorter prefixes: it is the token at the prefix's end whose
left neighbour, the last token before it, leaves it as it is. A state therefore needs only the places from which some
longer token may still grow, each with the token before it and the number of tokens up to there. Each transition
is annotated with the change in the number of tokens, which may be negative when a longer token
takes in several.

States and transitions are compiled from the vocabulary when a text first needs them.
"""

from __future__ import annotations

#: States that are kept; after that compiling starts anew. They are counted after so many characters.
STATES = 250_000
STRETCH = 10_000


class State(dict):
    """Next character -> (next state, change in the number of tokens)."""

    __slots__ = ("machine", "last", "open")

    def __init__(self, machine: Machine, last: str, growing: tuple):
        super().__init__()
        self.machine, self.last, self.open = machine, last, growing

    def __missing__(self, char: str) -> tuple[State, int]:
        found = self[char] = self.machine.step(self, char)
        return found


class Machine:
    """Compiled from pieces with their scores: of all pairs that form a piece, the one with the highest score merges first."""

    def __init__(self, scores: dict[str, float], unknown_size=lambda char: 1):
        self.scores, self.unknown_size = scores, unknown_size
        #: Beginnings of pieces that go on.
        self.beginnings = {piece[:i] for piece in scores for i in range(1, len(piece))}
        self.fits: dict[tuple[str, str], bool] = {}
        self.clear()

    def clear(self) -> None:
        """Forget all compiled states."""
        self.states: dict[tuple, State] = {}
        self.fits.clear()
        self.start = State(self, "", ())

    def merge(self, text: str) -> list[str]:
        """Tokens of a short text by merging pairs."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stays(self, before: str, token: str) -> bool:
        """Whether a token is left as it is behind the token ``before``."""
        known = self.fits.get((before, token))
        if known is None:
            known = self.fits[before, token] = self.merge(before + token) == ([before, token] if before else [token])
        return known

    def step(self, state: State, char: str) -> tuple[State, int]:
        growing, found = [], None
        # The longest beginnings come first. Counts are relative to that before this character.
        for text, before, count in (*state.open, ("", state.last, 0)):
            text += char
            if found is None and (text in self.scores or len(text) == 1) and self.stays(before, text):
                found = text, count + (1 if text in self.scores else self.unknown_size(char))
            if text in self.beginnings:
                growing.append((text, before, count))
        last, change = found
        key = last, tuple((text, before, count - change) for text, before, count in growing)
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = State(self, *key)
        return after, change

    def count(self, text: str) -> int:
        """Number of tokens of a text."""
        state, total = self.start, 0
        for start in range(0, len(text), STRETCH):
            for char in text[start:start + STRETCH]:
                state, change = state[char]
                total += change
            if len(self.states) > STATES:
                self.clear()
        return total
