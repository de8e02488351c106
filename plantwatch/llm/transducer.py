"""A vocabulary as a minimal acyclic transducer from terms to their ranks."""

from __future__ import annotations

from array import array
from collections.abc import Iterable


class Transducer:
    """Maps each of its terms to the number of terms before it.

    Terms share their beginnings and, as states with the same endings are one state,
    their endings too.  Each arc says how many terms are passed by taking it, so
    the ranks add up along the way.  ``arcs`` holds the place of each state's first
    arc; a state's arcs stand together, in order of their bytes."""

    def __init__(self, arcs: array, labels: bytes, targets: array, passed: array, ends: bytes):
        self.arcs, self.labels, self.targets, self.passed, self.ends = arcs, labels, targets, passed, ends

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct terms in ascending order of their bytes."""
        known: dict[tuple, int] = {}
        below = array("I")  # terms from each state on
        self = cls(array("I", [0]), bytearray(), array("I"), array("I"), bytearray())

        def finish(ends: bool, arcs: list[tuple[int, int]]) -> int:
            state = known.setdefault((ends, *arcs), len(known))
            if state == len(below):
                count = int(ends)
                for label, target in arcs:
                    self.labels.append(label)
                    self.targets.append(target)
                    self.passed.append(count)
                    count += below[target]
                self.arcs.append(len(self.labels))
                self.ends.append(ends)
                below.append(count)
            return state

        # The states along the last term may still get arcs.
        path, last = [(False, [])], b""
        for term in [*terms, b""]:
            shared = 0
            while shared < min(len(last), len(term)) and last[shared] == term[shared]:
                shared += 1
            while len(path) > shared + 1:
                state = finish(*path.pop())
                path[-1][1].append((last[len(path) - 1], state))
            path += [(False, []) for _ in term[shared:]]
            if term:
                path[-1] = (True, path[-1][1])
            last = term
        finish(*path[0])
        self.labels, self.ends = bytes(self.labels), bytes(self.ends)
        return self

    def rank(self, term: bytes) -> int:
        """How many terms stand before ``term``; -1 if it is none of them."""
        state, rank = len(self.ends) - 1, 0
        for label in term:
            arc = self.labels.find(label, self.arcs[state], self.arcs[state + 1])
            if arc < 0:
                return -1
            rank += self.passed[arc]
            state = self.targets[arc]
        return rank if self.ends[state] else -1

    def to_columns(self) -> dict[str, bytes]:
        return {name: bytes(getattr(self, name)) for name in FIELDS}

    @classmethod
    def from_columns(cls, columns: dict[str, bytes]) -> Transducer:
        return cls(*(columns[n] if n in ("labels", "ends") else array("I", columns[n]) for n in FIELDS))


FIELDS = ("arcs", "labels", "targets", "passed", "ends")
