"""Count chains of runs that must fit in a time window, in one pass over each window.

A counted scene is a small automaton: state (g, i) means that i events of the
g-th run have been seen. One event moves counts between states linearly, so
it is a small matrix, and a stretch of events is the product of its matrices.

Time is cut at multiples of the scene's limit. A window of that length crosses
exactly one cut: its matches are the ways from its first event to the cut times
the ways from the cut to its end. Each event is visited twice, however many
matches there are, and a busy member is spread over its cuts. Counts wrap at 64
bits only in the parts; a total that fits in 64 bits is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd

COLUMNS = ["scene_id", "member_id", "cut", "after_cut", "pos", "us", "met"]
OUTPUT = "scene_id long, member_id string, start_us long, matches long"
ROWS_PER_FRAME = 10_000


class RunAutomaton:
    """Transition matrices of one scene; `steps` lists (occurs, times, adjacent)."""

    def __init__(self, steps: list[tuple[bool, int, bool]], limit: int):
        self.limit = limit
        self.runs = [i for i, (occurs, _, _) in enumerate(steps) if occurs]
        self.times = [steps[i][1] for i in self.runs]
        self.adjacent = [steps[i][2] for i in self.runs[1:]] + [False]
        ends = self.runs[1:] + [len(steps)]
        self.forbidden = [set(range(i + 1, end)) for i, end in zip(self.runs, ends)]
        self.first = np.cumsum([0] + self.times)
        self.size = int(self.first[-1])
        self.known: dict[str, np.ndarray] = {}
        # What an event that is no step of the scene does: it parts adjacent runs.
        self.other = self._matrix(set())

    def matrix(self, met: str) -> np.ndarray:
        """What an event that meets the comma-joined steps `met` does to the counts."""
        if met not in self.known:
            self.known[met] = self._matrix({int(i) for i in met.split(",")})
        return self.known[met]

    def _matrix(self, met: set[int]) -> np.ndarray:
        m = np.zeros((self.size, self.size), dtype=np.int64)
        for g, step in enumerate(self.runs):
            done = self.first[g + 1] - 1
            for state in range(self.first[g], done):
                m[state, state + 1 if step in met else state] = 1
            if not self.adjacent[g] and not self.forbidden[g] & met:
                m[done, done] = 1
            if g + 1 < len(self.runs) and self.runs[g + 1] in met:
                m[done, done + 1] = 1
        return m

    def window_counts(self, rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        """(start, matches) of the windows over one cut.

        Rows before the cut come first, latest first; then those after it.
        """
        starts = []
        to_cut = np.eye(self.size, dtype=np.int64)
        from_cut = np.eye(self.size, dtype=np.int64)
        last_before = neighbour = None
        for _, _, _, after_cut, pos, us, met in rows:
            if not after_cut:
                if neighbour is not None and neighbour - pos > 1:
                    to_cut = self.other @ to_cut
                if "0" in met.split(","):
                    starts.append((us, to_cut[0]))
                to_cut = self.matrix(met) @ to_cut
                last_before = pos if last_before is None else last_before
                neighbour = pos
                continue
            if not starts:
                return
            if last_before is not None:
                neighbour, last_before = last_before, None
            while starts and starts[-1][0] + self.limit <= us:
                start, ways = starts.pop()
                yield start, int(ways @ from_cut[:, -1])
            if pos - neighbour > 1:
                from_cut = from_cut @ self.other
            from_cut = from_cut @ self.matrix(met)
            neighbour = pos
        for start, ways in reversed(starts):
            yield start, int(ways @ from_cut[:, -1])


def count_windows(automata: dict[int, RunAutomaton]):
    """A `mapInPandas` function over rows sorted by scene, member, cut and order in the cut."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for f in frames for row in zip(*(f[c].tolist() for c in COLUMNS)))
        found = []
        for (scene, member, _), group in groupby(rows, key=itemgetter(0, 1, 2)):
            for start, matches in automata[scene].window_counts(group):
                if matches:
                    found.append((scene, member, start, matches))
                if len(found) == ROWS_PER_FRAME:
                    yield pd.DataFrame(found, columns=["scene_id", "member_id", "start_us", "matches"])
                    found = []
        if found:
            yield pd.DataFrame(found, columns=["scene_id", "member_id", "start_us", "matches"])

    return count
