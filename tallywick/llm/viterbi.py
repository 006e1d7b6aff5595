"""Viterbi segmentation of a character stream into subword pieces, using a bounded window."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

# The segmentation of a span of text.
Pieces = tuple[str, ...]

# The pieces committed after reading a character, and their total length in characters.
Step = tuple[Pieces, int]

MAX_REMEMBERED_STEPS = 400_000


class Path(NamedTuple):
    """The best path to a piece boundary: its ``score``, uncommitted ``pieces`` and the ``tail`` text after it."""

    tail: str
    score: float
    pieces: Pieces


Window = tuple[Path, ...]

INITIAL_WINDOW: Window = (Path("", 0.0, ()),)


class StreamingViterbi:
    """A Viterbi decoder that commits pieces as soon as further input cannot change them.

    ``score_func(previous, piece)`` returns the transition score, or None if the transition is not allowed.
    ``previous`` is empty after a commit. Any single character is a candidate piece.

    The window holds one path per boundary where a piece can still start, so its size is bounded by
    the maximum piece length. The common prefix of these paths is committed. The remaining state
    depends only on the uncommitted text, which is therefore used as the cache key for steps.
    """

    def __init__(
        self, pieces: Iterable[str], score_func: Callable[[str, str], float | None]
    ):
        self._gain = score_func
        self._pieces: Mapping[str, str] = {piece: piece for piece in pieces}
        self._beginnings = {
            piece[:end] for piece in self._pieces for end in range(1, len(piece))
        }
        self._longest = max(map(len, self._pieces), default=1)
        self._steps: dict[str, Step] = {}
        self._distinct_steps: dict[Step, Step] = {}
        self._endings: dict[str, Pieces] = {"": ()}

    def segment(self, text: Iterable[str]) -> list[str]:
        """Segment a complete text into pieces."""
        step_cache = self._steps
        result = []
        pending = ""
        window = INITIAL_WINDOW
        for char in text:
            step = step_cache.get(buffer := pending + char)
            if step is None:
                committed, window = self.advance(window or self._replay(pending), char)
                step = committed, sum(map(len, committed))
                if len(buffer) <= 2 * self._longest:
                    self._remember(buffer, step, window[-1].pieces)
            else:
                window = None
            committed, committed_chars = step
            if committed_chars:
                pending = buffer[committed_chars:]
                result += committed
            else:
                pending = buffer
        result += window[-1].pieces if window else self._endings[pending]
        return result

    def advance(self, window: Window, char: str) -> tuple[Pieces, Window]:
        """Consume ``char`` and return the committed pieces and the new window, whose last path ends at ``char``."""
        survivors, best = [], None
        for tail, score, pieces in window:
            tail += char
            piece = self._pieces.get(tail, char if tail == char else None)
            piece_score = (
                None
                if piece is None
                else self._gain(pieces[-1] if pieces else "", piece)
            )
            if piece_score is not None and (
                best is None or score + piece_score > best.score
            ):
                best = Path("", score + piece_score, (*pieces, piece))
            if tail in self._beginnings:
                survivors.append(Path(tail, score, pieces))
        survivors.append(best)

        prefix_len = 0
        for candidates in zip(*(path.pieces for path in survivors)):
            if candidates.count(candidates[0]) < len(candidates):
                break
            prefix_len += 1
        if prefix_len:
            survivors = [
                Path(tail, score - best.score, pieces[prefix_len:])
                for tail, score, pieces in survivors
            ]
        return best.pieces[:prefix_len], tuple(survivors)

    def _replay(self, pending: str) -> Window:
        window = INITIAL_WINDOW
        for char in pending:
            _, window = self.advance(window, char)
        return window

    def _remember(self, buffer: str, step: Step, final_pieces: Pieces) -> None:
        if len(self._steps) >= MAX_REMEMBERED_STEPS:
            self._steps.clear()
            self._distinct_steps.clear()
            self._endings.clear()
        # Intern steps to save memory, since many inputs commit the same pieces.
        self._steps[buffer] = self._distinct_steps.setdefault(step, step)
        self._endings[buffer[step[1] :]] = final_pieces
