"""Seekable deficit round-robin scheduling (Shreedhar and Varghese, 1995) over token queues.

In each round, every queue is credited its quantum and sends as many whole tokens as its credit
allows. The fractional remainder is its deficit, which carries over to the next round. The quanta
sum to one window and are reallocated whenever a queue is exhausted. Credit grows linearly between
reallocations, so a task can compute its initial deficits without replaying earlier windows.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

# Credit units per token. Fixed-point arithmetic ensures all tasks compute identical results.
_FIXED_POINT_SCALE = 1 << 48


@dataclass(frozen=True)
class _Phase:
    """A range of rounds with the same set of non-empty queues."""

    first_round: int
    credits: Sequence[int]
    quanta: Sequence[int]

    def credits_before(self, round_number: int) -> list[int]:
        elapsed_rounds = round_number - self.first_round
        return [
            credit + elapsed_rounds * quantum
            for credit, quantum in zip(self.credits, self.quanta)
        ]


class DeficitRoundRobin:
    """Allocates windows of ``window`` tokens across queues by ``weights`` until all are exhausted.

    Zero-weight queues are scheduled only after the others are empty.
    """

    def __init__(
        self, queue_sizes: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self.supplies = list(queue_sizes)
        self.window = window
        self._phases: list[_Phase] = []
        self._rounds = 0
        credits = [0] * len(queue_sizes)
        while any(
            backlogs := [
                max(0, n * _FIXED_POINT_SCALE - credit)
                for n, credit in zip(queue_sizes, credits)
            ]
        ):
            active_weights = [
                Fraction(weight if backlog else 0)
                for weight, backlog in zip(weights, backlogs)
            ]
            active_weights = active_weights if any(active_weights) else backlogs
            scale = Fraction(window * _FIXED_POINT_SCALE) / sum(active_weights)
            quanta = [math.ceil(weight * scale) for weight in active_weights]
            self._phases.append(_Phase(self._rounds, credits, quanta))
            self._rounds += min(
                -(-backlog // q) for backlog, q in zip(backlogs, quanta) if q
            )
            credits = self._phases[-1].credits_before(self._rounds)

    def windows(self, first_window: int = 0) -> Iterator[list[int]]:
        """Yield the per-queue token counts of each window, starting at ``first_window``."""
        first_round = self._round_at(first_window)
        sent = self.sent_before(first_window)
        credits = self._phase(first_round).credits_before(first_round)
        deficits = [
            credit - count * _FIXED_POINT_SCALE for credit, count in zip(credits, sent)
        ]
        pending = [size - count for size, count in zip(self.supplies, sent)]
        allocation = [0] * len(pending)
        free_capacity = self.window
        for round_number in range(first_round, self._rounds):
            for queue, quantum in enumerate(self._phase(round_number).quanta):
                deficits[queue] += quantum
                while count := min(
                    deficits[queue] // _FIXED_POINT_SCALE, pending[queue], free_capacity
                ):
                    deficits[queue] -= count * _FIXED_POINT_SCALE
                    pending[queue] -= count
                    allocation[queue] += count
                    free_capacity -= count
                    if not free_capacity:
                        yield allocation
                        allocation = [0] * len(pending)
                        free_capacity = self.window
        if any(allocation):
            yield allocation

    def sent_before(self, window_number: int) -> list[int]:
        """Return the number of tokens each queue has sent before the given window."""
        round_number = self._round_at(window_number)
        sent = self._sent(round_number)
        sent_after_round = self._sent(round_number + 1)
        free_capacity = window_number * self.window - sum(sent)
        for queue, next_total in enumerate(sent_after_round):
            count = min(free_capacity, next_total - sent[queue])
            sent[queue] += count
            free_capacity -= count
        return sent

    def window_of(self, queue: int, position: int) -> int:
        """Return the index of the window containing the token at ``position`` in ``queue``."""
        required_credit = (position + 1) * _FIXED_POINT_SCALE
        phase = self._phases[
            bisect_left(self._phases, required_credit, key=lambda p: p.credits[queue])
            - 1
        ]
        round_number = (
            phase.first_round
            + (required_credit - phase.credits[queue] - 1) // phase.quanta[queue]
        )
        sent_by_others = (
            self._sent(round_number + 1)[:queue] + self._sent(round_number)[queue + 1 :]
        )
        return (sum(sent_by_others) + position) // self.window

    def _phase(self, round_number: int) -> _Phase:
        next_index = bisect_right(
            self._phases, round_number, key=lambda phase: phase.first_round
        )
        return self._phases[next_index - 1]

    def _sent(self, round_number: int) -> list[int]:
        credits = self._phase(round_number).credits_before(round_number)
        return [
            min(size, credit // _FIXED_POINT_SCALE)
            for size, credit in zip(self.supplies, credits)
        ]

    def _round_at(self, window_number: int) -> int:
        token_offset = window_number * self.window
        return (
            bisect_right(
                range(self._rounds), token_offset, key=lambda n: sum(self._sent(n))
            )
            - 1
        )
