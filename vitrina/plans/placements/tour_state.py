"""In-memory state of one museum's tour while a task applies a bounded batch of moves.

After rank compaction, a tour is always in normalized form: a *rank list* (``_line``) of stops
ranked 1, 2, ..., followed by an *overflow queue* (``_crowd``) of one or more stops tied at the
maximum rank. Each move inserts one stop and promotes a few of the oldest overflow stops to the
rank list, so no further compaction is needed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np

# A placement's (seq, work ID). Rank ties are broken by seq.
Stop = tuple[int | None, int | None]

# Maximum number of stops that one move can promote from the overflow queue.
MAX_RANK_GAIN = 3


class StopNotLoadedError(LookupError):
    """Raised when a move accesses a stop that was not loaded into the task."""


class Tour:
    """A tour of ``size`` stops whose maximum rank is ``top``.

    ``loaded`` lists ``(rank, stop)`` pairs sorted by rank. An unloaded range of the rank list is
    represented by a placeholder at its first rank, with no seq, and with a work ID only if the
    whole range belongs to that work. A move that needs an unloaded stop raises
    ``StopNotLoadedError`` and leaves the tour in an inconsistent state.
    """

    def __init__(self, loaded: list[tuple[int, Stop]], top: int, size: int):
        self.top, self._size = top, size
        self._line = _SparseRankList(
            [entry for entry in loaded if entry[0] < top], max(top - 1, 0)
        )
        self._crowd = _OverflowQueue(stop for rank, stop in loaded if rank == top)

    def __iter__(self) -> Iterator[tuple[int, Stop]]:
        yield from ((rank, stop) for rank, stop in self._line if stop[0] is not None)
        yield from ((self.top, stop) for stop in self._crowd)

    def add(self, stop: Stop, target_rank: int | None) -> None:
        """Insert ``stop`` at ``target_rank``, or append it if the rank is None or above ``top``."""
        self._size += 1
        if target_rank is None or target_rank > self.top:
            rank_gain = 1 if target_rank is None else 2
            self._raise_top(rank_gain, [*self._crowd.take(rank_gain), stop])
        elif self._holds(stop[1], target_rank):
            self._displace(stop, target_rank)
        else:
            self._tie(stop, target_rank)

    def _holds(self, work_id: int, rank: int) -> bool:
        return (
            self._crowd.has(work_id)
            if rank == self.top
            else self._line.work_at(rank) == work_id
        )

    def _tie(self, stop: Stop, rank: int) -> None:
        """Insert ``stop`` at a rank occupied by another work, breaking the tie by seq."""
        if rank == self.top:
            self._crowd.add(stop)
        else:
            self._line.insert(max(rank, 1), stop)
            if rank >= 1:
                self._line.order_pair(rank)
        self._raise_top(1, [])

    def _displace(self, stop: Stop, rank: int) -> None:
        """Insert ``stop`` at a rank occupied by the same work.

        That work's run shifts by two ranks and all later stops by one, so the run's last stop in
        the rank list ties with its successor. If the run extends into the overflow queue, the
        work's stops there are ordered after the others.
        """
        work_id, demoted = stop[1], []
        if rank < self.top:
            run_end = self._line.run_end(rank)
            if run_end < self.top - 1:
                self._line.order_pair(run_end)
            else:
                demoted = [self._line.pop()]
        run_overflows = (demoted or rank == self.top) and self._crowd.has(work_id)
        self._line.insert(max(rank, 1), stop)
        rank_gain, excluded_work_id = (
            (MAX_RANK_GAIN, work_id) if run_overflows else (2, None)
        )
        self._raise_top(
            rank_gain, sorted(demoted + self._crowd.take(rank_gain, excluded_work_id))
        )

    def _raise_top(self, rank_gain: int, priority_stops: list[Stop]) -> None:
        """Fill the new ranks from ``priority_stops``, then from overflow; requeue unused stops."""
        self.top = min(self.top + rank_gain, self._size)
        if self._line.length > max(self.top - 1, 0):
            self._crowd.add(self._line.pop())
        while self._line.length < self.top - 1:
            self._line.append((priority_stops or self._crowd.take(1)).pop(0))
        for stop in priority_stops:
            self._crowd.add(stop)


def initialize_tour(
    stored: list[tuple[int | None, Stop]], stop: Stop, target_rank: int | None
) -> Tour:
    """Apply the first move to manually edited ranks, which may contain nulls, ties or gaps."""
    ranked = [(rank, s) for rank, s in stored if rank is not None]
    if not ranked:
        target_rank = 1 if target_rank is None else target_rank
    elif target_rank is not None:
        target_rank = min(target_rank, max(ranked)[0] + 1)
        work_ranks, end = {rank for rank, s in ranked if s[1] == stop[1]}, target_rank
        while end in work_ranks:
            end += 1
        if end > target_rank:
            ranked = [
                (
                    rank
                    + (rank >= target_rank)
                    + (target_rank <= rank < end and s[1] == stop[1]),
                    s,
                )
                for rank, s in ranked
            ]

    unranked = [s for rank, s in stored if rank is None]
    if target_rank is None:
        unranked.append(stop)
    else:
        ranked.append((target_rank, stop))
    ordered = [s for _, s in sorted(ranked)] + sorted(unranked)
    top = min(max(ranked)[0] + 1, len(ordered))
    return Tour(
        [(min(position, top), s) for position, s in enumerate(ordered, 1)],
        top,
        len(ordered),
    )


class _OverflowQueue:
    """Priority queue of stops by seq, with one heap per work so a work is skipped in one step."""

    def __init__(self, stops: Iterable[Stop]):
        self._by_work: dict[int, list[Stop]] = defaultdict(list)
        self._fronts: list[Stop] = []
        for stop in stops:
            self.add(stop)

    def __iter__(self) -> Iterator[Stop]:
        return (stop for work_heap in self._by_work.values() for stop in work_heap)

    def has(self, work_id: int) -> bool:
        return bool(self._by_work.get(work_id))

    def add(self, stop: Stop) -> None:
        heappush(work_heap := self._by_work[stop[1]], stop)
        if work_heap[0] == stop:
            heappush(self._fronts, stop)

    def take(self, count: int, excluded_work_id: int | None = None) -> list[Stop]:
        """Pop up to ``count`` of the oldest stops, skipping those of ``excluded_work_id``."""
        popped, skipped = [], None
        while self._fronts and len(popped) < count:
            stop = heappop(self._fronts)
            work_heap = self._by_work[stop[1]]
            if work_heap[:1] != [stop]:
                continue
            if stop[1] == excluded_work_id:
                skipped = stop
                continue
            popped.append(heappop(work_heap))
            if work_heap:
                heappush(self._fronts, work_heap[0])
        if skipped:
            heappush(self._fronts, skipped)
        return popped


class _SparseRankList:
    """Stops and unloaded ranges by rank, chunked so an insert need not shift every later entry."""

    _CHUNK = 128

    def __init__(self, loaded: list[tuple[int, Stop]], length: int):
        self.length = length
        chunks = [
            loaded[i : i + self._CHUNK] for i in range(0, len(loaded) or 1, self._CHUNK)
        ]
        starts = [0] + [chunk[0][0] for chunk in chunks[1:]]
        self._starts = np.array(starts, dtype=np.int64)
        self._offsets = [
            [rank - start for rank, _ in chunk] for start, chunk in zip(starts, chunks)
        ]
        self._stops = [[stop for _, stop in chunk] for chunk in chunks]
        # Cache which chunks contain a single work, so later scans of its runs can skip them.
        self._is_uniform = np.zeros(len(chunks), dtype=bool)
        self._sole_work = np.zeros(len(chunks), dtype=np.int64)

    def __iter__(self) -> Iterator[tuple[int, Stop]]:
        for start, offsets, stops in zip(
            self._starts.tolist(), self._offsets, self._stops
        ):
            yield from ((start + offset, stop) for offset, stop in zip(offsets, stops))

    def work_at(self, rank: int) -> int | None:
        if rank < 1:
            return None
        chunk, index = self._known(rank)
        return self._stops[chunk][index][1]

    def run_end(self, rank: int) -> int:
        """Return the last rank known to be in the same-work run that starts at ``rank``."""
        work_id, (chunk, index) = self.work_at(rank), self._known(rank)
        while chunk < len(self._stops):
            for offset, stop in zip(
                self._offsets[chunk][index:], self._stops[chunk][index:]
            ):
                if stop[1] != work_id:
                    return int(self._starts[chunk]) + offset - 1
            if index == 0:
                self._is_uniform[chunk], self._sole_work[chunk] = True, work_id
            skippable = self._is_uniform[chunk + 1 :] & (
                self._sole_work[chunk + 1 :] == work_id
            )
            chunk = chunk + 1 + int(np.append(skippable, False).argmin())
            index = 0
        return self.length

    def put(self, rank: int, stop: Stop) -> None:
        """Store ``stop`` at a rank that has no loaded stop."""
        chunk, index, offset = self._find(rank)
        offsets = self._offsets[chunk]
        stops = self._stops[chunk]
        offsets.insert(index, offset)
        stops.insert(index, stop)
        self._is_uniform[chunk] = False
        if len(stops) > 2 * self._CHUNK:
            split_offset = offsets[self._CHUNK]
            self._starts = np.insert(
                self._starts, chunk + 1, self._starts[chunk] + split_offset
            )
            self._is_uniform = np.insert(self._is_uniform, chunk + 1, False)
            self._sole_work = np.insert(self._sole_work, chunk + 1, 0)
            self._offsets.insert(
                chunk + 1, [x - split_offset for x in offsets[self._CHUNK :]]
            )
            self._stops.insert(chunk + 1, stops[self._CHUNK :])
            del offsets[self._CHUNK :], stops[self._CHUNK :]

    def insert(self, rank: int, stop: Stop) -> None:
        """Insert ``stop`` at ``rank``, incrementing the rank of every entry at or after it."""
        chunk, index, _ = self._find(rank)
        self._offsets[chunk][index:] = [
            offset + 1 for offset in self._offsets[chunk][index:]
        ]
        self._starts[chunk + 1 :] += 1
        self.length += 1
        self.put(rank, stop)

    def append(self, stop: Stop) -> None:
        self.length += 1
        self.put(self.length, stop)

    def pop(self) -> Stop:
        self.length -= 1
        return self._take(self.length + 1)

    def order_pair(self, rank: int) -> None:
        """Sort the stops at ``rank`` and ``rank + 1`` by seq."""
        for position, stop in enumerate(
            sorted([self._take(rank), self._take(rank + 1)]), rank
        ):
            self.put(position, stop)

    def _take(self, rank: int) -> Stop:
        chunk, index = self._known(rank)
        del self._offsets[chunk][index]
        return self._stops[chunk].pop(index)

    def _known(self, rank: int) -> tuple[int, int]:
        chunk, index, offset = self._find(rank)
        if (
            self._offsets[chunk][index : index + 1] != [offset]
            or self._stops[chunk][index][0] is None
        ):
            raise StopNotLoadedError(
                f"A move reached rank {rank}, whose stop was left out"
            )
        return chunk, index

    def _find(self, rank: int) -> tuple[int, int, int]:
        chunk = int(self._starts.searchsorted(rank, side="right")) - 1
        offset = rank - int(self._starts[chunk])
        return chunk, bisect_left(self._offsets[chunk], offset), offset
