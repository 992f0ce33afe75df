"""Packing a histogram of lengths into as few bins as possible, by bin completion.

Items of one length are alike, so the search works on counts: it takes the longest length left, lists
the undominated fillings of the room beside it, and uses one filling as often as the counts allow. The
incumbent is the best-fit solution; a branch ends as soon as the waste it has made, or the room its
remaining items need, shows that it cannot beat the incumbent. The input has at most ``capacity`` rows
and the answer grows with that number, not with the items counted.
"""

from __future__ import annotations

from bisect import bisect_right

Pattern = tuple[tuple[int, ...], int]


def _fillings(room: int, sizes: list[int], counts: dict[int, int], keep: int, steps: int) -> list[tuple[int, ...]]:
    """Up to ``keep`` fillings of ``room``, least waste first, then the fewest items. A filling is
    dominated, and left out, if another item still fits into it or a longer one fits in the place of
    one of its items at the same waste."""
    found: dict[int, tuple[int, ...]] = {}
    stack: list[tuple[int, int, tuple[int, ...]]] = [(room, bisect_right(sizes, room) - 1, ())]
    while stack and steps > 0:
        steps -= 1
        left, i, chosen = stack.pop()
        while i >= 0 and (sizes[i] > left or counts[sizes[i]] <= chosen.count(sizes[i])):
            i = bisect_right(sizes, left) - 1 if sizes[i] > left else i - 1
        if i < 0:
            if left not in found or len(chosen) < len(found[left]):
                found[left] = chosen
            if left == 0 and len(found) >= keep:
                break
            continue
        if i and left - sizes[i] > 0 or i and not found:
            stack.append((left, i - 1, chosen))  # without another item of this length: tried later
        stack.append((left - sizes[i], min(i, bisect_right(sizes, left - sizes[i]) - 1), (*chosen, sizes[i])))
        if left == sizes[i] and (0 not in found or len(chosen) + 1 < len(found[0])):
            found[0] = (*chosen, sizes[i])
            if keep == 1:
                break
    return [found[w] for w in sorted(found)][:keep]


def _descend(counts: dict[int, int], capacity: int, limit: float, choice: dict[int, int], steps: int) -> list[Pattern] | None:
    """One path of the search: at decision ``d`` the filling number ``choice.get(d, 0)``."""
    counts, sizes = dict(counts), sorted(counts)
    total, used, waste, out = sum(s * c for s, c in counts.items()), 0, 0, []
    allowed = limit * capacity - total if limit < float("inf") else float("inf")
    while sizes:
        longest = sizes[-1]
        counts[longest] -= 1
        rank = choice.get(len(out), 0)
        options = _fillings(capacity - longest, sizes, counts, rank + 1, steps)
        counts[longest] += 1
        bin_ = (longest, *(options[min(rank, len(options) - 1)] if options else ()))
        times = min(counts[s] // bin_.count(s) for s in set(bin_))
        out.append((bin_, times))
        used, waste = used + times, waste + times * (capacity - sum(bin_))
        if waste > allowed:
            return None
        for s in set(bin_):
            counts[s] -= times * bin_.count(s)
        sizes = [s for s in sizes if counts[s]]
    return out


def _best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest first, each bin filled with the longest lengths that fit."""
    counts, sizes, out = dict(counts), sorted(counts), []
    while sizes:
        left, bin_ = capacity, []
        i = len(sizes) - 1
        while i >= 0:
            if sizes[i] <= left and bin_.count(sizes[i]) < counts[sizes[i]]:
                bin_.append(sizes[i])
                left -= sizes[i]
            else:
                i = min(i - 1, bisect_right(sizes, left) - 1)
        times = min(counts[s] // bin_.count(s) for s in set(bin_))
        out.append((tuple(bin_), times))
        for s in set(bin_):
            counts[s] -= times * bin_.count(s)
        sizes = [s for s in sizes if counts[s]]
    return out


def least_bins(counts: dict[int, int], capacity: int) -> int:
    """A number of bins that no packing can go below: items over half a bin share none, and the room
    beside them takes only what fits there."""
    sizes = sorted(counts)
    number, total = [0], [0]
    for s in sizes:
        number.append(number[-1] + counts[s])
        total.append(total[-1] + s * counts[s])
    half, best = bisect_right(sizes, capacity // 2), 0
    for small in [0, *(s for s in sizes[:half])]:
        alone = max(half, bisect_right(sizes, capacity - small))
        first = bisect_right(sizes, small - 1)
        room = (number[alone] - number[half]) * capacity - (total[alone] - total[half])
        rest = max(0, total[half] - total[first] - room)
        best = max(best, number[-1] - number[half] + -(-rest // capacity))
    return best


def complete_bins(counts: dict[int, int], capacity: int, branches: int = 24, steps: int = 400) -> list[Pattern]:
    """``(lengths of one bin, number of such bins)``, covering every item once.

    ``branches`` bounds the paths tried after the first and ``steps`` the fillings looked at for one
    bin; within them the best solution found is returned, and the search ends early when it needs no
    more bins than ``least_bins``.
    """
    if not counts:
        return []
    n_bins = lambda solution: sum(times for _, times in solution)
    least = least_bins(counts, capacity)
    best = _best_fit(counts, capacity)
    for k in range(branches + 1):
        if n_bins(best) == least:
            break
        # The first path takes the best filling each time; the next ones differ in one early decision.
        found = _descend(counts, capacity, n_bins(best) - 1, {k // 2: 1 + k % 2} if k else {}, steps)
        if found and n_bins(found) < n_bins(best):
            best = found
    return best
