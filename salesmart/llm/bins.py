"""Bin completion over a count of lengths, so that its cost does not depend on how many documents there are.

A plan is a list of (times, [(length, copies), ...]): so many bins are filled alike.
"""

from __future__ import annotations

from collections.abc import Iterator

Plan = list[tuple[int, list[tuple[int, int]]]]


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """Bins that any plan needs: lengths over half stand alone, and short ones need what room those leave."""
    best = -(-sum(s * n for s, n in counts.items()) // capacity)
    for small in [s for s in counts if 2 * s <= capacity] or [0]:
        over = {s: n for s, n in counts.items() if 2 * s > capacity}
        room = sum((capacity - s) * n for s, n in over.items() if s <= capacity - small)
        rest = sum(s * n for s, n in counts.items() if small <= s and 2 * s <= capacity)
        best = max(best, sum(over.values()) + max(0, -(-(rest - room) // capacity)))
    return best


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing: each length goes, longest first, to the fullest bins that still hold it."""
    open_bins: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_bins if r >= length), default=capacity)
            times, items = open_bins[room].pop() if room in open_bins else (left, [])
            if room in open_bins and not open_bins[room]:
                del open_bins[room]
            copies = min(room // length, left)
            used = min(times, left // copies)
            if items and used < times:
                open_bins.setdefault(room, []).append((times - used, items))
            open_bins.setdefault(room - copies * length, []).append((used, [*items, (length, copies)]))
            left -= used * copies
    return [group for groups in open_bins.values() for group in groups]


def fillings(counts: dict[int, int], room: int, effort: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Undominated ways to fill `room`, least waste first, as (waste, items).

    A filling is dominated when another length still fits, or when one of its
    lengths can be swapped for a longer one. The search ends at the first
    filling without waste, or after `effort` steps if it has found any.
    """
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    found: list[tuple[int, list[tuple[int, int]]]] = []

    def undominated(waste: int, items: list[tuple[int, int]]) -> bool:
        used = dict(items)
        spare = [s for s in sizes if counts[s] > used.get(s, 0)]
        return not any(s <= waste for s in spare) and not any(i < s <= i + waste for i in used for s in spare)

    stack: list[tuple[int, int, list[tuple[int, int]]]] = [(0, room, [])]
    steps = 0
    while stack:
        at, left, items = stack.pop()
        steps += 1
        while at < len(sizes) and sizes[at] > left:
            at += 1
        if at == len(sizes):
            if left == 0 or undominated(left, items):
                found.append((left, items))
            if left == 0 or steps > effort and found:
                break
            continue
        size = sizes[at]
        for copies in range(min(counts[size], left // size) + 1):
            stack.append((at + 1, left - copies * size, [*items, (size, copies)] if copies else items))
    return sorted(found, key=lambda f: f[0])


def complete(counts: dict[int, int], capacity: int, effort: int = 500) -> Plan:
    """A plan with as few bins as the search finds, at best-fit's number or below.

    Depth first: the longest remaining length gets each undominated filling in
    turn, applied to as many bins as the counts allow. A branch ends once its
    waste exceeds what a plan better than the incumbent may waste. The search
    stops at the lower bound, or after `effort` fillings beyond the first full
    descent; the best plan so far is then returned, which holds every document.
    """
    counts = {s: n for s, n in counts.items() if n}
    best = best_fit(counts, capacity)
    total = sum(s * n for s, n in counts.items())
    fewest = sum(times for times, _ in best)
    lowest = lower_bound(counts, capacity)

    def choices() -> Iterator[list[tuple[int, int]]]:
        longest = max(s for s, n in counts.items() if n)
        counts[longest] -= 1
        options = fillings(counts, capacity - longest, 200)
        counts[longest] += 1
        for _, items in options:
            more = dict(items)
            more[longest] = more.get(longest, 0) + 1
            yield list(more.items())

    plan: Plan = []
    wasted, tried, descended = 0, 0, False
    levels = [choices()] if counts and fewest > lowest else []
    while levels and fewest > lowest and (tried < effort or not descended):
        items = next(levels[-1], None)
        if items is None:
            levels.pop()
            if plan:
                times, undone = plan.pop()
                wasted -= times * (capacity - sum(s * n for s, n in undone))
                for s, n in undone:
                    counts[s] += times * n
            continue
        tried += 1
        times = min(counts[s] // n for s, n in items)
        waste = times * (capacity - sum(s * n for s, n in items))
        left = any(counts[s] > times * n for s, n in items) or sum(1 for n in counts.values() if n) > len(items)
        allowed = (fewest - 1) * capacity - total
        if wasted + (waste if left else 0) > allowed:
            descended = True
            continue
        for s, n in items:
            counts[s] -= times * n
        plan.append((times, items))
        wasted += waste
        if left:
            levels.append(choices())
        else:
            descended = True
            if sum(t for t, _ in plan) < fewest:
                best, fewest = list(plan), sum(t for t, _ in plan)
            levels.append(iter(()))
    return best
