"""A text's suffixes in sorted order, by grouping (after Baier's linear construction).

A suffix's Lyndon prefix reaches up to the next smaller suffix.  Suffixes with
equal Lyndon prefixes form a group, and the groups' order is that of the
prefixes.  The first pass builds the groups in descending order, the second
orders each group's suffixes.  No shorter text is renamed and sorted on the way.
"""

from __future__ import annotations


def lyndon_groups(text: str | bytes) -> tuple[list[int], list[int]]:
    """For each suffix: its previous smaller suffix (-1: none), and where its
    group starts in the sorted order."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)  # grouped by first symbol
    place = [0] * n
    group = [0] * n
    size = [0] * n  # by group start
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1
    previous = [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        follows: dict[int, int] = {}
        for i in sorted(order[start:end]):
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                follows[p] = follows.get(p, 0) + 1
        end = start
        if not follows:
            continue
        # This group's prefix extends those of the suffixes before it: the more
        # often, the larger they become among their equals.
        levels: dict[int, list[int]] = {}
        for p, times in follows.items():
            levels.setdefault(times, []).append(p)
        for times in sorted(levels, reverse=True):
            moved: dict[int, int] = {}
            for p in levels[times]:
                old = group[p]
                last = old + size[old] - 1
                size[old] -= 1
                other, at = order[last], place[p]
                order[at], order[last] = other, p
                place[other], place[p] = at, last
                moved[old] = last
            for p in levels[times]:
                new = moved[group[p]]
                group[p] = new
                size[new] += 1
    return previous, group


def suffix_order(text: str | bytes) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order."""
    previous, free = lyndon_groups(text)
    n = len(text)
    group, free = free, list(range(n))  # next free place of the group starting there
    order, placed = [-1] * n, bytearray(n)
    at, i = -1, n - 1
    while True:
        while i >= 0 and not placed[i]:
            placed[i] = 1
            where = free[group[i]]
            free[group[i]] = where + 1
            order[where] = i
            i = previous[i]
        at += 1
        if at >= n:
            return order
        i = order[at] - 1
