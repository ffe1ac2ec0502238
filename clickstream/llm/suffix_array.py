"""Suffix arrays of integer sequences, built in linear time by grouping.

Suffixes are first put in groups that share their longest prefix that is a
Lyndon word.  Groups are taken from the highest down.  Each suffix of a group
points to the nearest earlier suffix in a lower group, which continues with
that group's word; those pointed to more often go to a higher group of their
own, just above the one they were in.  When all groups are done, the pointers
give the order inside them: going through the suffixes from the smallest up,
the one before each, and those its pointers lead to, are the next of their
groups.  Nothing is renamed or sorted again in between.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

_UNKNOWN = -2


def _groups(text: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Each suffix's group, its pointer to the previous smaller suffix, and the groups from lowest to highest."""
    members: list[list[int]] = []
    group = [0] * len(text)
    by_symbol = defaultdict(list)
    for place, symbol in enumerate(text):
        by_symbol[symbol].append(place)
    for symbol in sorted(by_symbol):
        for place in by_symbol[symbol]:
            group[place] = len(members)
        members.append(by_symbol[symbol])
    lower = list(range(-1, len(members) - 1))
    higher = [*range(1, len(members)), -1]
    previous = [_UNKNOWN] * len(text)
    current = len(members) - 1
    order = []
    while current >= 0:
        # suffixes that point here, once for every time; both lists ascend
        pointed: dict[int, int] = {}
        for place in members[current]:
            if group[place] != current:
                continue
            before = place - 1
            while before >= 0 and previous[before] != _UNKNOWN:
                before = previous[before]
            previous[place] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        by_times = defaultdict(list)
        for place, times in pointed.items():
            by_times[times].append(place)
        for times in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for place in by_times[times]:
                old = group[place]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(members)
                    members.append([])
                    above = higher[old]
                    lower.append(old)
                    higher.append(above)
                    higher[old] = new
                    if above >= 0:
                        lower[above] = new
                group[place] = new
                members[new].append(place)
        order.append(current)
        current = lower[current]
    order.reverse()
    return group, previous, order


def suffix_array(text: Sequence[int]) -> list[int]:
    """Where the suffixes of ``text`` begin, in their order; a suffix comes before those it begins."""
    group, previous, order = _groups(text)
    size = [0] * (max(order, default=-1) + 1)
    for g in group:
        size[g] += 1
    free = [0] * len(size)
    total = 0
    for g in order:
        free[g] = total
        total += size[g]
    found = [-1] * len(text)
    placed = [False] * len(text)

    def place_before(start: int) -> None:
        place = start - 1
        while place >= 0 and not placed[place]:
            placed[place] = True
            found[free[group[place]]] = place
            free[group[place]] += 1
            place = previous[place]

    place_before(len(text))
    for rank in range(len(text)):
        place_before(found[rank])
    return found


def common_prefixes(text: Sequence[int], suffixes: Sequence[int]) -> list[int]:
    """For each entry of the suffix array, the symbols its suffix shares with the one before it (0 for the first)."""
    rank = [0] * len(text)
    for position, place in enumerate(suffixes):
        rank[place] = position
    shared = [0] * len(text)
    length = 0
    for place, position in enumerate(rank):
        if position == 0:
            length = 0
            continue
        other = suffixes[position - 1]
        end = len(text) - max(place, other)
        while length < end and text[place + length] == text[other + length]:
            length += 1
        shared[position] = length
        if length:
            length -= 1
    return shared
