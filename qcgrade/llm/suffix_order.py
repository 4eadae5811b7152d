"""Suffix arrays by grouping suffixes with the same Lyndon prefix.

The longest Lyndon word a suffix starts with decides most of its rank. Suffixes are
first grouped by their first symbol. Groups are then taken from the highest to the
lowest: each member points to the nearest suffix before it in a lower group, and the
suffixes pointed to are split off their groups, by how often they were, because the
group's prefix continues theirs. At the end groups hold equal Lyndon prefixes, in
order. A single pass from the smallest suffix on then puts each group's members in
order: a suffix is placed when the suffix after it is, and so are, in turn, the
suffixes it points to. Nothing is renamed or sorted again.
"""

from __future__ import annotations

from typing import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of `symbols` in ascending order.

    A suffix that is a prefix of another comes first. Symbols are any integers.
    """
    n = len(symbols)
    first: dict[int, list[int]] = {}
    for at, symbol in enumerate(symbols):
        first.setdefault(symbol, []).append(at)
    members = [[n], *(first[s] for s in sorted(first))]  # the empty suffix at n is the lowest
    size = [len(m) for m in members]
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    group = [0] * (n + 1)
    for g, positions in enumerate(members):
        for at in positions:
            group[at] = g

    pointer = [-1] * (n + 1)
    jump = [-1] * (n + 1)  # pointers, shortened past suffixes that are done
    done = bytearray(n + 1)
    slot = [0] * len(members)  # where a group's next member goes in the result
    free, g = n + 1, len(members) - 1
    while g >= 0:
        positions = sorted(at for at in members[g] if group[at] == g)  # without those split off
        members[g] = []
        free -= len(positions)
        slot[g] = free
        times: dict[int, int] = {}
        for at in positions:
            to = at - 1
            while to >= 0 and done[to]:
                further = jump[to]
                if further >= 0 and done[further]:
                    further = jump[to] = jump[further]
                to = further
            done[at] = 1
            pointer[at] = jump[at] = to
            if to >= 0:
                times[to] = times.get(to, 0) + 1
        split: dict[tuple[int, int], list[int]] = {}
        for to, count in times.items():
            split.setdefault((-count, group[to]), []).append(to)
        for _, old in sorted(split):
            moved = split[_, old]
            if len(moved) == size[old]:
                continue  # all that is left of the group moves, which changes nothing
            new = len(members)
            members.append(moved)
            size.append(len(moved))
            size[old] -= len(moved)
            slot.append(0)
            below.append(old)
            above.append(above[old])
            below[above[old]] = new  # the group being processed is higher, so there is one
            above[old] = new
            for at in moved:
                group[at] = new
        g = below[g]

    result = [n] * (n + 1)
    placed = bytearray(n + 1)
    for i in range(n + 1):
        at = result[i] - 1
        while at >= 0 and not placed[at]:
            placed[at] = 1
            result[slot[group[at]]] = at
            slot[group[at]] += 1
            at = pointer[at]
    return result[1:]
