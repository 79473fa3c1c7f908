"""Suffix order by grouping: suffixes are grouped by Lyndon prefix, then each group's order is read off."""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order.

    First, groups are taken from the highest down. Every suffix of a group points
    to the nearest one before it in a lower group; those pointed at continue with
    this group's prefix, so they move to a new group just above the rest of their
    own, further up the more often they are pointed at. What remains are the
    groups of equal longest Lyndon prefixes. Then suffixes are emitted in order:
    each one places those that it follows, at the front of their groups. No
    suffix is renamed or sorted again.
    """
    size = len(text)
    members: dict[int, list[int]] = {}
    for i, c in enumerate(text):
        members.setdefault(c, []).append(i)
    group, start = [0] * size, 0
    by_start: dict[int, list[int]] = {}
    below = [0] * (size + 1)  # start of the group that ends at a position
    length: dict[int, int] = {}
    for c in sorted(members):
        found = members[c]
        for i in found:
            group[i] = start
        by_start[start], length[start] = found, len(found)
        start += len(found)
        below[start] = start - len(found)
    before, end = [-1] * size, size
    while end:
        g = below[end]
        end = g
        pointed: dict[int, int] = {}
        for i in sorted(i for i in by_start.pop(g) if group[i] == g):
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        raised: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            key = (times, group[j])
            if key in raised:
                raised[key].append(j)
            else:
                raised[key] = [j]
        for key in sorted(raised, reverse=True) if len(raised) > 1 else raised:
            old, moved = key[1], raised[key]
            rest = length[old] - len(moved)
            if rest:
                new = old + rest
                length[old], length[new] = rest, len(moved)
                below[new + len(moved)], below[new] = new, old
                by_start[new] = moved
                for j in moved:
                    group[j] = new
    out, placed = [-1] * size, [False] * size
    front = {g: g for g in length}
    for k in range(-1, size):
        j = (size if k < 0 else out[k]) - 1
        while j >= 0 and not placed[j]:
            at = front[group[j]]
            out[at], placed[j], front[group[j]] = j, True, at + 1
            j = before[j]
    return out
