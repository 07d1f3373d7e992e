"""Connected parts of one snapshot's wait graph: size, cycles and the longest chain of waiters to a root."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable

Graph = dict[int, set[int]]


def cycle_groups(holders: Graph) -> list[list[int]]:
    """Transactions that wait for each other in a circle, as groups, each after all groups it waits for; most are alone."""
    number, low, stack, open_, groups = {}, {}, [], set(), []
    for start in holders:
        if start in number:
            continue
        way = [(start, iter(holders[start]))]
        number[start] = low[start] = len(number)
        stack.append(start)
        open_.add(start)
        while way:
            trx, ahead = way[-1]
            for holder in ahead:
                if holder not in number:
                    number[holder] = low[holder] = len(number)
                    stack.append(holder)
                    open_.add(holder)
                    way.append((holder, iter(holders[holder])))
                    break
                if holder in open_:
                    low[trx] = min(low[trx], number[holder])
            else:
                way.pop()
                if way:
                    low[way[-1][0]] = min(low[way[-1][0]], low[trx])
                if low[trx] == number[trx]:
                    group = []
                    while not group or group[-1] != trx:
                        group.append(stack.pop())
                    open_.difference_update(group)
                    groups.append(group)
    return groups


def _ways_through(group: list[int], holders: Graph, leave: dict[int, int]) -> dict[int, int]:
    """Longest chain from each transaction of a cycle to a root; ``leave`` has it for those that leave the cycle at once.

    Within the cycle no transaction is visited twice.  The search remembers what
    it found for each set of visited ones, and stops at the longest chain that is
    possible; in the worst case it still doubles with every transaction.
    """
    place = {t: i for i, t in enumerate(group)}
    out = {place[t]: way for t, way in leave.items()}
    inside = [sorted((place[h] for h in holders[t] if h in place), key=lambda i: (out.get(i, -1), i)) for t in group]
    known: dict[tuple[int, int], int] = {}

    def longest(at: int, seen: int) -> int:  # seen: one bit per transaction
        best = out.get(at, -1)
        ahead = max((way for i, way in out.items() if not seen >> i & 1), default=-1)
        if ahead < 0:  # no other way out is left
            return best
        if (at, seen) not in known:
            possible = len(group) - seen.bit_count() + ahead
            for i in inside[at]:
                if best >= possible:
                    break
                if not seen >> i & 1 and (more := longest(i, seen | 1 << i)) >= 0:
                    best = max(best, more + 1)
            known[at, seen] = best
        return known[at, seen]

    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(max(limit, 3 * len(group) + 1000))
    try:
        return {t: way for t, i in place.items() if (way := longest(i, 1 << i)) >= 0}
    finally:
        sys.setrecursionlimit(limit)


def wait_components(edges: Iterable[tuple[int, int]]) -> list[tuple[int, int, int, int, bool, int | None]]:
    """``(component_id, trx_count, edge_count, root_count, has_cycle, max_depth)`` of distinct ``(waiter, holder)`` edges.

    Cycles are condensed first: only transactions on a cycle are searched way by
    way, and every other one is looked at once.
    """
    holders: Graph = defaultdict(set)
    for waiter, holder in edges:
        holders[waiter].add(holder)
        holders.setdefault(holder, set())
    parent = {t: t for t in holders}

    def top(t: int) -> int:
        while parent[t] != t:
            parent[t] = t = parent[parent[t]]
        return t

    for waiter, all_ in holders.items():
        for holder in all_:
            low, high = sorted((top(waiter), top(holder)))
            parent[high] = low  # so the smallest transaction stays on top

    depth: dict[int, int] = {t: 0 for t, all_ in holders.items() if not all_}
    cyclic = set()
    for group in cycle_groups(holders):
        leave = {t: 1 + max(known) for t in group if (known := [depth[h] for h in holders[t].difference(group) if h in depth])}
        if len(group) > 1 or group[0] in holders[group[0]]:
            cyclic.add(top(group[0]))
            depth |= _ways_through(group, holders, leave) if leave else {}
        else:
            depth |= leave
    found = {top(t): [0, 0, 0] for t in holders}
    deepest: dict[int, int] = {}
    for t, all_ in holders.items():
        counts = found[top(t)]
        counts[0] += 1
        counts[1] += len(all_)
        counts[2] += not all_
        if t in depth:
            deepest[top(t)] = max(depth[t], deepest.get(top(t), 0))
    return [(c, *counts, c in cyclic, deepest.get(c)) for c, counts in found.items()]
