"""The cheapest edits that turn rows of roles into well-formed conversations, many at once.

A well-formed conversation has the role initials ``(s?(ua)+)?``.  Costs to go come
from dynamic programming over (row, state).  Edits that lie on a cheapest path are the
nodes of a graph.  They are ranked by the initials of their least audit of 1, 2, 4, ...
edits, while pointers to the edit so many steps ahead are doubled; the ranks name the
first edit of the least audit and the pointers list the others.
"""

from __future__ import annotations

import numpy as np

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = np.array([2, 2, 3, 2])  # where the only fitting user or assistant turn leads
_FOREVER = 1 << 40
_AT_END = np.array([0, 4, 2, 0])  # cost of the turns to insert behind the last row
INITIALS = "sua"
EDITS = "DIKR"  # delete, insert, keep, rerole; in the order of their initials
_COSTS = np.array([3, 2, 0, 2])
# The state after keeping a row, by its role's initial (the fourth: any other) and the state before.
_KEPT = np.full((4, 4), -1)
_KEPT[0, 0] = 1
_KEPT[1, [0, 1, 3]] = 2
_KEPT[2, 2] = 3


def _costs_to_go(initial: np.ndarray, drop: np.ndarray, extra: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Least cost from each layer (a row, or the end of a conversation) and state to the end."""
    sizes = np.diff(first)
    ends = first[1:] + np.arange(len(sizes))
    cost = np.empty((first[-1] + len(sizes), 4), dtype=np.int64)
    cost[ends] = _AT_END
    longest = np.argsort(-sizes, kind="stable")
    for back in range(1, int(sizes.max(initial=0)) + 1):
        some = longest[: np.searchsorted(-sizes[longest], -back, side="right")]
        row, layer = first[some + 1] - back, ends[some] - back
        after = cost[layer + 1]
        target = _KEPT[initial[row]]
        keep = np.where(target < 0, _FOREVER, np.take_along_axis(after, target, axis=1))
        stay = np.minimum(keep, after[:, _NEXT] + _COSTS[3]) + extra[row, None]
        stay[drop[row]] = _FOREVER
        best = np.minimum(stay, after + _COSTS[0])
        cost[layer] = np.minimum(np.minimum(best, best[:, _NEXT] + _COSTS[1]), best[:, _NEXT[_NEXT]] + 2 * _COSTS[1])
    return cost


def least_audits(initial: np.ndarray, drop: np.ndarray, extra: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and audit (initials of the cheapest edits, ties to the least string) of each conversation.

    Rows lie end to end, conversation ``i`` from ``first[i]`` to ``first[i + 1]``.
    ``initial`` is a place in ``INITIALS`` or 3; rows marked ``drop`` must be deleted and
    other rows cost ``extra`` unless deleted.
    """
    number = len(first) - 1
    if not number:
        return np.zeros(0, dtype=np.int64), []
    cost = _costs_to_go(initial, drop, extra, first)
    layers, starts = len(cost), first[:-1] + np.arange(number)
    last = np.zeros(layers, dtype=bool)
    last[first[1:] + np.arange(number)] = True
    row_initial, row_drop, row_extra = np.full(layers, 3), np.ones(layers, dtype=bool), np.zeros(layers, dtype=np.int64)
    row_initial[~last], row_drop[~last], row_extra[~last] = initial, drop, extra

    # Per layer, state and edit: the node it leads to, and whether it lies on a cheapest path.
    layer, state = np.arange(layers)[:, None], np.arange(4)
    after = np.minimum(layer + 1, layers - 1)
    kept = _KEPT[row_initial]
    target = np.stack([after * 4 + state, layer * 4 + _NEXT, after * 4 + np.maximum(kept, 0), after * 4 + _NEXT], axis=2)
    price = np.broadcast_to(_COSTS, target.shape).copy()
    price[:, :, 2:] += row_extra[:, None, None]
    possible = np.ones(target.shape, dtype=bool)
    possible[:, :, 2] = kept >= 0
    possible[:, :, 2:] &= ~row_drop[:, None, None]
    possible[last] &= np.array([e == "I" for e in EDITS])
    flat = cost.ravel()
    node, edit = np.nonzero((possible & (price + flat[target] == cost[:, :, None]) & (cost[:, :, None] < _FOREVER)).reshape(-1, 4))

    # No two edits of a node share an initial, so its first one leads to its least audit.
    stop = len(node)
    begins = np.append(np.searchsorted(node, np.arange(4 * layers)), stop)
    done = np.repeat(last, 4) & (flat == 0)
    leads = target.reshape(-1, 4)[node, edit]
    ahead = np.append(np.where(done[leads], stop, begins[leads]), stop)
    rank, steps, pointers = np.append(edit + 1, 0), np.append(np.ones(stop, dtype=np.int64), 0), [ahead]
    while (pointers[-1] != stop).any():
        ahead = pointers[-1]
        rank = np.unique(rank * (stop + 5) + rank[ahead], return_inverse=True)[1]
        steps = steps + steps[ahead]
        pointers.append(ahead[ahead])

    nodes = starts * 4
    chosen = np.full(number, stop)
    for i in range(len(EDITS)):
        other = np.minimum(begins[nodes] + i, stop)
        fits = (begins[nodes] + i < begins[nodes + 1]) & ~done[nodes]
        chosen = np.where(fits & ((chosen == stop) | (rank[other] < rank[chosen])), other, chosen)
    sizes = steps[chosen]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    path = np.full(offsets[-1], stop)
    path[offsets[:-1][sizes > 0]] = chosen[sizes > 0]
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    for k in reversed(range(len(pointers))):
        new = np.flatnonzero(place % (2 << k) == 1 << k)
        path[new] = pointers[k][path[new - (1 << k)]]
    text = np.frombuffer(EDITS.encode(), dtype=np.uint8)[edit[path]].tobytes().decode() if len(path) else ""
    return cost[starts, 0], [text[a:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False)]
