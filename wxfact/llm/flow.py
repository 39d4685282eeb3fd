"""Minimum-cost maximum flow on small planning graphs."""

from __future__ import annotations

import heapq
from collections import deque


class FlowGraph:
    """A directed graph with integer capacities and non-negative integer costs.

    The graphs hold one node for each source, pattern or shard, never one for
    each document, so they are solved in the driver program.
    """

    def __init__(self) -> None:
        self.nodes: dict[object, int] = {}
        self.out: list[list[int]] = []
        self.head: list[int] = []
        self.room: list[int] = []
        self.cost: list[int] = []

    def node(self, name: object) -> int:
        if name not in self.nodes:
            self.nodes[name] = len(self.out)
            self.out.append([])
        return self.nodes[name]

    def arc(self, tail: object, head: object, capacity: int, cost: int = 0) -> int:
        """Add an arc and return its number, which ``flow`` takes."""
        number = len(self.head)
        for u, v, room, price in ((tail, head, capacity, cost), (head, tail, 0, -cost)):
            self.out[self.node(u)].append(len(self.head))
            self.head.append(self.node(v))
            self.room.append(room)
            self.cost.append(price)
        return number

    def flow(self, arc: int) -> int:
        return self.room[arc ^ 1]

    def solve(self, source: object, sink: object) -> int:
        """Send as much as fits, at least cost; return the amount.

        Each round finds the cheapest price at which the sink can still be
        reached and fills all paths of that price, so there are as many rounds
        as there are different path prices.
        """
        s, t = self.node(source), self.node(sink)
        price = [0] * len(self.out)
        sent = 0
        while (distance := self._distances(s, price))[t] is not None:
            furthest = max(d for d in distance if d is not None)
            for u, d in enumerate(distance):
                price[u] += furthest if d is None else d
            while level := self._levels(s, t, price):
                sent += self._fill(s, t, price, level)
        return sent

    def _distances(self, s: int, price: list[int]) -> list[int | None]:
        distance: list[int | None] = [None] * len(self.out)
        queue = [(0, s)]
        while queue:
            d, u = heapq.heappop(queue)
            if distance[u] is not None:
                continue
            distance[u] = d
            for a in self.out[u]:
                if self.room[a] and distance[v := self.head[a]] is None:
                    heapq.heappush(queue, (d + self.cost[a] + price[u] - price[v], v))
        return distance

    def _open(self, u: int, a: int, price: list[int]) -> bool:
        return self.room[a] > 0 and self.cost[a] + price[u] == price[self.head[a]]

    def _levels(self, s: int, t: int, price: list[int]) -> dict[int, int]:
        level, queue = {s: 0}, deque([s])
        while queue:
            u = queue.popleft()
            for a in self.out[u]:
                if (v := self.head[a]) not in level and self._open(u, a, price):
                    level[v] = level[u] + 1
                    queue.append(v)
        return level if t in level else {}

    def _fill(self, s: int, t: int, price: list[int], level: dict[int, int]) -> int:
        sent, path, tried = 0, [], dict.fromkeys(level, 0)
        u = s
        while True:
            if u == t:
                amount = min(self.room[a] for a in path)
                for a in path:
                    self.room[a] -= amount
                    self.room[a ^ 1] += amount
                sent += amount
                path, u = [], s
            while tried[u] < len(self.out[u]):
                a = self.out[u][tried[u]]
                if level.get(self.head[a]) == level[u] + 1 and self._open(u, a, price):
                    path.append(a)
                    u = self.head[a]
                    break
                tried[u] += 1
            else:
                if u == s:
                    return sent
                u = self.head[path.pop() ^ 1]
                tried[u] += 1
