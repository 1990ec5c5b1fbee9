"""Hotspots: places where incidents pile up within a short distance and a few days.

Space and time are cut into large blocks.  Each block gets its own incidents and
those close around it in one shuffle, finds its parts of hotspots by itself, and
returns one row for each part.  Parts that reach over a block's edge are
put together by the small cells they share there.

Within a block, cells are so small that any two incidents in one are near each
other: a cell with enough of them is dense throughout, and the dense ones of a
cell always share a hotspot.  So incidents of well-filled cells are compared only
where it is still open whether two cells belong together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import decimal_number
from quarry.operators.components import connected_components
from quarry.operators.filters import with_columns_once
from quarry.plans.incident_patterns import EARTH_RADIUS_KM
from quarry.plans.incidents import DEFAULT_CUTOFF, base_incidents
from quarry.sources.sinks import staged

NEAR_METERS = 250.0
NEAR_DAYS = 7
LEAST_INCIDENTS = 3
_DAY = 86_400_000_000  # microseconds
_CELL = "struct<t: long, x: long, y: long, z: long>"
_PART = (
    f"name {_CELL}, shared array<{_CELL}>, incidents array<long>, first_incident_id long, "
    "started long, ended long, south double, north double, west double, east double"
)
_PAIRS_AT_ONCE = 1 << 21


class Grid:
    """Cells and blocks of time and of the space around the globe, where no pole or date line gets in the way."""

    def __init__(self, meters: float, days: int):
        self.angle = meters / 1000 / EARTH_RADIUS_KM
        #: Straight distance, in earth radii, of two places as far apart as counts as near.
        self.reach = 2 * math.sin(min(self.angle, math.pi) / 2) * (1 + 1e-9)
        self.span = days * _DAY
        #: A cell's diagonal stays just below that distance.
        self.edge = self.reach / math.sqrt(3) * (1 - 1e-6)
        self.cells = np.array([24, 40, 40, 40])  # of a block: in time and along each axis

    def spread(self, points: DataFrame) -> DataFrame:
        """``points`` once for each block that they are in or close to: within twice what counts as near."""
        lat, lon = F.radians("latitude"), F.radians("longitude")
        axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
        for name, at, size, around in [
            ("t", F.col("at"), self.span * int(self.cells[0]), 2 * self.span),
            *[(name, at, self.edge * int(self.cells[1]), 2 * self.reach * (1 + 1e-6)) for name, at in axes.items()],
        ]:
            points = points.withColumn(name, F.explode(F.sequence(F.floor((at - around) / size), F.floor((at + around) / size))))
        return points


def _members(rows: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each of ``rows`` with ``counts`` consecutive numbers from ``starts``, a limited number of pairs at once."""
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // _PAIRS_AT_ONCE)) + 1
    for r, s, n in zip(np.split(rows, cuts), np.split(starts, cuts), np.split(counts, cuts), strict=True):
        yield np.repeat(r, n), np.repeat(s - np.cumsum(n) + n, n) + np.arange(n.sum())


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b``; ``root`` has the smallest member of each one's group."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


class _Block:
    """The incidents in and around one block, sorted by cell."""

    def __init__(self, grid: Grid, key: np.ndarray, table: pa.Table):
        self.grid = grid
        ids, at, lat, lon = (table[c].to_numpy() for c in ("incident_id", "at", "latitude", "longitude"))
        phi, turn = np.radians(lat), np.radians(lon)
        xyz = np.stack([np.cos(phi) * np.cos(turn), np.cos(phi) * np.sin(turn), np.sin(phi)], axis=1)
        cell = np.column_stack([at // grid.span, np.floor(xyz / grid.edge).astype(np.int64)])
        low = cell.min(axis=0) - 2  # a margin, so that no neighbour is taken for a cell of the other side
        self.shape = cell.max(axis=0) - low + 3
        self.steps = np.append(np.cumprod(self.shape[:0:-1])[::-1], 1)
        code = (cell - low) @ self.steps
        order = np.lexsort((ids, code))
        self.ids, self.at, self.lat, self.lon, self.phi, self.turn = (v[order] for v in (ids, at, lat, lon, phi, turn))
        code, cell, xyz = code[order], cell[order], xyz[order]
        self.codes, self.start, self.of, self.count = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
        self.cell = cell[self.start]
        self.home = (cell // grid.cells == key).all(axis=1)
        # How far outside (or, if negative, inside) the block a row is, in units of what counts as near.
        size = np.append(grid.span, [grid.edge] * 3) * grid.cells
        place = np.column_stack([self.at - key[0] * size[0], xyz - key[1:] * size[1:]])
        outside = (np.maximum(-place, place - size) / np.append(grid.span, [grid.reach] * 3)).max(axis=1)
        self.known = outside <= 1 + 1e-7  # all that is near these rows is here
        self.shared = np.abs(outside) <= 1 + 1e-6  # other blocks know these rows too

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        across = np.cos(self.phi[a]) * np.cos(self.phi[b]) * np.sin((self.turn[b] - self.turn[a]) / 2) ** 2
        half_chord = np.sqrt(np.sin((self.phi[b] - self.phi[a]) / 2) ** 2 + across)
        return 2 * np.arcsin(np.minimum(half_chord, 1)) <= self.grid.angle

    def around(self, codes: np.ndarray, later: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``codes`` and the filled cells around them, nearest first; ``later`` gives each pair of cells once."""
        filled = np.zeros(int(np.prod(self.shape)), np.int32)
        filled[self.codes] = np.arange(1, len(self.codes) + 1)
        moves = np.stack(np.meshgrid([-1, 0, 1], *[range(-2, 3)] * 3, indexing="ij"), axis=-1).reshape(-1, 4)
        for move in moves[np.argsort((moves**2).sum(axis=1), kind="stable")] @ self.steps:
            if move > 0 or not later:
                # The margin is narrower than the widest move; what leaves the table has nothing there.
                other = filled.take(codes + move, mode="clip")
                found = np.flatnonzero(other)
                found = found[self.codes[other[found] - 1] == codes[found] + move]
                if len(found):
                    yield found, other[found] - 1

    def judge(self, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which rows are dense, and for those that are not, all pairs with a row near them."""
        fresh = np.append(True, (self.of[1:] != self.of[:-1]) | (self.ids[1:] != self.ids[:-1]))
        dense = (np.add.reduceat(fresh.astype(np.int64), self.start) >= least)[self.of]
        thin = np.flatnonzero(~dense & self.known)
        found, size, limit = [np.empty((2, 0), np.int64)], 0, _PAIRS_AT_ONCE

        def settle() -> np.ndarray:
            a, b = np.concatenate(found, axis=1)
            order = np.lexsort((self.ids[b], a))
            x, y = a[order], self.ids[b][order]
            new = np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1]))[: len(x)]
            dense[np.bincount(x[new], minlength=len(dense)) >= least] = True
            return np.stack([a, b])[:, ~dense[a]]

        for k, cells in self.around(self.codes[self.of[thin]]):
            rows = thin[k]
            still = ~dense[rows]
            rows, cells = rows[still], cells[still]
            for a, b in _members(rows, self.start[cells], self.count[cells]):
                near = (np.abs(self.at[a] - self.at[b]) <= self.grid.span) & self.near(a, b)
                found.append(np.stack([a[near], b[near]]))
                size += int(near.sum())
                if size > limit:
                    found = [settle()]
                    size = found[0].shape[1]
                    limit = max(_PAIRS_AT_ONCE, 2 * size)
        a, b = settle()
        return dense & self.known, a, b

    def groups(self, dense: np.ndarray) -> np.ndarray:
        """For each cell, the first cell that a chain of dense rows links it with."""
        # One row per place in a cell, with its first and last time.
        rows = np.flatnonzero(dense)
        rows = rows[np.lexsort((self.at[rows], self.turn[rows], self.phi[rows], self.of[rows]))]
        of, phi, turn = self.of[rows], self.phi[rows], self.turn[rows]
        new = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (phi[1:] != phi[:-1]) | (turn[1:] != turn[:-1]))[: len(rows)])
        place, last = rows[new], self.at[rows[np.append(new[1:], len(rows)) - 1]] if len(rows) else rows
        cells, start, count = np.unique(self.of[place], return_index=True, return_counts=True)
        where = np.full(len(self.codes), -1)
        where[cells] = np.arange(len(cells))
        root = np.arange(len(self.codes))

        def link(a: np.ndarray, b: np.ndarray) -> None:
            pause = np.maximum(self.at[place[b]] - last[a], self.at[place[a]] - last[b])
            near = (pause <= self.grid.span) & self.near(place[a], place[b])
            _merge(root, self.of[place[a[near]]], self.of[place[b[near]]])

        # One place of each cell first; this links most, and all places are compared only for cells still apart.
        for everything in (False, True):
            for a, b in self.around(self.codes[cells], later=True):
                b = where[b]
                apart = (b >= 0) & (root[cells[a]] != root[cells[b]])
                a, b = a[apart], b[apart]
                if not everything:
                    link(start[a], start[b])
                    continue
                for pair, one in _members(np.arange(len(a)), start[a], count[a]):
                    for x, y in _members(one, start[b[pair]], count[b[pair]]):
                        open_ = root[self.of[place[x]]] != root[self.of[place[y]]]
                        link(x[open_], y[open_])
        return root


def _cells(cells: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(c) for c in cells.T], names=["t", "x", "y", "z"])


def _parts(grid: Grid, least: int, key: tuple, table: pa.Table) -> pa.Table:
    """The parts of hotspots that the incidents of one block belong to; see ``_PART``."""
    block = _Block(grid, np.array([k.as_py() for k in key]), table)
    dense, a, b = block.judge(least) if block.home.any() else (np.zeros(len(block.ids), bool), *np.empty((2, 0), np.int64))
    root = block.groups(dense)
    own = np.flatnonzero(dense & block.home)
    beside = dense[b] & block.home[a]
    member = np.concatenate([own, a[beside]])
    part = np.concatenate([root[block.of[own]], root[block.of[b[beside]]]])
    order = np.lexsort((block.ids[member], part))
    member, part, core = member[order], part[order], (np.arange(len(member)) < len(own))[order]
    names, start = np.unique(part, return_index=True)
    ids = block.ids[member]
    new = np.append(True, (part[1:] != part[:-1]) | (ids[1:] != ids[:-1]))[: len(ids)]

    shared = np.unique(block.of[dense & block.shared])
    shared = shared[np.isin(root[shared], names)]
    shared = shared[np.argsort(root[shared], kind="stable")]

    def over(how: np.ufunc, values: np.ndarray) -> np.ndarray:
        return how.reduceat(values[member], start) if len(start) else values[:0]

    none = np.iinfo(np.int64).max
    smallest = np.minimum.reduceat(np.where(core, ids, none), start) if len(start) else ids[:0]
    has_core = np.logical_or.reduceat(core, start) if len(start) else core[:0]
    return pa.table({
        "name": _cells(block.cell[names]),
        "shared": pa.ListArray.from_arrays(np.searchsorted(root[shared], np.append(names, none)).astype(np.int32), _cells(block.cell[shared])),
        "incidents": pa.ListArray.from_arrays(np.searchsorted(part[new], np.append(names, none)).astype(np.int32), pa.array(ids[new])),
        "first_incident_id": pa.array(smallest, mask=~has_core),
        "started": over(np.minimum, block.at), "ended": over(np.maximum, block.at),
        "south": over(np.minimum, block.lat), "north": over(np.maximum, block.lat),
        "west": over(np.minimum, block.lon), "east": over(np.maximum, block.lon),
    })


def hotspots(
    base: DataFrame, meters: float = NEAR_METERS, days: int = NEAR_DAYS, least_incidents: int = LEAST_INCIDENTS
) -> DataFrame:
    """One row per hotspot among ``base``: its extent in time and space and its number of different incidents.

    Incidents are near each other when at most ``meters`` and ``days`` apart.
    One with at least ``least_incidents`` different ones near it, itself
    included, is dense; dense ones near each other share a hotspot, and so does
    all that a chain of them links.  Others belong to every hotspot with a dense
    one near them.  Rows without an id, a time or usable coordinates don't take
    part, and rows delivered again change nothing.  ``first_incident_id`` is the
    smallest id among the dense incidents.
    """
    grid = Grid(meters, days)
    placed = with_columns_once(
        base.select("incident_id", "date", "latitude", "longitude"),
        {name: decimal_number(name) for name in ("latitude", "longitude")},
    ).filter("incident_id IS NOT NULL AND date IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    points = placed.select("incident_id", F.unix_micros("date").alias("at"), "latitude", "longitude")
    blocks = grid.spread(points).groupBy("t", "x", "y", "z")
    parts = staged(blocks.applyInArrow(lambda key, table: _parts(grid, least_incidents, key, table), _PART), "hotspots/parts")

    # Parts with a cell in common belong together.
    shared = parts.select("name", F.explode("shared").alias("cell")).groupBy("cell").agg(F.collect_set("name").alias("names"))
    links = shared.select(F.array_min("names").alias("a"), F.explode("names").alias("b")).where("a <> b")
    roots = connected_components(links.distinct())
    parts = parts.join(roots, F.col("name") == F.col("node"), "left").withColumn("hotspot", F.coalesce("root", "name"))

    extents = parts.groupBy("hotspot").agg(
        F.min("first_incident_id").alias("first_incident_id"),
        F.timestamp_micros(F.min("started")).alias("started_at"),
        F.timestamp_micros(F.max("ended")).alias("ended_at"),
        F.min("south").alias("south"),
        F.max("north").alias("north"),
        F.min("west").alias("west"),
        F.max("east").alias("east"),
    )
    ids = parts.select("hotspot", F.explode("incidents").alias("incident_id")).distinct()
    return extents.join(ids.groupBy("hotspot").agg(F.count("*").alias("incidents")), "hotspot").drop("hotspot")


def incident_hotspots(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Hotspots among the base incidents; see :func:`hotspots`."""
    return hotspots(base_incidents(spark, data_dir, cutoff))
