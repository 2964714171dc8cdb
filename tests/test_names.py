"""Closest-name matching against an all-pairs edit-distance brute force."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest
from hypothesis import strategies as st

from conftest import SF
from landlens.plans import places


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        current = [i]
        for j, cb in enumerate(b, 1):
            current.append(min(previous[j] + 1, current[j - 1] + 1, previous[j - 1] + (ca != cb)))
        previous = current
    return previous[-1]


def brute_closest(queries, names, cutoff=0.7):
    out = {}
    for q in {x for x in queries if x is not None}:
        best = None
        for v in sorted({x for x in names if x is not None}):
            longer = max(len(q), len(v))
            score = 1.0 if longer == 0 else 1 - edit_distance(q, v) / longer
            if score >= cutoff and (best is None or score > best[1]):
                best = (v, score)
        if best:
            out[q] = best
    return out


def _same(got, want):
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12, (k, got[k], want[k])


def test_station_names_match_brute_force(spark):
    pois = pd.read_parquet(os.path.join(SF, "poi_point.parquet"))

    def no_groups(s):
        return None if s is None else re.sub(r" ?\(.*?\) ?", "", s)

    canonical = []
    for name in pois["poi_name"]:
        if name is None:
            continue
        groups = re.findall(r"\((.*?)\)", name)
        if not groups:
            continue
        parts = re.sub(r" */ *", "/", re.sub(r"[0-9]", "", groups[0])).split("/")
        if all(len(p) == 2 for p in parts):
            canonical.append(no_groups(name))
    stations = pois[(pois["poi_type"] == "mrt_station") & pois["poi_name"].notna()]
    texts = {int(i): no_groups(n) for i, n in zip(stations["poi_id"], stations["poi_name"])}
    best = brute_closest(list(texts.values()), canonical)
    want = {i: (t, *best[t]) for i, t in texts.items() if t in best}
    got = {r["poi_id"]: (r["station"], r["match"], r["score"]) for r in places.station_name_match(spark, SF).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and abs(got[k][2] - want[k][2]) < 1e-12


SHORT = st.text(alphabet="abAB 1", min_size=0, max_size=10)
