"""Groups of cultures that share a ward against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from cohortkit.operators.infections import outbreaks
from cohortkit.plans.clinical import outbreak_clusters, records_of
from cohortkit.sources.warehouse import read_table

AS_OF = dt.datetime(2026, 1, 1)
SPAN = dt.timedelta(days=14)


def plain_clusters(cultures, movements):
    """Sets of cultures, by comparing the stays of every two of them."""
    nodes = sorted({(p, m, t) for p, m, t, positive in cultures if positive == "X" and m is not None})
    stays = {}
    for p, unit, start, end in set(movements):
        stays.setdefault(p, []).append((unit, start, end or AS_OF))
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if a[1] == b[1] and any(
                u == v and max(s, t, a[2] - SPAN, b[2] - SPAN) <= min(a[2], b[2]) and max(s, t, a[2] - SPAN, b[2] - SPAN) < min(e, f)
                for u, s, e in stays.get(a[0], []) for v, t, f in stays.get(b[0], [])
            ):
                group[top(a)] = top(b)
    found = {}
    for n in nodes:
        found.setdefault(top(n), set()).add(n)
    return {frozenset(c) for c in found.values() if len({n[0] for n in c}) > 1}


def clusters_of(rows):
    found = {}
    for r in rows:
        found.setdefault(r["cluster_id"], set()).add((r["patient_ref"], r["micro_ref"], r["extrac_date"]))
    for r in rows:
        own = found[r["cluster_id"]]
        assert (r["patients"], r["first_culture"], r["last_culture"]) == (len({n[0] for n in own}), min(n[2] for n in own), max(n[2] for n in own))
    assert len(rows) == sum(map(len, found.values()))
    return {frozenset(c) for c in found.values()}


def test_clusters_equal_all_pairs(spark):
    rng = random.Random(3)
    at = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=12 * rng.randrange(160))
    cultures = [(rng.randrange(18), rng.choice(["A", "B", None]), at(), rng.choice(["X", "X", None])) for _ in range(90)] * 2
    moves = []
    for _ in range(140):
        start = at()
        moves.append((rng.randrange(18), rng.choice(["U1", "U2", "U3", "U4"]), start, rng.choice([None, start, start - SPAN / 14, *[start + dt.timedelta(hours=60)] * 9])))
    found = outbreaks(
        spark.createDataFrame(cultures, "patient_ref long, micro_ref string, extrac_date timestamp_ntz, positive string"),
        spark.createDataFrame(moves + moves[:9], "patient_ref long, ou_loc_ref string, start_date timestamp_ntz, end_date timestamp_ntz"),
    ).collect()
    want = plain_clusters(cultures, moves)
    assert len(want) > 1 and clusters_of(found) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_of_the_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    cultures = records_of(spark, path, "microbiology", "micro").select("patient_ref", "micro_ref", "extrac_date", "positive").collect()
    moves = read_table(spark, path, "movements").select("patient_ref", "ou_loc_ref", "start_date", "end_date").collect()
    assert clusters_of(outbreak_clusters(spark, path).collect()) == plain_clusters(map(tuple, cultures), map(tuple, moves))
