"""Duplicates traced to their originals: long chains, loops and unknown parents."""

from civicpulse.plans.duplicates import duplicate_originals
from tests.builders import request, write_folder


def test_chains_loops_and_unknown_parents(spark):
    parents = {f"c{i}": f"c{i - 1}" for i in range(1, 12)}
    parents |= {"c0": None, "self": "self", "x": "y", "y": "z", "z": "x", "into": "x", "lost": "gone", "blank": ""}
    folder = write_folder(spark, [request(sr_number=n, parent_sr_number=p) for n, p in parents.items()])
    got = {r["sr_number"]: tuple(r)[1:] for r in duplicate_originals(spark, folder).collect()}
    want = {f"c{i}": ("c0", i, True) for i in range(1, 12)}
    want |= {n: (None, None, False) for n in ("self", "x", "y", "z", "into")}
    want["lost"] = ("gone", 1, False)
    assert got == want
