"""Text readers and the snapshot store."""

from __future__ import annotations

import os

from linetally.sources.store import SnapshotStore
from linetally.sources.text import text_scan, text_scan_with_file


def test_text_scan_labels_files(spark, scratch):
    # File-system paths in Spark cannot hold a colon in a file name, so that case is left out.
    names = ["a b.txt", "c+d.txt", "e%20f.txt", "ü-1.txt"]
    for i, name in enumerate(names):
        sub = os.path.join(scratch, f"dir{i % 2}")
        os.makedirs(sub, exist_ok=True)
        with open(os.path.join(sub, name), "w", encoding="utf-8") as fh:
            fh.write(f"line one {i}\nline two\n")
    paths = [os.path.join(scratch, "dir0"), os.path.join(scratch, "dir1")]
    assert text_scan(spark, paths).count() == 8
    got = {r.file for r in text_scan_with_file(spark, paths).collect()}
    assert got == set(names)
    full = {r.file for r in text_scan_with_file(spark, paths, full_path=True).collect()}
    assert {os.path.basename(f) for f in full} == set(names)
    assert all(f.startswith("/") for f in full)


def test_snapshot_versions(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "s"))
    assert store.latest() is None
    assert store.read("t", "x int").count() == 0
    store.commit({"t": spark.createDataFrame([(1,)], "x int")})
    store.commit({"t": spark.createDataFrame([(2,), (3,)], "x int")})
    assert store.latest() == 2
    assert sorted(r.x for r in store.read("t", "x int").collect()) == [2, 3]
