"""Nightly runs on a folder whose files come, change and go."""

import os

import pytest
from test_folder import FILES, expected, published, write_tree

from netfold.plans import refresh
from netfold.sinks import publish
from netfold.sources import folder as fo


def test_only_changed_files_are_read(spark, scratch_dir, monkeypatch):
    top, out, state = (os.path.join(scratch_dir, name) for name in ("in", "out", "state"))
    os.makedirs(out)
    read = []
    lines = fo.read_lines

    def noted(files, *more):
        read.extend(r.path.removeprefix(top + "/") for r in files.collect())
        return lines(files, *more)

    monkeypatch.setattr(fo, "read_lines", noted)
    monkeypatch.setattr(refresh, "MAX_PIECES", 1)

    def run():
        read.clear()
        return {r.path[1:]: (r.action, r.status, r.environment, r.pairs) for r in refresh.refresh_folder(spark, top, out, state).collect()}

    write_tree(top)
    first = run()
    assert {p: r[0] for p, r in first.items()} == dict.fromkeys(FILES, "new")
    assert first["Asia Prod 1.csv"] == ("new", "accepted", "Asia Prod", 2) and first["notes.txt"] == ("new", "bad_name", None, 0)
    assert first["_b/Empty File.csv"][1] == "empty" and first["_b/No Column.csv"][1] == "missing_column"
    assert published(out) == "\n".join(expected()) + "\n"

    # The next night: one file changed, one new, one gone.
    later = {p: c for p, c in FILES.items() if p != "a/_NA Prod.csv"}
    os.remove(os.path.join(top, "a/_NA Prod.csv"))
    changed = {"Asia Prod 1.csv": b"Source IP\n3.3.3.3\n", "New Dev.csv": b"Source IP\n9.1.1.1\n"}
    write_tree(top, changed)
    second = run()
    assert set(read) == set(changed)
    assert {p: r[0] for p, r in second.items() if r[0] != "same"} == {"Asia Prod 1.csv": "changed", "New Dev.csv": "new", "a/_NA Prod.csv": "gone"}
    assert second["a/_NA Prod.csv"] == ("gone", None, None, None) and second["_b/Open Prod.csv"] == ("same", *first["_b/Open Prod.csv"][1:])
    assert published(out) == "\n".join(expected(later | changed)) + "\n"

    # A run that fails while it publishes leaves the old result; the next one catches up.
    write_tree(top, {"New Dev.csv": b"Source IP\n9.9.9.9\n9.9.9.8\n"})
    with monkeypatch.context() as broken:
        broken.setattr(publish, "publish_lines", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    assert published(out) == "\n".join(expected(later | changed)) + "\n"
    assert run()["New Dev.csv"] == ("changed", "accepted", "New Dev", 2)
    assert "9.9.9.9,New Dev\n" in published(out) and "9.1.1.1,New Dev\n" not in published(out)
    assert {r[0] for r in run().values()} == {"same"} and read == []
