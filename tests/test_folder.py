"""Reading real folders: the combine job over files with odd names, long lines and damage."""

import os

import brute
import pytest

from netfold.plans import combine as cb
from netfold.sinks import publish
from netfold.sources import folder as fo

NOTE = '"' + "long, note\n" * 400 + '""x"",'
# Made-up logs: path -> bytes.
FILES = {
    "Asia Prod 1.csv": b"\xef\xbb\xbfSource IP,Count\r\n9.1.1.1,5\r\n10.1.1.1,3\r\n\r\n9.1.1.1,5",
    "a/_NA Prod.csv": b"Count,Source IP\n4,10.1.1.1\n2,010.1.1.1\nx\n",
    "_b/.c/EU+ Dev%20 2.csv": f'\n\nDestination IP,"Source IP",Note\n1.1.1.1,2.2.2.2,{NOTE}"\n3.3.3.3,"4.4.4.4",x\n5.5.5.5\n'.encode(),
    "_b/Zöe Prod.csv": ("Source IP,Note\n" + "".join(f"10.0.{i}.1,{'y' * i}\n" for i in range(200))).encode(),
    "_b/Broken Prod.csv": b"Source IP\n1.2.3.4\n1.2.3.\xff\n8.8.8.8\n",
    "_b/Open Prod.csv": b'Source IP,Note\n1.2.3.5,"never closed\n8.8.8.8,x\n',
    "_b/Only Header.csv": b"Source IP",
    "_b/No Column.csv": b"Destination IP\n1.1.1.1\n",
    "_b/Empty File.csv": b"",
    "Combined.csv": b"Source IP,Environment\n1.1.1.1,Old\n",
    "notes.txt": b"Source IP\n1.1.1.1\n",
}


def write_tree(top, files=FILES):
    for path, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(top, path)), exist_ok=True)
        with open(os.path.join(top, path), "wb") as f:
            f.write(content)
    return top


def text_or_none(line):
    try:
        return line.decode()
    except UnicodeDecodeError:
        return None


def expected(files=FILES):
    """Published lines, by reading one file after the other."""
    pairs = set()
    for path, content in files.items():
        name = path.rsplit("/", 1)[-1]
        if brute.name_accepted(name):
            lines = [(0, n, text_or_none(x)) for n, x in enumerate(content.split(b"\n"), 1)]
            _, rows = brute.scan_files({0: brute.environment(name)}, lines)
            pairs |= {(r[2], r[3]) for r in rows if brute.is_valid(r[2])}
    return ["Source IP,Environment", *[",".join(p) for p in sorted(pairs, key=lambda p: (brute.ip_key(p[0]), p[1].encode(), p[0]))]]


def published(out):
    with open(os.path.join(out, "Combined.csv"), encoding="utf-8", newline="") as f:
        return f.read()


@pytest.mark.parametrize("split", [7, 1000, 1 << 20])
def test_every_split_size_gives_the_same_result(spark, scratch_dir, split):
    top = write_tree(os.path.join(scratch_dir, "in + %20put"))
    rows = cb.combine_folder(spark, top, top, split).collect()  # the output folder may be the input folder
    assert published(top) == "\n".join(expected()) + "\n"
    assert len(rows) == len(expected()) - 1
    assert not [name for name in os.listdir(top) if name.startswith("_publish")]
    assert {p for p in FILES if not os.path.exists(os.path.join(top, p))} == set()


def test_every_file_is_listed(spark, scratch_dir):
    top = write_tree(scratch_dir)
    found = {(r.path.removeprefix(top + "/"), r.kind, r.size_bytes) for r in fo.list_tree(spark, "file://" + top).collect()}
    folders = {("a", "dir", None), ("_b", "dir", None), ("_b/.c", "dir", None)}
    assert found == {(p, "file", len(c)) for p, c in FILES.items()} | folders


@pytest.mark.parametrize("split", [1, 5, 64])
@pytest.mark.parametrize("block", [1, 3, 1000])
def test_lines_are_split_at_any_byte(split, block, scratch_dir):
    content = "a\n\nbé\r\n,\n".encode() + b"\xc3\n\xa9x\n" + b"y" * 50 + b"\nlast"
    path = os.path.join(write_tree(scratch_dir, {"x": content}), "x")
    found = []
    for start in range(0, len(content), split):
        end = min(start + split, len(content))
        with open(path, "rb") as f:
            for offset, run in fo._runs_of_lines(f, start, end, block):
                found += zip(*[a.to_pylist() for a in fo._as_lines(run, offset, end)])
    at, want = 1, []
    for line in content.split(b"\n"):
        want.append((at, text_or_none(line)))
        at += len(line) + 1
    assert found == want


def test_an_unreadable_file_is_passed_over(spark, scratch_dir):
    top = write_tree(os.path.join(scratch_dir, "in"))
    listed = fo.list_tree(spark, top)
    write_tree(top, {"Gone Prod.csv": b"Source IP\n7.7.7.7\n"})
    more = fo.list_tree(spark, top).where("name = 'Gone Prod.csv'").selectExpr(
        f"'{top}/Not There.csv' as path", "'Not There.csv' as name", "kind", "size_bytes", "modified_at")
    share = fo.folder_share(spark, top, entries=listed.unionByName(more))
    logs = cb.ShareLogs(share, root="")
    assert {r.environment for r in cb.combined(logs).collect()} == {x.split(",")[1] for x in expected()[1:]}
    assert {r.text for r in share.lines.where("text is null").collect()} == {None}


def test_folders_without_results(spark, scratch_dir):
    top, out = write_tree(os.path.join(scratch_dir, "in"), {"x.txt": b"1"}), os.path.join(scratch_dir, "out")
    with pytest.raises(publish.OutputFolderMissing):
        cb.combine_folder(spark, "/nowhere", out)
    os.makedirs(out)
    with pytest.raises(publish.InputFolderMissing):
        cb.combine_folder(spark, top + "/nowhere", out)
    assert cb.combine_folder(spark, top, out).count() == 0 and os.listdir(out) == []
    write_tree(top, {"A B.csv": b"Source IP\nnone\n"})
    cb.combine_folder(spark, top, out)
    assert published(out) == "Source IP,Environment\n"


def test_parts_are_joined_in_order(spark, scratch_dir):
    lines = spark.range(1, 50_001).selectExpr("id as line_no", "concat('line ', id) as text").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert publish.publish_lines(lines, scratch_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert published(scratch_dir) == "".join(f"line {i}\n" for i in range(1, 50_001))


def test_small_files_are_read_by_few_tasks_in_few_batches(spark, tmp_path):
    """Made-up listing of 3,000 small files; only 40 of them are read."""
    files = spark.range(3000).selectExpr("id as file_id", "concat('/nowhere/', id) as path", "100L as size_bytes")
    assert fo.read_lines(files, str(tmp_path)).rdd.getNumPartitions() <= max(13, spark.sparkContext.defaultParallelism)
    write_tree(tmp_path, {f"{i}.csv": f"Source IP\n1.1.1.{i}".encode() for i in range(40)})
    files = spark.range(40).selectExpr("id as file_id", f"concat('{tmp_path}/', id, '.csv') as path", "20L as size_bytes")
    rows = fo.read_lines(files, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == sorted(x for i in range(40) for x in ((i, 1, "Source IP"), (i, 11, f"1.1.1.{i}")))
