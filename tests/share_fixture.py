"""Small made-up shares built in memory: odd files, names and lines for the tests."""

import datetime as dt

from netfold.sources.share import Share

ENTRY_SCHEMA = ("entry_id bigint, path string, name string, kind string, size_bytes bigint, "
                "modified_at timestamp_ntz, arrived_at timestamp_ntz, removed_at timestamp_ntz, "
                "ends_with_newline boolean")
LINE_SCHEMA = "file_id bigint, line_no int, text string"
REQUEST_SCHEMA = "run_id bigint, requested_at timestamp_ntz, host string, settings array<struct<name:string,value:string>>"

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)
BOM = "\ufeff"

# file_id -> (path, lines); every file arrives at T0 and is present unless listed in REMOVED.
FILES = {
    1: ("/share/inbound/c1/Asia Prod 1.csv", [BOM + "Source IP,Count,Events per Second", "9.1.1.1,5,1",
                                              "10.1.1.1,3,0", "9.1.1.1,7,2"]),
    2: ("/share/inbound/c1/day/NA Prod.csv", [BOM + "Count,Source IP,Events / Second\r", "4,10.1.1.1,1\r",
                                              "\r", "2,010.1.1.1,1\r", "x"]),
    3: ("/share/inbound/c2/_hidden/EU Dev 2.csv", ["", "", 'Destination IP,"Source IP",Count,Note',
                                                   '1.1.1.1,2.2.2.2,5,"multi', 'line, note ""q"""',
                                                   '3.3.3.3,"4.4.4.4",6,x', "5.5.5.5", "6.6.6.6,7.7.7.7 ,1,2,3"]),
    4: ("/share/inbound/c2/EU Dev 3.csv", ["Destination IP,Count", "1.2.3.4,5"]),
    5: ("/share/inbound/c2/EU Dev 4.csv", []),
    6: ("/share/inbound/c2/notes.txt", ["Source IP", "1.1.1.1"]),
    7: ("/share/inbound/c3/.dot/eu Prod 9.csv", ["Source IP", "300.1.1.1", "1.2.3.4", None, "8.8.8.8"]),
    8: ("/share/inbound/c3/Combined.csv", ["Source IP,Environment", "1.1.1.1,Old Env"]),
    9: ("/share/inbound/c3/Asia Prod 1.csv", ["Source IP", "1.0.0.0"]),
    10: ("/share/outbound/c1/.Combined_3.csv", ["Source IP,Environment", "1.1.1.1,A B", "1.1.1.1,A B"]),
    11: ("/share/outbound/c1/.Combined_40.csv", ["Source IP,Environment", "2.2.2.2,A B"]),
    12: ("/share/outbound/c1/Combined.csv", ["Source IP,Environment", "9.1.1.1,Asia Prod", "5.5.5.5,Gone Env"]),
}
REMOVED = {9: dt.datetime(2026, 11, 2)}
# A line delivered twice.
REPEATS = [(1, 2, "9.1.1.1,5,1")]


def build(spark) -> Share:
    entries = []
    lines = []
    folders = set()
    for fid, (path, body) in FILES.items():
        name = path.rsplit("/", 1)[1]
        size = sum(len((t or "").encode()) + 1 for t in body)
        entries.append((fid, path, name, "file", size, T0, T0, REMOVED.get(fid), bool(body) or None))
        parts = path.split("/")
        for i in range(2, len(parts)):
            folders.add("/".join(parts[:i]))
        lines += [(fid, n, t) for n, t in enumerate(body, start=1)]
    lines += REPEATS
    for i, f in enumerate(sorted(folders)):
        entries.append((1000 + i, f, f.rsplit("/", 1)[1], "dir", None, T0, T0, None, None))
    req = [
        (1, T0 + dt.timedelta(hours=1), "h1", [("COMBINE_INPUT_DIR", "/share/inbound/c1/"),
                                               ("COMBINE_OUTPUT_DIR", "/share/outbound/c1")]),
        (2, T0 + dt.timedelta(hours=1), "h1", [("COMBINE_OUTPUT_DIR", "/nowhere")]),
        (3, T0 + dt.timedelta(hours=2), "h2", [("COMBINE_INPUT_DIR", "/share/inbound/c2"),
                                               ("COMBINE_OUTPUT_DIR", "/share/outbound/c1"),
                                               ("COMBINE_RUNNERS_QTY", " +3 "), ("ENV COMBINE_LOW_RUNNER", "9")]),
        (4, T0, "h3", [("COMBINE_OUTPUT_DIR", "/share/outbound/c1"), ("COMBINE_BATCH_SIZE", "ten")]),
        (5, T0, "h3", [("COMBINE_OUTPUT_DIR", "/share/outbound/c1"), ("COMBINE_MODE", "Reduce")]),
        (6, T0, "h3", [("COMBINE_OUTPUT_DIR", "/share/outbound/c1"), ("COMBINE_HIGH_RUNNER", "2")]),
        (7, T0, "h3", [("COMBINE_OUTPUT_DIR", "/share/outbound/c1"), ("COMBINE_MODE", "collect"),
                       ("COMBINE_MODE", "reduce")]),
    ]
    return Share(
        entries=spark.createDataFrame(entries, ENTRY_SCHEMA),
        lines=spark.createDataFrame(lines, LINE_SCHEMA),
        requests=spark.createDataFrame(req, REQUEST_SCHEMA),
    )
