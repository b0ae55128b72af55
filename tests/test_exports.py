"""Export parsing, quarantine and the merge of the newest exports."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from viewlog import jobs

UPLOAD_SCHEMA = ("upload_id bigint, user_id bigint, file_name string, exported_at timestamp_ntz, "
                 "received_at timestamp_ntz, content string")

# Made-up export files: odd headers, quoted titles with a comma, a doubled quote
# and a line break, the literal title None, and junk in typed columns.
GOOD = (' Name ,Year,Rating,Watched Date\n'
        '"Tide, Part One",1999.0,x,2023-02-30\n'
        '"He said ""hi""",,NaN,2023-03-01\n'
        '"Two\nLines",2001,4.5,2023-03-02\n'
        'None,2002,3,\n')
BAD_FRACTION = 'Name,Year\nA,1999.5\nB,2000\nC,abc'


def uploads(spark, files):
    t = dt.datetime(2024, 1, 1)
    rows = [(i + 1, 7, "diary.csv", t, t, text) for i, text in enumerate(files)]
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def _independent_parse(content: str):
    """Independent parse of one export with the csv module (for comparison)."""
    recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    header = [h.strip().lower().replace(" ", "_") for h in recs[0]]
    out, bad = [], []
    for i, rec in enumerate(recs[1:], start=1):
        row = {h: (rec[j] if j < len(rec) and rec[j] != "" else None) for j, h in enumerate(header)}
        y = (row.get("year") or "").strip()
        ok = y == "" or y in ("NA", "N/A", "null", "NaN", "None")
        if not ok and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", y):
            ok = float(y) == int(float(y))
        if not ok:
            bad.append(i)
        out.append((i, row.get("name"), row.get("film_link")))
    return out, bad


def test_no_accepted_upload_gives_no_rows(spark, tmp_path):
    uploads(spark, [BAD_FRACTION, BAD_FRACTION]).write.parquet(str(tmp_path / "export_uploads.parquet"))
    assert jobs.ingest_exports(spark, str(tmp_path)).count() == 0
    assert jobs.preview_uploaded_diaries(spark, str(tmp_path)).count() == 0
    assert jobs.quarantine_bad_uploads(spark, str(tmp_path)).count() == 2
