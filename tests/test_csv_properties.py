"""Generated delivered files: statistics and records equal a sequential parse.

Each example writes made-up files with random headers (subsets, orders, an
extra and a lower-cased name), fields holding commas, quotes, line breaks and
carriage returns and invalid bytes, unquoted fields with quotes inside, blank lines, short and
long rows, LF and CRLF line ends, also mixed, and an optional byte-order mark, then reads them with small splits so that files span several
tasks.
"""

from __future__ import annotations

import collections
import csv
import io
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import write_files
from test_csv_files import brute_force_records, brute_force_stats
from voltcensus.schema import COLUMNS, FIELDS
from voltcensus.sources.csv_files import read_records, scan_lines

HEADERS = [h for h, _, _ in FIELDS]
# Written as a byte that is not valid UTF-8 where it stands, as when another encoding slipped in.
INVALID = "\ue000"
FIELD_TEXT = st.text(alphabet=["a", "Z", " ", ",", '"', "\n", "\r", "7", "é", INVALID], max_size=6)


@st.composite
def delivered_file(draw):
    names = draw(st.permutations(HEADERS))[: draw(st.integers(1, len(HEADERS)))]
    if draw(st.booleans()):
        names = names + ["Review Status"]
    if draw(st.booleans()):
        names = [n.lower() if n == "City" else n for n in names]
    endings = draw(st.sampled_from([["\n"], ["\r\n"], ["\n", "\r\n"]]))
    lines = [_row(names)]
    for _ in range(draw(st.integers(0, 25))):
        if draw(st.integers(0, 9)) == 0:
            lines.append("")
            continue
        width = len(names) + draw(st.sampled_from([0, 0, 0, -1, 1]))
        fields = [draw(FIELD_TEXT) for _ in range(max(width, 1))]
        stray = 'a"b",' if draw(st.integers(0, 5)) == 0 else ""
        lines.append(stray + _row(fields))
    bom = "\ufeff" if draw(st.booleans()) else ""
    return bom + "".join(line + draw(st.sampled_from(endings)) for line in lines)


def _row(fields) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(delivered_file(), min_size=1, max_size=3), split=st.sampled_from([256, 1024, 1 << 20]))
def test_generated_files_match_a_sequential_parse(spark, files, split):
    folder = write_files(tempfile.mkdtemp(prefix="run-", dir="/tmp"), {
        f"f{i}.csv": t.encode().replace(INVALID.encode(), b"\xff") for i, t in enumerate(files)
    })
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        stats = {r["file_name"]: r.asDict() for r in scan_lines(spark, folder).collect()}
        records = collections.Counter(tuple(r[c] for c in COLUMNS) for r in read_records(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected_records = collections.Counter()
    for i, text in enumerate(files):
        data = text.replace(INVALID, "\ufffd").encode()
        expected = brute_force_stats(data)
        assert {k: stats[f"f{i}.csv"][k] for k in expected} == expected
        expected_records.update(brute_force_records(data))
    assert records == expected_records
    assert sorted(os.listdir(folder)) == sorted(f"f{i}.csv" for i in range(len(files)))
