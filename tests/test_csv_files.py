"""Delivered CSV files: line statistics and records bound by each file's header."""

from __future__ import annotations

import collections
import csv
import io
import os
import random

import pytest

from fixtures import HEADER, SAMPLE_CSV, SAMPLE_ROWS, write_files
from voltcensus.schema import COLUMNS, FIELDS
from voltcensus.sources import csv_files
from voltcensus.sources.csv_files import header_fields, line_counts, read_positional, read_records, scan_lines, scan_splits

BOM = "\ufeff"
REORDERED = "DOL Vehicle ID,VIN (1-10),Make,Model,Model Year,County,City,State,Postal Code,Electric Vehicle Type," \
    "Clean Alternative Fuel Vehicle (CAFV) Eligibility,Electric Range,Base MSRP,Legislative District," \
    "Vehicle Location,Electric Utility,2020 Census Tract"
LOWER = HEADER.replace(",City,", ",city,").replace("Model Year", "model year")
NO_UTILITY = HEADER.replace(",Electric Utility,", ",") + ",Review Status"


def _row(values: dict) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(values)
    return out.getvalue()


def _record(header: str, **values) -> str:
    names = next(csv.reader([header]))
    by_column = {h: values.get(c, "") for h, c, _ in FIELDS}
    by_column["Review Status"] = values.get("Review", "")
    return _row([by_column.get(n, "") for n in names])


# Made-up delivered files covering the dialect: quoted commas, doubled quotes,
# quoted line breaks (also a blank line inside quotes), blank lines, short and
# long rows, CRLF, a byte-order mark, header-only, reordered and renamed headers.
FILES = {
    "plain.csv": HEADER + "\n"
    + _record(HEADER, VIN="A1", City="Istdale", Electric_Utility='UTIL "X", INC', Model_Year="2020") + "\n"
    + _record(HEADER, VIN="A2", City="Lorvale", Electric_Utility="LINE ONE\nLINE TWO") + "\n"
    + "\n"
    + "A3,County,Short\n"
    + _record(HEADER, VIN="A4", City="Long") + ",extra,fields\n"
    + _record(HEADER, VIN="A5", Electric_Utility="BLANK\n\nINSIDE", City="Q") + "\n",
    "crlf_bom.csv": BOM + REORDERED + "\r\n"
    + _record(REORDERED, VIN="B1", City="Norby", DOL_Vehicle_ID="700300") + "\r\n"
    + "\r\n"
    + _record(REORDERED, VIN="B2", City="Norby", Electric_Utility="CR\r\nLF") + "\r\n",
    "header_only.csv": HEADER + "\n",
    "lower.csv": LOWER + "\n" + _record(LOWER, VIN="C1", City="ignored", Model_Year="ignored") + "\n",
    "review.csv": NO_UTILITY + "\n" + _record(NO_UTILITY, VIN="D1", City="Orton", Review="pending") + "\n",
}


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted field, character by character."""
    start, i = not inside, 0
    while i < len(line):
        if inside:
            if line[i] == '"' and line[i + 1 : i + 2] == '"':
                i += 1
            elif line[i] == '"':
                inside = False
        elif line[i] == '"' and start:
            inside = True
        start = not inside and line[i] == ","
        i += 1
    return inside


def brute_force_stats(data: bytes) -> dict:
    """Line statistics by a plain sequential scan of the bytes."""
    bom = data.startswith(b"\xef\xbb\xbf")
    text = data.decode("utf-8")
    if bom:
        text = text[1:]
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines.pop()
    inside, blank, continuation = False, 0, 0
    for i, line in enumerate(lines):
        if inside:
            continuation += 1
        elif i > 0 and line in ("", "\r"):
            blank += 1
        inside = ends_inside(line, inside)
    return {
        "lines": len(lines), "blank_lines": blank, "continuation_lines": continuation,
        "records": len(lines) - 1 - blank - continuation,
        "crlf": bool(lines) and all(l.endswith("\r") for l in lines), "bom": bom,
    }


def brute_force_records(data: bytes) -> list[tuple]:
    """Records bound by the file's own header, with Python's csv module."""
    text = data.decode("utf-8")
    if text.startswith(BOM):
        text = text[1:]
    text = text.replace("\r\n", "\n")
    rows = list(csv.reader(io.StringIO(text, newline="")))
    position = {name: i for i, name in enumerate(rows[0])}
    out = []
    for row in rows[1:]:
        if not row:
            continue
        out.append(tuple(
            (row[position[h]] if h in position and position[h] < len(row) else None) or None for h, _, _ in FIELDS
        ))
    return out


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("delivered"), FILES)


def test_line_statistics_match_a_sequential_scan(spark, delivered):
    got = {r["file_name"]: r.asDict() for r in scan_lines(spark, delivered).collect()}
    assert set(got) == set(FILES)
    for name, content in FILES.items():
        expected = brute_force_stats(content.encode("utf-8"))
        assert {k: got[name][k] for k in expected} == expected, name
        row = got[name]
        assert row["lines"] - 1 == row["records"] + row["blank_lines"] + row["continuation_lines"]
    assert got["crlf_bom.csv"]["header"] == REORDERED
    assert got["header_only.csv"]["records"] == 0 and got["header_only.csv"]["lines"] == 1


def test_records_bind_by_each_files_header(spark, delivered):
    records = read_records(spark, delivered)
    got = collections.Counter(tuple(r[c] for c in COLUMNS) for r in records.collect())
    expected = collections.Counter()
    for content in FILES.values():
        expected.update(brute_force_records(content.encode("utf-8")))
    # Spark reads empty fields as NULL; the brute force maps them the same way.
    assert got == expected
    by_vin = {r["VIN"]: r for r in records.collect()}
    assert by_vin["C1"]["City"] is None and by_vin["C1"]["Model_Year"] is None
    assert by_vin["D1"]["City"] == "Orton" and by_vin["D1"]["Electric_Utility"] is None
    assert by_vin["B1"]["DOL_Vehicle_ID"] == "700300" and by_vin["B1"]["City"] == "Norby"
    assert by_vin["B2"]["Electric_Utility"] == "CR\nLF"
    assert by_vin["A1"]["Electric_Utility"] == 'UTIL "X", INC'
    assert by_vin["A5"]["Electric_Utility"] == "BLANK\n\nINSIDE"
    assert by_vin["A3"]["City"] == "Short" and by_vin["A3"]["State"] is None


def test_many_splits_of_one_file_chain_quote_state(spark, tmp_path):
    rng = random.Random(7)
    lines = [HEADER]
    for i in range(400):
        utility = rng.choice(["PLAIN", 'QUOTED "NAME", INC', "TWO\nLINES", "BLANK\n\nLINE", ""])
        lines.append(_record(HEADER, VIN=f"V{i:04d}", City=rng.choice(["A", "B", ""]), Electric_Utility=utility))
        if rng.random() < 0.05:
            lines.append("")
    content = "\n".join(lines) + "\n"
    folder = write_files(tmp_path / "big", {"big.csv": content})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = scan_lines(spark, folder).first().asDict()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = brute_force_stats(content.encode("utf-8"))
    assert {k: got[k] for k in expected} == expected
    assert got["records"] == 400


def test_positional_read_ignores_header_names(spark, delivered):
    # The reordered header puts DOL Vehicle ID first; a positional read ignores that.
    records = read_positional(spark, os.path.join(delivered, "crlf_bom.csv")).collect()
    assert [r["VIN"] for r in records] == ["700300", None]
    assert [r["County"] for r in records] == ["B1", "B2"]


def test_header_fields_parse_quoted_names():
    assert header_fields('a,"b,c",d') == ["a", "b,c", "d"]


def test_sample_file_reads_every_record(spark, tmp_path):
    folder = write_files(tmp_path / "sample", {"sample.csv": SAMPLE_CSV})
    records = read_records(spark, folder).collect()
    assert sorted(r["VIN"] for r in records) == sorted(row.split(",")[0] for row in SAMPLE_ROWS)


def test_single_line_records_split_across_tasks(spark, tmp_path):
    # Made-up file with quoted commas and doubled quotes but no quoted line breaks.
    rows = [_record(HEADER, VIN=f"S{i:04d}", City=f"C{i % 7}", Electric_Utility='A "B", C') for i in range(300)]
    content = BOM + HEADER + "\r\n" + "\r\n".join(rows) + "\r\n\r\n"
    folder = write_files(tmp_path / "single", {"single.csv": content})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert scan_lines(spark, folder).first()["continuation_lines"] == 0
        records = read_records(spark, folder)
        assert records.rdd.getNumPartitions() > 1
        got = collections.Counter(tuple(r[c] for c in COLUMNS) for r in records.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == collections.Counter(brute_force_records(content.encode("utf-8")))


def test_duplicate_header_last_wins_and_zero_byte_file_adds_nothing(spark, tmp_path):
    # Made-up file whose header names City twice.
    header = HEADER + ",City"
    content = header + "\n" + _record(HEADER, VIN="E1", City="first") + ",second\n"
    folder = write_files(tmp_path / "dups", {"dup.csv": content, "zero.csv": b""})
    records = read_records(spark, folder).collect()
    assert [(r["VIN"], r["City"]) for r in records] == [("E1", "second")]
    assert {r["file_name"] for r in scan_lines(spark, folder).collect()} == {"dup.csv"}


def test_file_names_with_spaces(spark, tmp_path):
    folder = write_files(tmp_path / "names", {"drop file 1.csv": SAMPLE_CSV, "a+b%41.csv": SAMPLE_CSV})
    stats = {r["file_name"]: r["records"] for r in scan_lines(spark, folder).collect()}
    assert stats == {"drop file 1.csv": 5, "a+b%41.csv": 5}
    assert read_records(spark, folder).count() == 10


def test_invalid_utf8_is_replaced_not_fatal(spark, tmp_path):
    # Made-up file with deliberately corrupted bytes in two fields.
    data = b"VIN (1-10),County,City\n" + b'V1,C\xff\xfeX,"Q"""\n' + b"V2,\xc3,City\n"
    folder = write_files(tmp_path / "bad", {"bad.csv": data})
    stats = scan_lines(spark, folder).first()
    assert (stats["lines"], stats["records"]) == (3, 2)
    got = sorted((r["VIN"], r["County"], r["City"]) for r in read_records(spark, folder).collect())
    assert got == [("V1", "C��X", 'Q"'), ("V2", "�", "City")]


def test_lines_of_only_spaces_are_records(spark, tmp_path):
    # Made-up one-column file whose records are a space and a tab.
    content = "VIN (1-10)\n \n\t\nV1\n\n"
    folder = write_files(tmp_path / "spaces", {"spaces.csv": content})
    stats = scan_lines(spark, folder).first()
    assert (stats["records"], stats["blank_lines"]) == (3, 1)
    got = sorted(r["VIN"] for r in read_records(spark, folder).collect())
    assert got == sorted(r[0] for r in brute_force_records(content.encode("utf-8")))


def test_quoted_line_breaks_do_not_keep_a_file_in_one_task(spark, tmp_path):
    # Made-up file with one quoted line break, a quoted CR, mixed line ends and quotes inside unquoted fields.
    rows = [_record(HEADER, VIN=f"S{i:04d}", Electric_Utility="LINE\nBREAK" if i == 9 else "PLAIN") for i in range(300)]
    rows[4] = _record(HEADER, VIN="CR", Electric_Utility="X").replace(",X,", ',"PACIFI\rCORP",')
    rows[5] = _record(HEADER, VIN="INCH", Electric_Utility="X").replace(",X,", ',PACIFIC 6" CORP,')
    content = HEADER + "\n" + "".join(row + ("\r\n" if i % 3 else "\n") for i, row in enumerate(rows))
    folder = write_files(tmp_path / "mixed", {"mixed.csv": content})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for records in (read_records(spark, folder), read_positional(spark, folder)):
            assert records.rdd.getNumPartitions() > 2
            got = records.collect()
            assert len(got) == 300 == scan_lines(spark, folder).first()["records"]
            by_vin = {r["VIN"]: r for r in got}
            assert by_vin["CR"]["Electric_Utility"] == "PACIFI\rCORP"
            assert by_vin["INCH"]["Electric_Utility"] == 'PACIFIC 6" CORP'
            assert by_vin["S0009"]["Electric_Utility"] == "LINE\nBREAK"
            assert not any((r["Census_Tract"] or "").endswith("\r") for r in got)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_file_names_are_read_literally(spark, tmp_path):
    folder = write_files(tmp_path / "brackets", {
        "drop [1].csv": HEADER + "\n" + _record(HEADER, VIN="bracket") + "\n",
        "drop 1.csv": HEADER + "\n" + _record(HEADER, VIN="plain") + "\n",
    })
    assert sorted(r["VIN"] for r in read_records(spark, folder).collect()) == ["bracket", "plain"]
    one = read_records(spark, os.path.join(folder, "drop [1].csv")).collect()
    assert [r["VIN"] for r in one] == ["bracket"]
    assert read_records(spark, os.path.join(folder, "drop*.csv")).count() == 2


def test_settings_may_change_between_the_passes(spark, tmp_path):
    rows = [_record(HEADER, VIN=f"V{i:03d}", Electric_Utility="TWO\nLINES" if i % 3 else "ONE") for i in range(300)]
    folder = write_files(tmp_path / "cut", {"cut.csv": HEADER + "\n" + "\n".join(rows) + "\n"})
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.minPartitionNum"]
    previous = {name: spark.conf.get(name, None) for name in names}
    try:
        spark.conf.set(names[0], "4096")
        splits = scan_splits(spark, folder)
        for size, cores in [("2048", "1"), ("1m", "50")]:
            spark.conf.set(names[0], size)
            spark.conf.set(names[1], cores)
            records = read_records(spark, folder, splits=splits).collect()
            assert sorted(r["VIN"] for r in records) == [f"V{i:03d}" for i in range(300)]
            assert {r["Electric_Utility"] for r in records} == {"TWO\nLINES", "ONE"}
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_file_that_grew_since_the_scan_fails_loudly(spark, tmp_path):
    content = HEADER + "\n" + (_record(HEADER, VIN="V") + "\n") * 300
    folder = write_files(tmp_path / "grown", {"grown.csv": content})
    splits = scan_splits(spark, folder)
    write_files(folder, {"grown.csv": content * 2})
    with pytest.raises(Exception, match="split otherwise"):
        read_records(spark, folder, splits=splits).count()


@pytest.mark.parametrize("size", ["300", "1m"])
def test_invalid_bytes_leave_records_whole(spark, tmp_path, size):
    # Made-up records with a byte of another encoding beside quotes, commas and line breaks.
    texts = ['CAF\ue000 "X", INC', "TWO\n\ue000LINES", "\ue000\n", '"\ue000"', ",\ue000,", "\ue000"]
    rows = [_record(HEADER, VIN=f"V{i:03d}", City="x\ue000", Electric_Utility=texts[i % 6]) for i in range(60)]
    intact = HEADER + "\n" + "\n".join(rows) + "\n"
    folder = write_files(tmp_path / "latin", {"latin.csv": intact.encode().replace("\ue000".encode(), b"\xe9")})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        expected = collections.Counter(brute_force_records(intact.replace("\ue000", "\ufffd").encode()))
        for read in (read_records, read_positional):
            assert collections.Counter(tuple(r[c] for c in COLUMNS) for r in read(spark, folder).collect()) == expected
        stats = scan_lines(spark, folder).first().asDict()
        assert {k: stats[k] for k in ("records", "bom")} == {"records": 60, "bom": False}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_a_quote_that_never_closes_names_its_file(spark, tmp_path, monkeypatch):
    # Made-up file in which one quote is never closed.
    content = HEADER + "\n" + 'V1,"open\n' + "V2,County,City\n" * 2000
    folder = write_files(tmp_path / "open", {"open.csv": content, "fine.csv": SAMPLE_CSV})
    monkeypatch.setattr(csv_files, "LONGEST_FIELD_BYTES", 10_000)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        with pytest.raises(ValueError, match="open.csv.*may never close"):
            read_records(spark, folder)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_lines_are_counted_without_python(spark, delivered, capsys):
    counts = line_counts(spark, delivered)
    got = {r["file_path"].rpartition("/")[2]: r["lines"] for r in counts.collect()}
    assert got == {name: brute_force_stats(text.encode())["lines"] for name, text in FILES.items()}
    counts.explain()
    assert "Arrow" not in capsys.readouterr().out


def test_filters_on_parsed_columns_do_not_parse_records_again(spark, tmp_path):
    from voltcensus.functions.conform import type_records

    source = write_files(tmp_path / "drop", {"all.csv": SAMPLE_CSV})
    rows = type_records(read_records(spark, source)).where("DOL_Vehicle_ID is not null")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
    assert rows.count() == 4
