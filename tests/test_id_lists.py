import glob
import os

from rollcall.plans import audit as A
from rollcall.sources.id_lists import number_lines, parse_id_lines, read_id_lines, write_id_list


def test_missing_id_files_are_ascending_on_disk(spark, sf001, scratch):
    got = A.find_missing_ids(spark, sf001, out_root=scratch)
    lines = []
    for file in sorted(glob.glob(f"{scratch}/non-existing_*/part-*")):
        with open(file) as fh:
            lines += fh.read().splitlines()
    ids = [int(x) for x in lines]
    assert ids == sorted(ids) and len(ids) == got.count()
    assert all(x == str(int(x)) for x in lines)


def test_line_numbers_survive_split_files(spark, scratch):
    # An id list written for the test, with blanks, signs, CR, a BOM and junk.
    lines = []
    for i in range(1, 4001):
        if i % 97 == 0:
            lines.append("")
        elif i % 89 == 0:
            lines.append(f" +{i}\r")
        elif i % 83 == 0:
            lines.append("﻿" + str(i))
        elif i % 79 == 0:
            lines.append(f"{i} {i + 1}")
        else:
            lines.append(str(i))
    folder = os.path.join(scratch, "lists")
    os.makedirs(folder)
    for name in ["a.txt", "b.txt"]:
        with open(os.path.join(folder, name), "w", newline="\n") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        read = read_id_lines(spark, folder)
        assert read.rdd.getNumPartitions() >= 1
        rows = read.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.source_file), {})[r.line_no] = r.line
    for name in ["a.txt", "b.txt"]:
        # The text reader ends a line at "\r\n" as at "\n", so the CR is not part of the line.
        assert by_file[name] == {i + 1: line.rstrip("\r") for i, line in enumerate(lines)}
    valid, bad = parse_id_lines(read)
    ids = {(os.path.basename(r.source_file), r.line_no): r.id for r in valid.collect()}
    assert ids[("a.txt", 89)] == 89 and ("a.txt", 83) not in ids and ("a.txt", 79) not in ids and ("a.txt", 97) not in ids
    reasons = {r.line_no: r.reason for r in bad.collect() if r.source_file.endswith("a.txt")}
    assert reasons[97] == "blank line" and reasons[83] == "byte-order mark" and reasons[79] == "not one integer"


def test_id_line_rules(spark):
    samples = ["007", "-5", "+12", " 42\t", "1.0", "null", "", "1234567890123456789", "12345678901234567", "3 4", "﻿9"]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(samples)], "source_file string, line_no bigint, line string")
    valid, bad = parse_id_lines(df)
    assert {r.line_no: r.id for r in valid.collect()} == {1: 7, 2: -5, 3: 12, 4: 42, 9: 12345678901234567}
    assert bad.count() == len(samples) - 5


def test_lines_ending_in_unicode_separators_are_quarantined(spark):
    made = [("f", i, line) for i, line in enumerate(["12", "12\u2028", "12\u0085", "12\r", "-7 "])]
    valid, bad = parse_id_lines(spark.createDataFrame(made, "source_file string, line_no bigint, line string"))
    assert sorted(r.id for r in valid.collect()) == [-7, 12, 12]
    assert sorted(r.line_no for r in bad.collect()) == [1, 2]


def test_lines_are_numbered_over_part_files(spark, scratch):
    ids = spark.range(5000).repartition(7)
    write_id_list(ids, f"{scratch}/ids")
    rows = number_lines(read_id_lines(spark, f"{scratch}/ids")).collect()
    assert sorted((r.line_no, int(r.line)) for r in rows) == [(i + 1, i) for i in range(5000)]
