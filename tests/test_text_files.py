"""Papers and links from text files."""

import os
import random

import pytest

from citelink.sources import ingest, readers, records, schemas, writers

COLUMNS = ["paper_id", "title", "abstract", "authors", "year"]


@pytest.fixture()
def small_splits(spark):
    """Cut files every few bytes."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("size", [40, 700, 1 << 27])
def test_any_text_reads_back_whatever_the_splits(spark, scratch, small_splits, size):
    pick = random.Random(3)
    signs = ['"', ",", "\n", "\r", "\r\n", "\\", "\t", " ", "a", "é", "漢", "#", " ", "\x00", '""', "null"]
    text = lambda: pick.choice([None, "", "".join(pick.choices(signs, k=pick.randrange(12)))])
    rows = [(i, text(), text(), text(), pick.choice([None, -3, 1999])) for i in range(60)]
    writers.write_papers(spark.createDataFrame(rows, schemas.PAPERS).repartition(2), f"{scratch}/papers")
    small_splits(size)
    found, broken = readers.read_papers(spark, f"{scratch}/papers")
    assert broken.collect() == []
    assert sorted(map(tuple, found.collect())) == rows


def test_records_that_do_not_fit_go_to_quarantine(spark, scratch, small_splits):
    lines = ["paper_id,title,abstract,authors,year", '1,"a\nb",x,y,2000', "2,too,few,fields", "3,one,too,many,2000,fields", "x4,no,number,here,2000",
             "5,no,year,here,MM", "", ",null id,x,y,2000", "99999999999999999999,too,large,id,2000", "6,last,x,,"]
    with open(f"{scratch}/papers.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    small_splits(20)
    loaded = ingest.load_papers_file(spark, f"{scratch}/papers.csv", f"{scratch}/out")
    assert sorted(map(tuple, loaded.valid.collect())) == [(1, "a\nb", "x", "y", 2000), (6, "last", "x", "Unknown Authors", None)]
    assert sorted(r.record for r in loaded.quarantine.collect()) == sorted(lines[i] for i in (2, 3, 4, 5, 8))


def test_text_is_split_once(spark, scratch):
    path = f"{scratch}/once.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write("paper_id,title,abstract,authors,year\n1,a,b,c,2000\nodd\n")
    found, broken = readers.read_papers(spark, path)
    os.remove(path)  # both results are stored, so nothing reads the file again
    assert [tuple(r) for r in found.collect()] == [(1, "a", "b", "c", 2000)]
    assert [r.record for r in broken.collect()] == ["odd"]


def test_records_without_a_header_and_an_empty_file(spark, scratch):
    for name, text in (("a", "1,x\n2,y\n"), ("b", ""), ("c", "only,header\n")):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    read = lambda name, header: sorted(r.record for r in records.read_records(spark, f"{scratch}/{name}", header).collect())
    assert (read("a", False), read("b", False), read("c", True)) == (["1,x", "2,y"], [], [])


def test_edge_files(spark, scratch):
    big = 2**62
    files = {"pairs": ["Source Target Edge", "1 2 1", "1 2 1", "2 1 0", "3 3 1", "4 5 ", "4 5 10", f"{big} 1 1", "x 1 1", "7", ""],
             "cites": ["# from to", "1\t2", "2   1", " 3 \t 3 ", "1 2 extra", "#4 5", "4.5 6", f"{big} {big}", "99999999999999999999 1"]}
    for name, lines in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    loaded = ingest.load_edge_files(spark, f"{scratch}/pairs", f"{scratch}/cites", f"{scratch}/out")
    assert sorted(map(tuple, loaded.valid.collect())) == sorted(
        [("training", 1, 2), ("training", 1, 2), ("training", 3, 3), ("training", big, 1),
         ("citations", 1, 2), ("citations", 2, 1), ("citations", 3, 3), ("citations", 1, 2), ("citations", big, big)])
    assert sorted((r.origin, r.value) for r in loaded.quarantine.collect()) == sorted(
        [("training", "x 1 1"), ("training", "7"), ("training", ""), ("citations", "4.5 6"), ("citations", "99999999999999999999 1")])
    written = [line for name in os.listdir(f"{scratch}/out/training_edges") if name.endswith(".csv") for line in open(f"{scratch}/out/training_edges/{name}")]
    assert sorted(written) == sorted(["1 2\n", "1 2\n", "3 3\n", f"{big} 1\n"])
