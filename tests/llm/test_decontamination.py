"""Benchmark passages against a plain search of every window in every text."""

import glob
import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from slotplan.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(x.lower() if "A" <= x <= "Z" else x for x in text or ""))


def plain(text, items, width):
    """Words of ``text`` inside a window of any item, and those items."""
    own, hit, found = split(text), set(), set()
    for item_id, item in items:
        words = split(item)
        n = min(width, len(words))
        for window in {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else ():
            for at in range(len(own) - n + 1):
                if tuple(own[at:at + n]) == window:
                    hit.update(range(at, at + n))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_passages_match_a_plain_search(spark, scratch):
    random.seed(8)
    few = lambda n: " ".join(random.choices(["a", "B", "é", "c1", "日本"], k=n))
    items = [(i, few(random.randint(0, 9))) for i in range(25)] + [(3, "a B"), (None, "a"), (90, None), (91, "!?"), (92, "q w e r t y")]
    # Made-up texts: missing, empty, with odd gaps, and items split over two neighbouring texts.
    texts = [None, "", "...", "a", "q w e", "r t y", "Q-w,e\n\nr\tt  y!", *(few(random.randint(1, 60)) for _ in range(60))]
    docs = spark.createDataFrame([*enumerate(texts), (6, texts[6]), (None, "a b")], "doc_id long, text string").selectExpr("*", "7 as places")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    decontamination.write_index(docs, f"{scratch}/index")
    known = [x for x in items if x[0] is not None]
    for width in (1, 3, 5):
        rows = decontamination.find_passages(spark, f"{scratch}/index", benchmark, width).collect()
        assert len(rows) == len(texts) + 2
        for row in rows:
            want = plain("a b" if row.doc_id is None else texts[row.doc_id], known, width)
            assert (row.n_words, row.n_hit, sorted({x.item_id for x in row.passages})) == want
    decontamination.write_index(docs.limit(0), f"{scratch}/none")
    assert decontamination.find_passages(spark, f"{scratch}/none", benchmark).count() == 0
    assert decontamination.find_passages(spark, f"{scratch}/index", benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_blocks_of_items_give_the_same(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i, f"start {i} one two three {i % 5} end") for i in range(30)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"one two three {i} end") for i in range(5)], "item_id long, text string")
    decontamination.write_index(docs, f"{scratch}/index")
    whole = sorted(decontamination.find_passages(spark, f"{scratch}/index", items, 4).collect())
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 40)
    assert sorted(decontamination.find_passages(spark, f"{scratch}/index", items, 4).collect()) == whole
    assert {(x.passages[0].item_id, x.passages[0].first, x.passages[0].words) for x in whole if x.doc_id == 7} == {("2", 2, 5)}


def test_words_nearby(spark, scratch):
    texts = ["the quick brown fox jumps", "the very quick brown fox jumps", "quick the brown fox jumps", "the quick brown", "fox jumps",
             "the quick one two three brown fox jumps"]
    decontamination.write_index(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{scratch}/index")
    items = spark.createDataFrame([("x", "The quick brown fox jumps")], "item_id string, text string")
    near = lambda slack: {row.doc_id for row in decontamination.find_passages(
        spark, f"{scratch}/index", items, 5, slack).where("n_hit > 0").collect()}
    assert (near(0), near(1), near(3)) == ({0}, {0, 1, 2}, {0, 1, 2, 5})
    with pytest.raises(ValueError):
        near(600)


def test_registered_columns(spark, small):
    read = lambda name: [tuple(x) for x in spark.read.parquet(f"{small}/{name}.parquet").select(
        "doc_id" if name == "documents" else "item_id", "text").collect()]
    benchmark, texts = read("benchmark"), dict(read("documents"))
    rows = decontamination.contaminated_documents(spark, small)
    assert rows.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    rows = rows.collect()
    assert any(row.contaminated for row in rows)
    for row in rows:
        n, hit, items = plain(texts[row.doc_id], benchmark, 10) if row.doc_id % 10 == 0 or row.contaminated else (None,) * 3
        if n is not None:
            assert tuple(row)[1:] == (n, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0)


def test_tasks_hold_few_segments_at_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(decontamination, "SEGMENT_BYTES", 10)
    docs = spark.createDataFrame([(i, f"words of text {i}") for i in range(50)], "doc_id long, text string").coalesce(1)
    decontamination.write_index(docs, f"{scratch}/index")
    files = [pq.ParquetFile(file).metadata for file in glob.glob(f"{scratch}/index/*.parquet")]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert sum(groups) == 50 and max(groups) <= decontamination.SEGMENTS_AT_ONCE
