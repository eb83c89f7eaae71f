"""Fill-in-the-middle examples against cuts made by hand, on small odd rows."""

import hashlib

from slotplan.llm import infilling

# Made-up texts: missing, empty, with marks, line ends, letters of several bytes, and one very long.
TEXTS = [None, "", "a", "one\ntwo\r\n", "Grüße, 日本語 🎉", "has <S> inside", "<P", "$1\\2 {x}", *(f"text {i} " * i for i in range(80)),
         "né " * 200_000]


def by_hand(doc_id, text):
    text = text or ""
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_match_cuts_by_hand_and_give_back_the_text(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")], "doc_id long, text string").selectExpr(
        "*", "1 as output", "2 as form")
    examples = infilling.infill(docs)
    rows = examples.withColumn("back", infilling.restored(examples.output, examples.form)).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        assert tuple(row)[1:6] == by_hand(row.doc_id, text)
        assert row.back == (text or "")
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    assert infilling.infill(docs.limit(0)).count() == 0


def test_cuts_fall_between_other_units(spark):
    docs = spark.createDataFrame([(i, f"a{i} b  c\n") for i in range(40)] + [(99, " starts with a blank")], "doc_id long, text string")
    rows = infilling.infill(docs, unit=r"\S+\s*", plain_percent=0).collect()
    for row in rows[:-1]:
        text = f"a{row.doc_id} b  c\n"
        borders = {0, len(text) - 5, len(text) - 2, len(text)}
        assert row.n_units == 3 and {row.prefix_chars, row.prefix_chars + row.middle_chars} <= borders
    assert (rows[-1].n_units, rows[-1].form, rows[-1].output) == (None, "plain", " starts with a blank")


def test_registered_columns(spark, small):
    rows = infilling.infilled_documents(spark, small)
    assert rows.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in rows.collect():
        *head, output = by_hand(row.doc_id, texts[row.doc_id])
        assert tuple(row)[1:] == (*head, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, texts[row.doc_id] or "")))
