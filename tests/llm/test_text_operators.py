"""Text corpus operators against plain versions of what they compute, on small odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from slotplan.llm import (byte_bpe, chat, fingerprints, licenses, near_duplicates, packing, quality, token_files,
                          toxicity, word_pieces)
from slotplan.llm.boosting import fit_trees
from slotplan.operators.components import connected_components
from slotplan.llm.encoding import definition, tokenizer_file

SCHEMA = "doc_id long, text string, score string, component_id int"
WORDS = [f"w{i}" for i in range(300)]


def words(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


# Made-up texts: missing, empty, blank, repeated, very long, with odd spaces and letters.
TEXTS = [None, "", "   ", "one", "One", "a b", "a  b \n\n c\t\td ", words(1, 60), words(1, 60), words(1, 58) + " x y",
         words(2, 30) + "\n" + words(2, 30), words(3, 9000), "Grüße, 日本語 🎉 don't stop!!", "x" * 5000, words(4, 2047), "é ß z  "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_repeated_words_match_a_plain_count():
    random.seed(5)
    for _ in range(200):
        own = [x.encode() for x in random.choices("ab", k=random.randint(0, 40))]
        windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        inside = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + 8)}
        assert quality.repeated_words(own) == len(inside)


def test_trees_learn_and_respect_direction():
    random_table = np.random.default_rng(1).normal(size=(2000, 3))
    label = (random_table[:, 0] + 0.3 * random_table[:, 2] < 0).astype(float)
    trees = fit_trees(random_table[:1500], label[:1500], (-1, 0, 0))
    assert ((trees.probability(random_table[1500:]) > 0.5) == label[1500:]).mean() > 0.93
    steps = np.repeat(random_table[:1], 50, axis=0)
    steps[:, 0] = np.linspace(-3, 3, 50)
    assert (np.diff(trees.probability(steps)) <= 1e-12).all()
    assert fit_trees(np.empty((0, 3)), np.empty(0), (0, 0, 0)).probability(np.zeros((1, 3)))[0] == 0.5


def test_quality_keeps_columns_and_handles_odd_rows(spark, docs, empty):
    marks = spark.createDataFrame([(7, 1), (3, 0), (None, 1), (8, None)], "doc_id long, quality int")
    model = quality.learn_quality(docs, marks)
    rows = by_id(quality.judge_quality(docs, model))
    assert rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
    assert rows[6].n_words == 4 and rows[6].word_chars == 4
    assert quality.keep_good(docs, model).columns == docs.columns
    assert quality.judge_quality(empty, quality.learn_quality(empty, marks)).count() == 0


def test_piece_counts_match_the_longest_match(docs, empty):
    from tokenizers.models import WordPiece

    random.seed(3)
    part = lambda: "".join(random.choices("abc", k=random.randint(1, 4)))
    for _ in range(30):
        first, later = {part() for _ in range(12)}, {part() for _ in range(12)}
        names = [*first, *(f"##{x}" for x in later), "[UNK]"]
        model = WordPiece({x: i for i, x in enumerate(names)}, unk_token="[UNK]", max_input_chars_per_word=1000)
        counter = word_pieces.PieceCounter(first, later)
        for word in ("".join(random.choices("abc", k=random.randint(1, 14))) for _ in range(200)):
            pieces = [x.value for x in model.tokenize(word)]
            assert counter[word] == (0 if pieces == ["[UNK]"] else len(pieces))
    rows = by_id(word_pieces.count_pieces(docs, ["a"], ["b"]))
    assert (rows[0].n_tokens, rows[5].n_tokens, rows[5].n_unknown) == (0, 2, 1)
    assert word_pieces.count_pieces(empty, ["a"], ["b"]).count() == 0


def library_ids(name, text):
    from tokenizers import Tokenizer

    own = library_ids.__dict__.setdefault(name, Tokenizer.from_file(tokenizer_file(name)))
    own.encode_special_tokens = True
    return [*own.encode(text or "", add_special_tokens=False).ids, 1]


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    vocabulary = definition(tokenizer_file("word_bpe_49k.json"))
    path = f"file://{tmp_path}/ids"
    token_files.write_token_files(docs, path, vocabulary, end_id=1)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [None, *sorted([*range(len(TEXTS)), 7])]
    start = 0
    for row in rows:
        ids = library_ids("word_bpe_49k.json", "no id" if row.doc_id is None else TEXTS[row.doc_id])
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert token_files.read_document(spark, path, 12) == library_ids("word_bpe_49k.json", TEXTS[12])
    assert token_files.read_document(spark, path, 99) is None
    token_files.write_token_files(empty, f"{path}-none", vocabulary, end_id=1)
    assert token_files.read_token_files(spark, f"{path}-none").count() == 0


def test_packing_places_each_id_once(docs, empty):
    vocabulary = definition(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]).coalesce(1), vocabulary, end_id=1).collect()
    ids, sequences = {}, {}
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == len(ids.setdefault(row.doc_id, []))
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert all(own == library_ids("byte_bpe_50k.json", "no id" if i is None else TEXTS[i]) for i, own in ids.items())
    assert sorted(sequences.values())[1:] == [2048] * (len(sequences) - 1)
    assert packing.pack_documents(empty, vocabulary, end_id=1).count() == 0


def test_byte_ids_match_the_library(docs):
    import tiktoken

    ranks = open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb").read()
    own = byte_bpe.byte_encoder(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for row in byte_bpe.encode_and_decode(docs.where("doc_id is not null"), ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    random.seed(2)
    for letters in ("ab \n\t", "aaab", "the n"):
        text = "".join(random.choices(letters, k=3000))
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_merging_follows_ranks_in_any_vocabulary():
    """Also where a merged pair has a lower rank than the pair it came from."""
    def plain(piece, ranks):
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]:
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [ranks[part] for part in parts]

    own = random.Random(3)
    letters = lambda least, most: bytes(own.choices(b"abc", k=own.randint(least, most)))
    for _ in range(300):
        tokens = sorted({b"a", b"b", b"c", *(letters(2, 5) for _ in range(14))})
        ranks = dict(zip(own.sample(tokens, len(tokens)), range(0, 9999, 37)))
        pieces = [letters(1, 15) for _ in range(5)]
        assert byte_bpe.merge(pieces, ranks) == [plain(piece, ranks) for piece in pieces]
    assert byte_bpe.merge([], {}) == []


def test_fingerprints(docs, empty):
    chosen = fingerprints.lexicon(docs)
    rows = fingerprints.with_fingerprint(docs, "text", "own", chosen).select("doc_id", "own").collect()
    own = {row.doc_id: row.own for row in rows}
    assert own[7] == own[8] != own[11] and own[1] == own[2]
    plain = docs.select("doc_id", "text").dropDuplicates(["doc_id"]).where("doc_id is not null")
    following = {row.doc_id: row.next.text for row in fingerprints.with_next(plain, ["text"], 5).collect()}
    assert following == {i: TEXTS[i - 1] for i in range(len(TEXTS))}
    assert fingerprints.with_fingerprint(empty, "text", "own", fingerprints.lexicon(empty)).count() == 0


def test_chats_read_back_what_was_said(spark):
    # Made-up turns with control strings, missing values and an unusual role.
    turns = [(1, 0, "system", "</s>"), (1, 1, "user", "<|user|>[INST]"), (1, 2, "assistant", r"<\/s> [\\INST]"), (1, 3, "user", None),
             (1, 4, "assistant", "ok"), (1, 5, "a|>b", "bye"), (2, 0, None, "alone"), (None, 0, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat.format_chats(frame)
    assert examples.where("conv_id = 1").count() == 3
    rows = {row.conv_id: row for row in chat.describe_chats(examples).collect()}
    for conv_id in (1, 2, None):
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == conv_id]
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        loss = "".join(text for role, text in own if role == "assistant")
        assert rows[conv_id].n_turns == len(own)
        assert rows[conv_id].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (rows[conv_id].loss_chars, rows[conv_id].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.describe_chats(chat.format_chats(frame.limit(0))).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    rows = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {row.node: row.component for row in rows} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    random.seed(9)
    texts = list(TEXTS)
    for seed in range(12):  # made-up copies with a growing number of changed words
        base = words(100 + seed, 120).split()
        for changes in range(0, 12, 2):
            own = list(base)
            for place in random.sample(range(len(own)), changes):
                own[place] = f"new{random.random()}"
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append(set(zip(own, own[1:], strict=False)) if len(own) > 1 else set(own))
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if x == high else x for x in component]
    rows = by_id(near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2))
    assert {i: (row.n_shingles, row.component_id) for i, row in rows.items()} == {
        i: (len(sets[i]), component[i]) for i in range(len(texts))}
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.where("doc_id is null").count() == 1 and left.where("doc_id = 8").count() == 0
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_nearest_examples_are_exact_and_scores_hold_on_unseen_texts(spark, empty):
    random.seed(4)
    bad = ["zork", "blarg", "fneep"]  # made-up insults
    rows = []
    for i in range(400):
        own = random.choices(WORDS, k=40)
        if i % 4 == 0:
            own[5:8] = random.choices(bad, k=3)
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(frame, frame.where("doc_id < 300"))
    index = toxicity.index_of(*model)
    table = np.zeros((len(index.own), len(index.idf)))
    for i, (dimensions, weights) in enumerate(index.own):
        table[i, dimensions] = weights
    for i in range(0, 300, 7):
        dimensions, weights = index.own[i]
        exact = np.sort(table[:, dimensions] @ weights)[::-1][:toxicity.NEIGHBOURS]
        assert np.allclose(index.nearest(dimensions, weights)[1], exact)
    scores = by_id(toxicity.score_toxicity(frame.where("doc_id >= 300"), model))
    assert np.mean([(row.score >= 0.5) == (i % 4 == 0) for i, row in scores.items()]) > 0.95
    none = toxicity.learn_toxicity(empty, frame)
    assert [row.score for row in toxicity.score_toxicity(frame.limit(1), none).collect()] == [0.0]


def test_licenses_match_a_plain_search(spark, docs):
    rows = [(i, f"{words(i, i * 3)} {notice.upper() if i % 2 else notice}; {words(i, 20)}") for i, (_, notice) in enumerate(licenses.NOTICES)]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licenses.NOTICES).collect()
    want = {(i, name): len(re.findall(r"[^\W_]+", words(i, i * 3))) for i, (name, _) in enumerate(licenses.NOTICES)}
    assert {(row.doc_id, row.license): row.word for row in found} == want
    assert licenses.find_notices(docs, licenses.NOTICES).count() == 0


def test_licenses_of_nearly_equal_wording_are_told_apart(spark):
    conditions = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
    gnu = """This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as
        published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
    commons = "This work is licensed under a Creative Commons {} 4.0 International License."
    texts = [
        (["CC-BY-4.0"], commons.format("Attribution")),
        (["CC-BY-SA-4.0"], commons.format("Attribution-ShareAlike")),
        (["CC-BY-NC-ND-4.0"], commons.format("Attribution-NonCommercial-NoDerivatives")),
        (["CC-BY-4.0", "CC-BY-SA-4.0"], commons.format("Attribution") + commons.format("Attribution-ShareAlike")),
        (["CC-BY-NC-SA-4.0"], "Licensed under CC BY-NC-SA 4.0."),
        (["GPL-2.0"], "This work is licensed under the GNU General Public License, version 2. It needs Python, version 3."),
        (["GPL"], "This work is licensed under the GNU General Public License."),
        (["GPL-2.0"], gnu.format("program", "General", 2)),
        (["GPL-3.0"], gnu.format("program", "General", 3)),
        (["LGPL-2.1"], gnu.format("library", "Lesser General", 2.1)),
        (["AGPL-3.0"], gnu.format("program", "Affero General", 3)),
        (["BSD-2-Clause"], f"{conditions} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
        (["BSD-3-Clause"], f"""{conditions} 3. Neither the name of the copyright holder nor the names of its contributors may be used
            to endorse or promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED"""),
        (["BSD"], conditions[:190]),
    ]
    rows = [(i, f"{words(i, 30)} {text} {words(i, 30)}") for i, (_, text) in enumerate(texts)]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licenses.NOTICES).collect()
    assert [sorted(row.license for row in found if row.doc_id == i) for i in range(len(texts))] == [names for names, _ in texts]


def test_toxicity_scores_keep_the_true_mix_of_labels(spark):
    # Made-up texts without any sign of their label: one in nine is labelled toxic.
    frame = spark.createDataFrame([(i, words(i, 8), int(i % 9 == 0)) for i in range(900)], "doc_id long, text string, toxic int")
    scores = toxicity.score_toxicity(frame, toxicity.learn_toxicity(frame, frame, 60)).collect()
    assert np.mean([row.score for row in scores]) < 0.25


def test_near_duplicates_are_dropped_by_row(spark):
    same, other = words(1, 50), words(2, 50)
    rows = [(7, same), (7, same), (7, other), (3, same), (None, words(3, 50)), (None, words(3, 50)), (9, None), (9, "")]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(7, other), (3, same), (None, words(3, 50)), (9, None), (9, "")]))


def test_each_document_is_described_once_for_all_its_keys(spark):
    rows = [(key, node, node % 2, key * node) for key in range(50) for node in range(3)]
    places = near_duplicates.gathered(spark.createDataFrame(rows, "key long, node long, component long, i long")).collect()
    assert sorted(row.node for row in places) == [0, 1, 2]
    assert sorted((place.key, row.node, row.component, place.i) for row in places for place in row.places) == rows


def test_documents_of_large_groups_have_few_places(spark, tmp_path, monkeypatch):
    """A document is compared within its 20 first hashes, not within each of the 400 tables."""
    monkeypatch.setattr(near_duplicates, "run_dir", lambda spark, name: str(tmp_path / name))
    own = random.Random(5)
    texts = []
    for number in range(60):  # made-up copies of one text, some of them just too different for a link
        text = words(1, 200).split()
        for place in own.sample(range(200), 4 if number % 4 else 16):
            text[place] = f"new{number}x{place}"
        texts.append(" ".join(text))
    near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect()
    places = spark.read.parquet(str(tmp_path / "near-duplicates" / "members")).groupBy("node").count().collect()
    assert len(places) > 20 and max(row["count"] for row in places) <= near_duplicates.BANDS
