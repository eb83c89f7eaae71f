"""Where the packer puts pieces, and which terms the lexicon holds, against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from slotplan.llm import fingerprints
from slotplan.llm.packing import Packer


def test_pieces_go_where_squares_stay_smallest():
    draw, length = random.Random(5), 24
    packer, squares = Packer(length), lambda levels: sum(n * n for n in levels.values())
    for piece in range(3000):
        size = draw.choice([draw.randint(1, length), 3, 7])
        before = Counter({level: int(n) for level, n in enumerate(packer.levels) if n})
        choices = []
        for level in [0, *before]:
            if level + size <= length:
                after = before - Counter([level])
                after.update([level + size] if level + size < length else [])
                choices.append(squares(after))
        full = packer.place(size, (piece, size))
        assert full is None or sum(n for _, n in full) == length
        assert squares(Counter({level: int(n) for level, n in enumerate(packer.levels) if n})) == min(choices)


def test_open_windows_that_fill_each_other_are_joined():
    packer, sizes = Packer(10), {}
    for piece, size in enumerate([6, 6, 6, 7, 7, 8, 9, 9]):
        sizes[piece] = size
        packer.place(size, piece)
    for level in (5, 5, 5, 4, 1, 3):  # opened directly, as place() would fill others with them
        piece = len(sizes)
        sizes[piece] = level
        packer.open[level].append([piece])
    joined = list(packer.pairs())
    assert sorted(tuple(sorted(sizes[piece] for piece in window)) for window in joined) == [(1, 9), (3, 7), (4, 6), (5, 5)]
    left = list(packer.rest())
    assert sorted(left + [piece for window in joined for piece in window]) == sorted(sizes)


def test_lexicon_counts_each_term_by_itself(spark):
    """Long texts of made-up words: most are rare, and many rare ones share a slot."""
    draw = random.Random(3)
    texts = [" ".join(f"R{draw.randrange(10**9)}" for _ in range(3000)) + "".join(f" Mid{i}" for i in range(40) if draw.random() < 0.05)
             + " all" for _ in range(400)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, None, ""])], "doc_id long, text string")
    least, most = 0.006, 0.1
    found = Counter(word for text in texts for word in set(re.findall(r"[a-z0-9]+", text.lower())))
    wanted = {xxhash.xxh64(word.encode(), seed=42).intdigest() % (1 << fingerprints.SLOT_BITS)
              for word, n in found.items() if least * 402 <= n <= most * 402}
    assert len(wanted) > 30
    bits = spark.range(1).select(fingerprints.lexicon(docs, least, most).alias("bits")).first().bits
    assert {64 * place + bit for place, own in enumerate(bits) for bit in range(64) if own >> bit & 1} == wanted
