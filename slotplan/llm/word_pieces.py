"""Word-piece counts by a longest-match automaton, without building the pieces."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.llm.batches import documents, in_slices, kept_alone
from slotplan.llm.encoding import MOST_WORDS_KEPT, tokenizer_file

WORDS = re.compile(r"\w+|[^\w\s]")
START, WITHIN = 0, 1  # where a word begins, and where it goes on after a piece


class PieceCounter(dict):
    """Maps a word to the number of its greedy longest-match pieces; 0 if it has none.

    ``first`` are pieces at the start of words, ``later`` those further on. Both form one
    trie. Where a node has no child for the next character, its failure link leads on to the
    node for what is left after the longest pieces are popped, and ``popped`` holds their
    number. Each character is read once, so the time is linear in the word's length.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}, {}]
        self.link: list[int | None] = [None, None]
        self.popped = [0, 0]
        ends = [False, False]
        for root, pieces in ((START, first), (WITHIN, later)):
            for piece in filter(None, pieces):
                node = root
                for letter in piece:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(ends)
                        self.children.append({})
                        self.link.append(None)
                        self.popped.append(0)
                        ends.append(False)
                    node = self.children[node][letter]
                ends[node] = True
        queue = deque([START, WITHIN])
        while queue:
            parent = queue.popleft()
            for letter, node in self.children[parent].items():
                queue.append(node)
                if ends[node]:
                    self.link[node], self.popped[node] = WITHIN, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at is not None and letter not in self.children[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at is not None:
                    self.link[node], self.popped[node] = self.children[at][letter], popped

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_WORDS_KEPT:
            self.clear()
        count = self[word] = self.count(word)
        return count

    def count(self, word: str) -> int:
        node, pieces = START, 0
        for letter in word:
            while (child := self.children[node].get(letter)) is None:
                pieces += self.popped[node]
                if (node := self.link[node]) is None:
                    return 0
            node = child
        while node > WITHIN:
            pieces += self.popped[node]
            if (node := self.link[node]) is None:
                return 0
        return pieces


def pieces_of_model(path: str) -> tuple[list[str], list[str]]:
    """Pieces at the start of words and later ones, from a sentencepiece model.

    Single characters of the later ones may start words as well.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    later = [piece for piece in pieces if "▁" not in piece]
    return [piece[1:] for piece in pieces if piece[0] == "▁"] + [piece for piece in later if len(piece) == 1], later


@kept_alone
def piece_counter(first: tuple[str, ...], later: tuple[str, ...]) -> PieceCounter:
    """One automaton for each Python process and vocabulary."""
    return PieceCounter(first, later)


def count_pieces(docs: DataFrame, first: Iterable[str], later: Iterable[str]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` of each whole text.

    Words are runs of letters, digits and underscores, and every other visible character by
    itself. A word that the vocabulary can't spell counts as one token and as unknown. A
    missing or empty text has none. Rows that repeat an id are counted one by one; other
    columns are ignored.
    """
    first, later = tuple(first), tuple(later)

    def task(batches):
        counter = piece_counter(first, later)
        for batch in in_slices(batches, "text"):
            counts = [list(map(counter.__getitem__, WORDS.findall(text or ""))) for text in batch.column("text").to_pylist()]
            unknown = [x.count(0) for x in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, counts), pa.int64()),
                 pa.array([sum(x) + n for x, n in zip(counts, unknown, strict=True)], pa.int64()), pa.array(unknown, pa.int64())],
                names=["doc_id", "n_words", "n_tokens", "n_unknown"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        task, "doc_id long, n_words long, n_tokens long, n_unknown long")


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece counts of every document."""
    return count_pieces(documents(spark, folder), *pieces_of_model(tokenizer_file("piece_bpe_32k.model")))
