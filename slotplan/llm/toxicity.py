"""Toxicity by the nearest labelled examples under TF-IDF cosine."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.llm.batches import documents, filter_rows, in_slices, kept_alone, labels
from slotplan.session import ensure_checkpoint_dir

WORDS = re.compile(r"\w+")
STEM_LENGTHS = (5, 7)
NEIGHBOURS = 15
BLOCK = 64
MOST_VECTORS_KEPT = 30_000


def terms_of_word(word: str) -> list[str]:
    """The word and its beginnings, which stand for words of one stem."""
    return [word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) >= n)]


class Neighbours:
    """Labelled examples in a block-max inverted index.

    Examples are unit vectors over the chosen ``terms`` and one more dimension for all other
    words. They are sorted so that alike ones share a block of 64. The index holds the
    largest weight of each term in each block, so a block is skipped once even its largest
    weights can't reach the ``NEIGHBOURS`` best so far. What remains is scored exactly.
    """

    def __init__(self, terms: list[str], idf: list[float], vectors: list[tuple[int, int, dict[int, int], int]],
                 prior: float = 0.0):
        """``vectors``: for each example its id, its label, the counts of terms, and of other words.

        ``prior`` is added to the calibrated log odds, for examples that don't have the labels' true mix.
        """
        self.number = {term: i for i, term in enumerate(terms)}
        self.idf = np.array([*idf, 1.0])
        self.of_word: dict[str, tuple[int, ...]] = {}
        self.known: dict[tuple, tuple] = {}
        order = sorted(vectors, key=lambda x: (sorted(x[2]), x[0], x[1]))
        self.ids = np.array([x[0] for x in order], np.int64)
        self.label = np.array([x[1] for x in order], float)
        blocks = -(-len(order) // BLOCK)
        self.most = np.zeros((len(self.idf), blocks))
        postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.own = [self.weights(counts, others) for _, _, counts, others in order]
        for example, (dimensions, weights) in enumerate(self.own):
            for dimension, weight in zip(dimensions.tolist(), weights.tolist(), strict=True):
                block = example // BLOCK
                postings.setdefault((dimension, block), []).append((example % BLOCK, weight))
                self.most[dimension, block] = max(self.most[dimension, block], weight)
        self.postings = {key: tuple(np.array(x) for x in zip(*own, strict=True)) for key, own in postings.items()}
        self.slope, self.shift = self._calibrate()
        self.shift += prior

    def weights(self, counts: dict[int, int], others: int) -> tuple[np.ndarray, np.ndarray]:
        dimensions = np.array([*sorted(counts), len(self.idf) - 1])
        weights = np.log1p([*(counts[x] for x in dimensions[:-1].tolist()), others]) * self.idf[dimensions]
        weights[-1] /= 4  # other words matter less than any term; this was set on held-out labels
        return dimensions, weights / (np.linalg.norm(weights) or 1)

    def nearest(self, dimensions: np.ndarray, weights: np.ndarray, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples; ties go to the one found first."""
        bounds = weights @ self.most[dimensions]
        found, cosines = np.empty(0, int), np.empty(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if len(found) == NEIGHBOURS and bounds[block] <= cosines[-1] + 1e-12:
                break
            score = np.zeros(min(BLOCK, len(self.ids) - block * BLOCK))
            for dimension, weight in zip(dimensions.tolist(), weights.tolist(), strict=True):
                if (own := self.postings.get((dimension, block))) is not None:
                    score[own[0].astype(int)] += own[1] * weight
            at = np.arange(len(score)) + block * BLOCK
            if without >= 0:
                score, at = score[at != without], at[at != without]
            cosines, found = np.append(cosines, score), np.append(found, at)
            best = np.argsort(-cosines, kind="stable")[:NEIGHBOURS]
            cosines, found = cosines[best], found[best]
        return found, cosines

    def _vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """The share of label 1 among neighbours, nearer ones counting more, as log odds."""
        weight = 1 / (1.02 - np.minimum(cosines, 1))
        toxic = (weight * self.label[found]).sum()
        return math.log((toxic + 1) / (weight.sum() - toxic + 1))

    def _calibrate(self) -> tuple[float, float]:
        """Slope and shift from votes to chances, fitted on each example without itself."""
        if not 0 < self.label.sum() < len(self.label):
            return 1.0, 0.0
        votes = np.array([self._vote(*self.nearest(*own, without=i)) for i, own in enumerate(self.own)])
        slope, shift = 1.0, 0.0
        goal = np.where(self.label == 1, 1 - 1 / (self.label.sum() + 2), 1 / (len(self.label) - self.label.sum() + 2))
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(slope * votes + shift, -30, 30)))
            weight = chance * (1 - chance)
            table = np.stack([votes, np.ones_like(votes)])
            step = np.linalg.solve((table * weight) @ table.T + np.eye(2) * 1e-3, table @ (chance - goal))
            slope, shift = max(slope - np.clip(step[0], -1, 1), 0.05), shift - np.clip(step[1], -1, 1)
        return float(slope), float(shift)

    def count(self, text: str | None) -> tuple[dict[int, int], int]:
        """How often each term occurs in a text, and how many words have none."""
        words = WORDS.findall((text or "").lower())
        of_word = self.of_word
        if len(of_word) > 10 * MOST_VECTORS_KEPT:
            of_word.clear()
        for word in set(words).difference(of_word):
            of_word[word] = tuple(self.number[x] for x in terms_of_word(word) if x in self.number)
        found = [own for own in map(of_word.__getitem__, words) if own]
        return Counter(x for own in found for x in own), len(words) - len(found)

    def score(self, text: str | None) -> tuple[float, list[int], list[float]]:
        """The chance of label 1, and the ids and cosines of the examples it rests on."""
        if not len(self.ids):
            return 0.0, [], []
        counts, others = self.count(text)
        key = (tuple(sorted(counts.items())), others if counts else min(others, 1))
        if key not in self.known:
            if len(self.known) >= MOST_VECTORS_KEPT:
                self.known.clear()
            found, cosines = self.nearest(*self.weights(counts, key[1]))
            vote = self._vote(found, cosines) * self.slope + self.shift
            self.known[key] = 1 / (1 + math.exp(-vote)), self.ids[found].tolist(), cosines.tolist()
        return self.known[key]


def labelled_texts(docs: DataFrame, marks: DataFrame, most: int) -> DataFrame:
    """Texts of at most ``most`` documents of each label, those whose ids hash lowest."""
    marks = marks.where("doc_id is not null").select(F.col("doc_id").alias("marked_id"), F.col("toxic").cast("int").alias("label"))
    chosen = [marks.where(F.col("label") == label).orderBy(F.xxhash64("marked_id"), "marked_id").limit(most) for label in (0, 1)]
    return (docs.select(F.col("doc_id"), F.col("text")).join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("marked_id"))
            .select("marked_id", "label", F.coalesce("text", F.lit("")).alias("text")))


def prior_shift(docs: DataFrame, marks: DataFrame, sampled: dict[int, int]) -> float:
    """The log odds of label 1 among all labelled documents, less those among the sampled ones."""
    marks = marks.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    whole = dict(docs.select("doc_id").join(marks, "doc_id").groupBy("label").count().collect())
    return math.log(whole[1] / whole[0]) - math.log(sampled[1] / sampled[0])


def learn_toxicity(docs: DataFrame, marks: DataFrame, most_examples: int = 3000, n_terms: int = 256,
                   least_examples: int = 5) -> tuple:
    """Choose terms and examples from labelled documents; returns what :class:`Neighbours` takes.

    ``marks`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``most_examples`` documents of
    each label are used, and scores are corrected to the mix of all labels. The terms are the ``n_terms`` words and beginnings of words, found
    in ``least_examples`` examples or more, that differ most between the labels by the
    log-likelihood ratio. Spark counts them; only the terms and the examples' counts of them
    reach the driver. Without labels there are no examples, and every score is 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = labelled_texts(docs, marks, most_examples).checkpoint()
    sizes = dict(texts.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    prior = prior_shift(docs, marks, sizes) if toxic and clean else 0.0

    def terms(batches):
        for batch in in_slices(batches, "text"):
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist(), strict=True):
                own = sorted({x for word in set(WORDS.findall(text.lower())) for x in terms_of_word(word)})
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([label] * len(own), pa.int32())], names=["term", "label"])

    part = lambda seen, of, share: F.when(seen > 0, seen * F.log(seen / (of * share))).otherwise(0.0)
    both = F.col("toxic") + F.col("clean")
    share = both / (toxic + clean)
    ratio = sum(part(F.col(x), F.lit(float(n)), share) + part(n - F.col(x), F.lit(float(n)), 1 - share)
                for x, n in (("toxic", toxic), ("clean", clean)))
    chosen = (texts.select("label", "text").mapInArrow(terms, "term string, label int").groupBy("term")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
              .where(both >= least_examples).select("term", both.alias("examples"), ratio.alias("ratio"))
              .orderBy(F.desc("ratio"), "term").limit(n_terms).collect()) if toxic and clean else []
    names = [row.term for row in chosen]
    idf = [math.log((toxic + clean + 1) / row.examples) for row in chosen]

    def count(batches):
        index = Neighbours(names, idf, [])
        for batch in in_slices(batches, "text"):
            counts, others = zip(*map(index.count, batch.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("marked_id").cast(pa.int64()), batch.column("label"),
                 pa.array([list(x.items()) for x in counts], pa.map_(pa.int32(), pa.int32())), pa.array(others, pa.int32())],
                names=["doc_id", "label", "counts", "others"])

    examples = texts.mapInArrow(count, "doc_id long, label int, counts map<int, int>, others int").collect()
    return tuple(names), tuple(idf), tuple((x.doc_id, x.label, tuple(sorted(x.counts.items())), x.others) for x in examples), prior


@kept_alone
def index_of(terms: Iterable[str], idf: Iterable[float], examples: Iterable[tuple], prior: float) -> Neighbours:
    """One index for each Python process."""
    return Neighbours(list(terms), list(idf), [(a, b, dict(c), d) for a, b, c, d in examples], prior)


def score_toxicity(docs: DataFrame, model: tuple) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the evidence for each whole text.

    ``neighbours`` and ``cosines`` name the labelled examples behind the score. A missing or
    empty text has only the examples without any term as neighbours. Rows that repeat an id
    are scored one by one; other columns are ignored.
    """
    def task(batches):
        index = index_of(*model)
        for batch in in_slices(batches, "text"):
            scores, neighbours, cosines = zip(*map(index.score, batch.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(neighbours, pa.list_(pa.int64())),
                 pa.array(cosines, pa.list_(pa.float64()))], names=["doc_id", "score", "neighbours", "cosines"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        task, "doc_id long, score double, neighbours array<long>, cosines array<double>")


def keep_civil(docs: DataFrame, model: tuple, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is below ``limit``, with all their columns."""
    def make_keep():
        index = index_of(*model)
        return lambda column: [index.score(text)[0] < limit for text in column.to_pylist()]

    return filter_rows(docs, make_keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    Labels of documents whose id has a CRC-32 that five divides are held out for measuring.
    """
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(docs, learn_toxicity(docs, labels(spark, folder).where(~held_out)))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours", "cosines")
