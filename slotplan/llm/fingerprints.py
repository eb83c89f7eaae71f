"""I-Match fingerprints: hashes of a document's mid-frequency terms, in DataFrame functions.

A fingerprint has one hash of all a document's terms in the lexicon, and one for each of
several random subsets of the lexicon. An edit changes the hashes of subsets that hold an
added or removed term; small subsets survive larger edits. The share of equal hashes is the
likeness of two texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotplan.llm.batches import documents

SLOT_BITS = 20
# A subset keeps one in 2^level of the lexicon's terms; each level has this many subsets.
LEVELS = range(2, 10)
SUBSETS_OF_LEVEL = 6
EMPTY = 0


def terms(text: Column) -> Column:
    """The hashes of a text's distinct words, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def lexicon(docs: DataFrame, least_share: float = 0.001, most_share: float = 0.1) -> Column:
    """The terms with an inverse document frequency in a band, as a bitmap.

    The band holds terms found in ``least_share`` to ``most_share`` of all texts. Each term is
    counted by itself. Only those in the band are then marked in 2^20 slots by their hash, so the
    lexicon takes 128 KB. A term outside the band is taken for one inside if they share a slot,
    which is as likely as the share of slots that the band fills.
    """
    found = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    total = docs.count()
    bits = (found.where(F.col("count").between(math.ceil(least_share * total), max(most_share * total, 1)))
            .withColumn("slot", F.col("term").bitwiseAND((1 << SLOT_BITS) - 1))
            .groupBy(F.shiftright("slot", 6).alias("place"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")))
    by_place = dict(bits.collect())
    row = ",".join(str(by_place.get(place, 0)) for place in range(1 << SLOT_BITS - 6))
    return F.split(F.lit(row), ",").cast("array<bigint>")


def with_fingerprint(frame: DataFrame, text: str, name: str, chosen: Column) -> DataFrame:
    """Add the fingerprint of column ``text`` as an array of hashes.

    A text without any term in the lexicon is fingerprinted on all its terms, and one without
    terms has only ``EMPTY`` hashes. Equal texts have equal fingerprints.
    """
    slot = lambda x: x.bitwiseAND((1 << SLOT_BITS) - 1)
    inside = lambda x: F.getbit(F.get(chosen, F.shiftright(slot(x), 6).cast("int")), x.bitwiseAND(63).cast("int")) == 1
    all_terms, kept = f"{name} terms", f"{name} kept"
    # Each subset looks at other bits of a term's hash than its slot.
    subset = lambda level, turn: F.filter(
        kept, lambda x: F.shiftright(x, SLOT_BITS + 7 * turn).bitwiseAND((1 << level) - 1) == turn % (1 << level))
    digest = lambda own: F.when(F.size(own) == 0, EMPTY).otherwise(F.hash(own))
    subsets = [subset(level, turn) for level in LEVELS for turn in range(SUBSETS_OF_LEVEL)]
    return (frame.withColumn(all_terms, terms(F.col(text)))
            .withColumn(kept, F.filter(all_terms, inside))
            .withColumn(kept, F.sort_array(F.when(F.size(kept) > 0, F.col(kept)).otherwise(F.col(all_terms))))
            .withColumn(name, F.array(digest(F.col(kept)), *map(digest, subsets)))
            .drop(all_terms, kept))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes among subsets in which either text has a term; 0 to 1."""
    pairs = F.arrays_zip(one.alias("a"), other.alias("b"))
    count = lambda test: F.size(F.filter(pairs, test))
    used = count(lambda x: (x["a"] != EMPTY) | (x["b"] != EMPTY))
    same = count(lambda x: (x["a"] == x["b"]) & (x["a"] != EMPTY))
    return F.when(used == 0, 1.0).otherwise(same / used)


def as_text(fingerprint: Column) -> Column:
    """Hexadecimal hashes joined by hyphens."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)))), "-")


def with_next(docs: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Add ``next``: the given columns of the document that follows in descending ``doc_id``.

    The first document follows the last. Documents are dealt to ranges of ids, each of which
    ends with an id that occurs. Rows with that id are also copied to the range above, so
    each range finds all its followers by itself and rows are shuffled once. Equal ids are
    ordered by a hash of the columns, and rows without an id come after all others.
    """
    shares = [i / buckets for i in range(1, buckets)]
    low = docs.agg(F.percentile_approx("doc_id", shares or [0.5], max(10_000, 10 * buckets)), F.max("doc_id")).first()
    ends = sorted({*(low[0] or [] if shares else []), low[1]} - {None}) or [0]
    known = F.array(*map(F.lit, ends)) if len(ends) < 50 else F.split(F.lit(",".join(map(str, ends))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(ends).bit_length()))))
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(known, at + step - 1) < F.col("doc_id"), at + step).otherwise(at))  # binary search
    is_end = F.coalesce(F.get(known, F.col("range")) == F.col("doc_id"), F.lit(False))
    placed = docs.withColumn("range", below).withColumn("ranges", F.when(
        is_end, F.array("range", (F.col("range") + 1) % len(ends))).otherwise(F.array("range")))
    order = Window.partitionBy("placed").orderBy("copy", F.desc_nulls_last("doc_id"), F.xxhash64(*columns))
    return (placed.select("*", F.posexplode("ranges").alias("copy", "placed"))
            .withColumn("next", F.lead(F.struct(*columns)).over(order))
            .where("copy = 0").drop("range", "ranges", "copy", "placed"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, of an edited half of it, and how alike they are.

    The edited text ends with the start of the next document instead of its own second half.
    """
    docs = documents(spark, folder).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = lexicon(docs)
    buckets = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    pairs = (with_next(with_fingerprint(docs, "text", "own", chosen), ["text", "own"], buckets)
             .withColumn("n_chars", F.length("text").cast("long"))
             .select("doc_id", "n_chars", "own", F.col("next.own").alias("following"),
                     F.concat(F.left("text", F.col("n_chars").cast("int") - half),
                              F.left(F.coalesce("next.text", F.lit("")), half)).alias("edited")))
    return with_fingerprint(pairs, "edited", "changed", chosen).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
