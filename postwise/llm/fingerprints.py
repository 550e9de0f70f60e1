"""Document fingerprints: a Merkle tree over sections and paragraphs.

A section lies between blank lines and a paragraph is a line of it. Each paragraph is
hashed, each section is the hash of its paragraphs' hashes and the root the hash of the
sections'. Equal roots mean equal texts; where two trees differ, their differing branches
tell which paragraphs were edited.

A fingerprint is text of three parts, ``root:paragraphs:marks``. Paragraphs are short
hashes, with ``.`` between paragraphs and ``/`` between sections. Marks are short hashes
of a few words each, by which two fingerprints are compared. A mark begins where a line
does and at words chosen by their own hash, so a word put in or left out changes the marks
around it and no others. All of it is done with built-in functions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: One word in so many begins a mark.
MARK_WORDS = 8
SHORT = 8


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, SHORT)


def _marks(words: Column) -> Column:
    """Short hashes of the parts of a line, which together hold each of its words once."""
    begins = F.filter(F.sequence(F.lit(1), F.size(words)),
                      lambda i: (i == 1) | (F.xxhash64(F.element_at(words, i)) % MARK_WORDS == 0))
    ends = F.concat(F.slice(begins, 2, F.size(begins)), F.array(F.size(words) + 1))
    return F.zip_with(begins, ends, lambda i, end: _short(F.md5(F.array_join(F.slice(words, i, end - i), " "))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text that is not null."""
    sections = F.transform(F.split(text, "\n\n"), lambda section: F.transform(F.split(section, "\n"), F.md5))
    root = F.md5(F.array_join(F.transform(sections, lambda section: F.md5(F.array_join(section, ""))), ""))
    paragraphs = F.array_join(F.transform(sections, lambda section: F.array_join(F.transform(section, _short), ".")), "/")
    lines = F.transform(F.split(text, "\n"), lambda line: F.split(line, " "))
    marks = F.transform(lines, _marks)
    return F.concat_ws(":", root, paragraphs, F.array_join(F.array_distinct(F.flatten(marks)), ","))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common: 1 for equal texts, else twice the marks
    that they share over all marks of both."""
    first, second = (F.split(F.substring_index(x, ":", -1), ",") for x in (a, b))
    shared = F.size(F.array_intersect(first, second))
    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), 1.0).otherwise(
        2.0 * shared / (F.size(first) + F.size(second)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from 1, of the paragraphs of ``a`` that ``b`` doesn't have in the same place,
    a blank line between sections counting as one."""
    first, second = (F.split(F.replace(F.split_part(x, F.lit(":"), F.lit(2)), F.lit("/"), F.lit("..")), r"\.") for x in (a, b))
    return F.filter(F.sequence(F.lit(1), F.size(first)),
                    lambda i: ~F.get(first, i - 1).eqNullSafe(F.get(second, i - 1)))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` of the row that follows in order of ``key``, a number;
    after the last comes the first. Rows of equal key follow each other in any order, and
    those without a key come before all others.

    Rows are dealt into ranges of about equal size, and the first row of each range is also
    added to the end of the range before it, so no task has to see all rows in order.
    """
    ranges = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = F.percentile_approx(F.col(key).cast("double"), [i / ranges for i in range(1, ranges)], 20 * ranges)
    inner = sorted(set(rows.agg(steps).first()[0] or []))
    splits = [-float("inf"), *(inner or [0.0]), float("inf")]
    keys = Bucketizer(splits=splits, inputCol="_key", outputCol="_range")

    def in_ranges(some: DataFrame) -> DataFrame:
        dealt = keys.transform(some.withColumn("_key", F.col(key).cast("double")))
        return dealt.withColumn("_range", F.coalesce("_range", F.lit(-1.0)))

    dealt = in_ranges(rows)
    firsts = in_ranges(rows.select(key)).groupBy("_range").agg(F.min(key).alias("_first"))
    # One row per range from here on.
    in_order, last = W.orderBy("_range"), F.max("_range").over(W.partitionBy())
    before = firsts.select("_first", F.coalesce(F.lag("_range").over(in_order), last).alias("_before"),
                           F.lag("_range").over(in_order).isNull().alias("_wraps"))
    copies = F.array(F.struct(F.col("_range"), F.lit(0).alias("copy")),
                     F.struct(F.col("_before").alias("_range"), F.when(F.col("_wraps"), 2).otherwise(1).alias("copy")))
    placed = (dealt.join(F.broadcast(before), F.col(key).eqNullSafe(F.col("_first")), "left")
              .withColumn("_at", F.explode(F.filter(copies, lambda c: c["_range"].isNotNull()))))
    follows = W.partitionBy("_at._range").orderBy("_at.copy", key)
    return (placed.select(*rows.columns, "_at", *[F.lead(c).over(follows).alias(f"next_{c}") for c in columns])
            .filter("_at.copy = 0").drop("_at"))


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """The fingerprint of every whole text, of the same text with its second half replaced,
    and how alike they are.

    The last half of a text, rounded down, makes way for as many code points from the start
    of the next document by id (all of them, if it is shorter). Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, the likeness to the next document's fingerprint. Null texts count as
    empty. A document alone is followed by itself.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = pairs.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", F.concat(
        F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    prints = edited.select("*", fingerprint(F.col("edited")).alias("edited_fingerprint"))
    return prints.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
