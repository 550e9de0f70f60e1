"""How far the sources of each language differ in their words, and by which words.

1. A CountVectorizer turns documents into sparse vectors of exact counts. Its terms carry
   their language, so one pass over the documents fits the vocabularies of all languages,
   each with its own document frequencies.
2. The vectors are added up for each source, entry by entry.
3. Counts become smoothed shares in whole billionths, so that all sums are exact.
4. Terms are dealt out to tasks. A task compares any two sources in its own terms, looking
   only at terms that a source has: for all others it has one and the same share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import IllegalArgumentException
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from postwise.llm.common import store
from postwise.sources.tables import new_location

#: For each byte of a text what it becomes: A-Z as a-z, a space for other ASCII characters that
#: are no letters, and all bytes of non-ASCII characters as they are.
BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
#: Texts that are split at a time.
LOT = 1000
#: Parts a language from a term, which never holds it.
MARK = "\0"
SMOOTHING = 5
VECTOR = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
RESULT = ["lang", "source", "part", "item", "value", "rank"]


def marked_terms(lang: pa.StringArray, text: pa.StringArray) -> pa.ListArray:
    """The terms of each text, runs of letters and non-ASCII characters, after its language and a mark.
    White space at either end of a text gives an empty term."""
    valid, offsets, data = text.buffers()
    mapped = BYTES[np.frombuffer(data, np.uint8)] if data else np.empty(0, np.uint8)
    text = pa.Array.from_buffers(text.type, len(text), [valid, offsets, pa.py_buffer(mapped)], offset=text.offset)
    found = pc.ascii_split_whitespace(text)
    owners = lang.take(pc.list_parent_indices(found))
    return pa.ListArray.from_arrays(found.offsets, pc.binary_join_element_wise(owners, found.flatten(), MARK))


def document_terms(documents: DataFrame) -> DataFrame:
    """``lang``, ``source`` and the marked ``terms`` of each document."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, LOT):
                lot = batch.slice(at, LOT)
                lang, text = (pa.concat_arrays([lot[c].cast(pa.string())]) for c in ("lang", "text"))
                yield pa.RecordBatch.from_arrays([lang, lot["source"], marked_terms(lang, text)], ["lang", "source", "terms"])

    found = documents.select("lang", "source", "text").mapInArrow(split, "lang string, source string, terms array<string>")
    return found.withColumn("terms", F.array_remove("terms", F.concat("lang", F.lit(MARK))))


def count_terms(documents: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``source``, ``term``, ``n`` (occurrences, never 0) of the terms that at least
    ``least_documents`` documents of the language have, and ``lang``, ``term``, ``name`` of all of them."""
    spark = documents.sparkSession
    marked = document_terms(documents)
    counter = CountVectorizer(inputCol="terms", outputCol="vector", minDF=least_documents, vocabSize=2**31 - 1)
    try:
        model = counter.fit(marked)
    except IllegalArgumentException as error:
        if "vocabulary size" not in str(error):
            raise
        # No term is frequent enough in any language.
        return (spark.createDataFrame([], "lang string, source string, term int, n long"),
                spark.createDataFrame([], "lang string, term int, name string"))
    path = new_location(spark, "term-vectors")
    model.transform(marked).select("lang", "source", "vector").write.parquet(path)
    # Read as plain columns, a vector lets its entries be grouped by built-in functions.
    vectors = spark.read.schema(f"lang string, source string, vector {VECTOR}").parquet(path)
    entries = vectors.select("lang", "source", F.inline(F.arrays_zip("vector.indices", "vector.values"))).toDF(
        "lang", "source", "term", "n")
    counts = entries.groupBy("lang", "source", "term").agg(F.sum(F.col("n").cast("long")).alias("n"))
    names = pd.DataFrame([name.rpartition(MARK)[::2] for name in model.vocabulary], columns=["lang", "name"])
    names["term"] = np.arange(len(names), dtype=np.int32)
    return counts, spark.createDataFrame(names, "lang string, name string, term int")


def share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of ``n`` in ``total`` in billionths, rounded down, plus 1. Taken in
    decimals, since the product can exceed 64 bits."""
    return F.expr(f"1 + (cast({n} + {SMOOTHING} as decimal(20,0)) * 1000000000BD) "
                  f"div cast({total} + {SMOOTHING} * {terms} as decimal(20,0))")


def pair_sums(entries: pd.DataFrame, bases: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each source, the summed differences to all sources over the terms of ``entries``.

    ``entries`` has ``at`` (the place of the source in ``bases``), ``term`` and ``share``. A
    source has the share ``bases`` for all terms that it lacks.
    """
    entries = entries.sort_values("at")
    owner, shares = entries["at"].to_numpy(), entries["share"].to_numpy(np.int64)
    term = np.unique(entries["term"].to_numpy(), return_inverse=True)[1]
    n = term.max() + 1
    for at, base in enumerate(bases):
        own = np.full(n, base)
        mine = slice(*np.searchsorted(owner, [at, at + 1]))
        own[term[mine]] = shares[mine]
        # As if the others lacked all terms: differences to one number are sums of sorted shares.
        ordered = np.sort(own)
        sums, below = np.concatenate([[0], np.cumsum(ordered)]), np.searchsorted(ordered, bases)
        found = sums[-1] - 2 * sums[below] + bases * (2 * below - n)
        np.add.at(found, owner, np.abs(own[term] - shares) - np.abs(own[term] - bases[owner]))
        yield at, found


def compare_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``, their difference.

    Every task gets the base share of each source, one number for as many rows of the result
    as there are sources.
    """
    bases: dict[str, tuple[list[str], np.ndarray]] = {}
    for lang, rows in groups.filter("terms > 0").select("lang", "source", "base").toPandas().groupby("lang"):
        rows = rows.sort_values("source")
        bases[lang] = (list(rows["source"]), rows["base"].to_numpy(np.int64))
    sent = shares.sparkSession.sparkContext.broadcast(bases)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = pd.concat([pd.DataFrame({"lang": []}), *batches])
        for lang, entries in whole.groupby("lang"):
            names, base = sent.value[lang]
            places = {name: i for i, name in enumerate(names)}
            for at, found in pair_sums(entries.assign(at=entries["source"].map(places)), base):
                yield pd.DataFrame({"lang": lang, "source": names[at], "item": names, "value": found})

    sums = shares.select("lang", "source", "term", "share").repartition("lang", "term").mapInPandas(
        compared, "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    return pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])


def source_divergence(documents: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark each source.

    A source's share of a term is its smoothed part of all occurrences of kept terms, in
    billionths. Rows of the part ``pair`` give the other sources of the language, by the sum of
    differences over all kept terms. Rows of the part ``term`` give the ``most_terms`` terms whose
    share most exceeds that in the whole language. ``rank`` counts from 1 in each part of a source,
    largest ``value`` first, ties by the text of ``item``.

    Null texts, languages and sources are empty ones. A source without kept terms still has
    its pairs; in a language without any, all differences are 0. Repeated rows count each time.
    """
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts, names = count_terms(texts, least_documents)
    counts = store(counts, "term-counts")
    names = store(names, "terms")
    kept = names.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
    groups = groups.fillna(0, ["total", "terms"]).withColumn("base", F.when(F.col("terms") > 0, share("0", "total", "terms")))
    groups = store(groups, "sources")
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", share("n", "total", "terms").alias("share"))

    usual = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(
        groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms")), "lang").join(names, ["lang", "term"])
    usual = usual.select("lang", "term", "name", share("n", "total", "terms").alias("usual"))
    marking = shares.join(usual, ["lang", "term"]).filter("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("name").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    pairs = compare_pairs(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(
        marking.withColumn("rank", rank).filter(F.col("rank") <= most_terms)).select(*RESULT)
