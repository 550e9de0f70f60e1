"""Drop lines that many documents share, with an index that can forget documents.

A line counts by its *key*: ASCII white space stripped at both ends, A-Z lower-cased.
The index has two parts:

* exact reference counts: for each key the number of documents that hold it;
* one small cuckoo filter per shard of the key space, holding the keys that reach
  ``min_docs``. A key enters its filter when its count rises to the limit and leaves
  when documents are removed and it falls below, so the index is fully reversible.

Filters have a fixed size and go to every task. They sift out the lines that cannot be
shared before anything is shuffled; the exact counts then decide. A filter that is full
answers "maybe" for its whole shard, which costs time but never changes a result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwise.llm.common import store

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY = ["key_a", "key_b"]


class CuckooFilter:
    """A set of 16-bit fingerprints, four to a bucket, that supports deletion."""

    SLOTS = 4
    KICKS = 500

    def __init__(self, buckets: int, cells: bytes | None = None):
        if buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        self.buckets = buckets
        # The last row is no bucket: its first cell tells that an insertion failed.
        self.table = (np.zeros((buckets + 1, self.SLOTS), np.uint16) if cells is None
                      else np.frombuffer(cells, np.uint16).reshape(-1, self.SLOTS).copy())

    @property
    def full(self) -> bool:
        return bool(self.table[-1, 0])

    def _places(self, a: np.ndarray, b: np.ndarray):
        mark = (b.astype(np.uint64) & np.uint64(0xFFFF)).astype(np.int64)
        mark[mark == 0] = 1
        first = (a.astype(np.uint64) >> np.uint64(16)).astype(np.int64) & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        return bucket ^ ((mark * 0x5BD1E995) & (self.buckets - 1))

    def insert(self, a: np.ndarray, b: np.ndarray) -> None:
        for mark, first, second in zip(*(x.tolist() for x in self._places(a, b))):
            if not self.full:
                self._place(mark, first, second)

    def _place(self, mark: int, first: int, second: int) -> None:
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if free.size:
                self.table[bucket, free[0]] = mark
                return
        bucket = second
        for kick in range(self.KICKS):
            slot = kick % self.SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if free.size:
                self.table[bucket, free[0]] = mark
                return
        self.table[-1, 0] = 1

    def delete(self, a: np.ndarray, b: np.ndarray) -> None:
        for mark, *buckets in zip(*(x.tolist() for x in self._places(a, b))):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if held.size:
                    self.table[bucket, held[0]] = 0
                    break

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(a), bool)
        mark, first, second = self._places(a, b)
        mark = mark[:, None]
        return (self.table[first] == mark).any(axis=1) | (self.table[second] == mark).any(axis=1)


@dataclass(frozen=True)
class LineIndex:
    """Reference counts of line keys and the filters over the shared ones.

    ``filters`` takes ``shards * buckets * 8`` bytes at most (8 MB by default),
    whatever the number of documents.
    """

    counts: DataFrame | None = None
    filters: dict[int, bytes] = field(default_factory=dict)
    min_docs: int = 5
    shards: int = 64
    buckets: int = 1 << 14

    def add(self, references: DataFrame) -> LineIndex:
        """The index after the documents behind ``references`` have been added."""
        return self._changed(references, 1)

    def remove(self, references: DataFrame) -> LineIndex:
        """The index after documents added earlier have been taken out again."""
        return self._changed(references, -1)

    def _changed(self, references: DataFrame, sign: int) -> LineIndex:
        change = references.groupBy(*KEY).agg((F.count("*") * sign).alias("change"))
        if self.counts is None:
            merged = change.select(*KEY, F.lit(0).cast("long").alias("before"), F.col("change").alias("docs"))
        else:
            before = F.coalesce("docs", F.lit(0))
            merged = self.counts.join(change, KEY, "full").select(
                *KEY, before.alias("before"), (before + F.coalesce("change", F.lit(0))).alias("docs"))
        merged = store(merged, "line-counts")
        was, now = F.col("before") >= self.min_docs, F.col("docs") >= self.min_docs
        crossed = merged.filter(was != now).select(*KEY, now.alias("shared"), self._shard().alias("shard"))
        shards, buckets, old = self.shards, self.buckets, self.filters

        def updated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            filters: dict[int, CuckooFilter] = {}
            for batch in batches:
                for shard, keys in batch.groupby("shard"):
                    held = filters.setdefault(shard, CuckooFilter(buckets, old.get(shard)))
                    for shared, act in ((False, held.delete), (True, held.insert)):
                        part = keys[keys["shared"] == shared]
                        act(part["key_a"].to_numpy(), part["key_b"].to_numpy())
            yield pd.DataFrame({"shard": list(filters), "cells": [x.table.tobytes() for x in filters.values()]})

        rows = crossed.repartition(shards, "shard").mapInPandas(updated, "shard long, cells binary").collect()
        return replace(self, counts=merged.filter("docs > 0").select(*KEY, "docs"),
                       filters=old | {r["shard"]: bytes(r["cells"]) for r in rows})

    def _shard(self) -> Column:
        return F.pmod(F.col("key_a"), F.lit(self.shards))

    def maybe_shared(self, references: DataFrame) -> DataFrame:
        """The references that pass the filters: all shared keys and a few others."""
        sent = references.sparkSession.sparkContext.broadcast(self.filters)
        shards, buckets = self.shards, self.buckets

        @F.pandas_udf("boolean")
        def passes(a: pd.Series, b: pd.Series) -> pd.Series:
            first, second = a.to_numpy(), b.to_numpy()
            found, shard = np.zeros(len(first), bool), first % shards
            for s in np.unique(shard):
                if s in sent.value:
                    own = shard == s
                    found[own] = CuckooFilter(buckets, sent.value[s]).contains(first[own], second[own])
            return pd.Series(found)

        return references.filter(passes(*KEY))


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def line_references(documents: DataFrame, min_chars: int = 40) -> DataFrame:
    """One row for each document and distinct line key of at least ``min_chars`` code
    points: ``doc_id`` and the key's 128-bit hash as ``key_a`` and ``key_b``.

    Null and empty texts have one empty line, which is too short to be referenced.
    Rows that repeat a ``doc_id`` each count as a document.
    """
    keys = F.transform(F.split(F.col("text"), "\n"), line_key)
    long = F.array_distinct(F.filter(keys, lambda key: F.char_length(key) >= min_chars))
    return documents.select("doc_id", F.explode(long).alias("key")).select(
        "doc_id", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit("b"), "key").alias("key_b"))


def drop_shared_lines(documents: DataFrame, references: DataFrame, index: LineIndex) -> DataFrame:
    """Each document without the lines that at least ``index.min_docs`` documents hold,
    except in the document with the largest id, which keeps them.

    ``references`` are those of ``documents``, which must all be in the index. Returns
    ``doc_id``, the remaining ``text`` (never null; empty if every line went),
    ``n_lines`` before dropping, ``n_dropped`` and ``others``, the row's columns but its
    text. Each row gives one row: repeats of an id count as one place that keeps a line,
    and rows without an id keep all their lines.
    """
    candidates = store(index.maybe_shared(references), "line-candidates")
    last = candidates.groupBy(*KEY).agg(F.max("doc_id").alias("last_doc"))
    shared = store(index.counts.filter(F.col("docs") >= index.min_docs).join(last, KEY), "line-shared")
    dropped = (candidates.join(shared.select(*KEY, "last_doc"), KEY).filter("doc_id < last_doc")
               .groupBy("doc_id").agg(F.collect_set("key_a").alias("dropped")))
    lines, gone = F.split("text", "\n"), F.col("dropped")
    kept = F.filter(lines, lambda line: ~F.array_contains(gone, F.xxhash64(line_key(line))))
    others = F.struct(*[c for c in documents.columns if c != "text"]).alias("others")
    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), others)
        .join(dropped, "doc_id", "left")
        .select("doc_id", "text", "others", F.size(lines).cast("long").alias("n_lines"),
                F.when(gone.isNotNull(), kept).alias("kept"))
        .select("doc_id", F.coalesce(F.array_join("kept", "\n"), "text").alias("text"), "n_lines",
                F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).alias("n_dropped"), "others")
    )


def dedup_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Index all ``documents`` and drop their shared lines; see :func:`drop_shared_lines`."""
    references = store(line_references(documents, min_chars), "line-references")
    return drop_shared_lines(documents, references, LineIndex(min_docs=min_docs).add(references))
