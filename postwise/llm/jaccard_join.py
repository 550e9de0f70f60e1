"""Groups of documents whose sets of word shingles are alike, by prefix filtering.

Two sets with a Jaccard similarity of ``t`` must share a token among the first
``n - ceil(t * n) + 1`` of either one, whatever the order of the tokens, as long as it is
the same for all sets. Rare tokens come first here, so that most sets meet no other. Ties
are broken in several ways, which gives several orders; a pair is only compared if its
prefixes meet under each of them.

1. Documents with equal sets become one set.
2. An inverted index, dealt out by token, finds the tokens that at least two sets hold and
   how many do. A set needs nothing else to be ordered, filtered and compared. Tokens and
   owners travel as packed arrays.
3. In each list of sets that share a prefix token, all are compared with one of them. That
   ties large families together without forming their pairs.
4. Only sets that share a list but no component yet still have to be compared. They are
   dealt into blocks of bounded size, and each set reports one link to each component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwise.llm.common import id_text, store, with_ids_of
from postwise.operators.components import connected_components

ORDERS = 3
#: About how many postings one task sorts in memory, at some 80 bytes each.
TASK_POSTINGS = 4_000_000
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words, computed once for each."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingles(text: str, hashes: WordHashes, width: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words. Fewer words are one
    shingle. Words are separated by ASCII white space, and A-Z count as a-z."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    last = max(1, len(words) - width + 1)
    found = hashed[:last].copy()
    for i in range(1, min(width, len(words))):
        found = found * FACTOR + hashed[i:i + last]
    found = scrambled(found + np.uint64(min(width, len(words))))
    found.sort()
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def set_id(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def document_sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id``, which is null for a text without words."""
    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [(len(s), set_id(s) if len(s) else None) for s in (shingles(text, hashes) for text in batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [n for n, _ in found],
                                "set_id": pd.array([i for _, i in found], "Int64")})

    return with_ids_of(documents.select(id_text(), "text").mapInPandas(
        described, "doc_id string, n_shingles long, set_id long"), documents)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the row before it."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


@dataclass
class Postings:
    """Tokens, the set that holds each and that set's size, and how many sets hold the token."""

    sets: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray

    KINDS = {"sets": np.int64, "sizes": np.uint32, "runs": np.uint32, "tokens": np.uint64, "counts": np.uint32}
    SCHEMA = "part int, " + ", ".join(f"{name} binary" for name in KINDS)

    def __getitem__(self, rows: np.ndarray) -> Postings:
        return Postings(self.sets[rows], self.sizes[rows], self.tokens[rows], self.counts[rows])

    def packed(self, part: np.ndarray) -> pd.DataFrame:
        """One row for each part, to be dealt out by it. Runs of equal sets are stored once."""
        order = np.argsort(part, kind="stable")
        part, own = part[order], self[order]
        starts = np.flatnonzero(changes(part))
        rows = []
        for a, b in zip(starts, [*starts[1:], len(part)]):
            runs = np.flatnonzero(changes(own.sets[a:b]))
            rows.append((part[a], own.sets[a:b][runs].tobytes(), own.sizes[a:b][runs].tobytes(),
                         np.diff(runs, append=b - a).astype(np.uint32).tobytes(), own.tokens[a:b].tobytes(),
                         own.counts[a:b].tobytes()))
        return pd.DataFrame(rows, columns=["part", *self.KINDS])

    @classmethod
    def unpacked(cls, batches: Iterator[pd.DataFrame]) -> Postings:
        """All postings that were dealt to this partition."""
        found = {name: [b""] for name in cls.KINDS}
        for batch in batches:
            for name in found:
                found[name] += list(batch[name])
        sets, sizes, runs, tokens, counts = (np.frombuffer(b"".join(found.pop(n)), k) for n, k in cls.KINDS.items())
        return cls(np.repeat(sets, runs), np.repeat(sizes, runs), tokens,
                   counts if len(counts) else np.zeros(len(tokens), np.uint32))


def profiles(documents: DataFrame, percent: int, postings: int) -> DataFrame:
    """What is needed of each set that may be like another one: ``set_id``, ``size``, its
    ``tokens`` that other sets hold too, and of these its prefix under each order, as
    ``prefixes``. ``unique`` tokens, held by no other set, precede them under every order.
    The number of ``postings``, of all sets together, decides over how many tasks they are dealt."""
    parts = max(2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-postings // TASK_POSTINGS))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        # A few texts at a time, since their tokens take several times the room of the texts.
        for texts in (batch["text"][i:i + 2500] for batch in batches for i in range(0, len(batch), 2500)):
            sets = {set_id(s): s for s in (shingles(text, hashes) for text in texts) if len(s)}
            if sets:
                sizes = np.array([len(s) for s in sets.values()], np.uint32)
                tokens = np.concatenate(list(sets.values()))
                own = Postings(np.repeat(np.array(list(sets), np.int64), sizes), np.repeat(sizes, sizes), tokens,
                               np.empty(len(tokens), np.uint32))
                rows = own.packed((tokens % np.uint64(parts)).astype(np.int32))
                yield rows.assign(counts=b"")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Postings.unpacked(batches)
        own = own[np.lexsort((own.sets, own.tokens))]
        own = own[changes(own.tokens, own.sets)]
        starts = np.flatnonzero(changes(own.tokens))
        holders = np.diff(starts, append=len(own.tokens)).astype(np.uint32)
        own.counts = np.repeat(holders, holders)
        own = own[own.counts > 1]
        own = own[np.argsort(own.sets, kind="stable")]
        yield own.packed((own.sets % parts).astype(np.int32))

    def ordered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Postings.unpacked(batches)
        own = own[np.lexsort((own.tokens, own.counts, own.sets))]
        starts = np.flatnonzero(changes(own.sets))
        rows = []
        for a, b in zip(starts, [*starts[1:], len(own.sets)]):
            size = int(own.sizes[a])
            unique = size - int(b - a)
            length = size - -(-percent * size // 100) + 1 - unique
            if length > 0:
                tokens, counts = own.tokens[a:b], own.counts[a:b]
                keys = [tokens * (FACTOR ** np.uint64(i)) for i in range(ORDERS)]
                prefixes = [tokens[np.lexsort((key, counts))[:length]].view(np.int64) for key in keys]
                rows.append((own.sets[a], size, unique, tokens.view(np.int64), prefixes))
        yield pd.DataFrame(rows, columns=["set_id", "size", "unique", "tokens", "prefixes"])

    packed = documents.select("text").mapInPandas(dealt, Postings.SCHEMA).repartition(parts, "part")
    packed = packed.mapInPandas(counted, Postings.SCHEMA).repartition(parts, "part")
    return packed.mapInPandas(
        ordered, "set_id long, size int, unique int, tokens array<long>, prefixes array<array<long>>")


def can_be_alike(size_a: Column, left_a: Column, size_b: Column, left_b: Column, percent: int) -> Column:
    """Whether two sets can reach the similarity if they have no more in common than what is
    left of either from their first common token on."""
    most = F.least(left_a, left_b)
    return 100 * most >= percent * (size_a + size_b - most)


def first_links(sets: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between each set and the most central one of each list that it is in."""
    central = (postings.groupBy("token").agg(F.count("*").alias("n"), F.min(F.struct(
        "at", F.xxhash64("token", "set_id").alias("tie"), "set_id", "size")).alias("c"))
        .filter("n > 1").select("token", F.col("c.set_id").alias("b"), F.col("c.size").alias("size_b"),
                                (F.col("c.size") - F.col("c.at")).alias("left_b")))
    pairs = postings.join(central, "token").filter(
        (F.col("set_id") != F.col("b")) & can_be_alike(
            F.col("size"), F.col("size") - F.col("at"), F.col("size_b"), F.col("left_b"), percent))
    pairs = store(pairs.select(F.least("set_id", "b").alias("a"), F.greatest("set_id", "b").alias("b")).distinct(), "pairs")
    side = lambda name: sets.select(F.col("set_id").alias(name), F.struct("size", "tokens", "prefixes").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    meets = F.lit(True)
    for i in range(ORDERS):
        meets &= F.arrays_overlap(F.col("of_a.prefixes")[i], F.col("of_b.prefixes")[i])
    common = F.size(F.array_intersect("of_a.tokens", "of_b.tokens"))
    alike = 100 * common >= percent * (F.col("of_a.size") + F.col("of_b.size") - common)
    return both.filter(meets).filter(alike).select("a", "b")


def block_links(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """One link from each set of ``left`` to each other component in ``right`` that has a set like it."""
    if not len(left) or not len(right):
        return []
    sizes, labels, ids = (right[c].to_numpy() for c in ("size", "label", "set_id"))

    def inverted(lists: list[np.ndarray]):
        """For a list of tokens: how many of them each set of ``right`` has."""
        tokens, owners = np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]

        def shared(wanted: np.ndarray) -> np.ndarray:
            a, b = np.searchsorted(tokens, wanted), np.searchsorted(tokens, wanted, "right")
            return np.bincount(np.concatenate([owners[i:j] for i, j in zip(a, b)]), minlength=len(lists))
        return shared

    prefixes = [inverted([p[i] for p in right["prefixes"]]) for i in range(ORDERS)]
    whole = inverted(list(right["tokens"]))
    links = []
    for own in left.itertuples(index=False):
        near = labels != own.label
        for i in range(ORDERS):
            near &= prefixes[i](own.prefixes[i]) > 0
        if near.any():
            common = whole(own.tokens)
            found = np.flatnonzero(near & (100 * common >= percent * (own.size + sizes - common)))
            links += [(own.set_id, ids[found[i]]) for i in np.unique(labels[found], return_index=True)[1]]
    return links


def remaining_links(sets: DataFrame, postings: DataFrame, components: DataFrame, percent: int, block: int) -> DataFrame:
    """Links ``a``, ``b`` between sets that share a list but no component yet.

    Lists are grouped by the component that most of their sets are in. Within a group the
    sets outside that component are compared with all its sets, block by block.
    """
    label = F.coalesce("component", "set_id")
    labelled = store(postings.join(components, postings["set_id"] == components["node"], "left")
                     .select("token", "set_id", label.alias("label")), "postings")
    mixed = (labelled.groupBy("token", "label").agg(F.count("*").alias("n")).groupBy("token")
             .agg(F.count("*").alias("labels"), F.max(F.struct("n", "label"))["label"].alias("main"))
             .filter("labels > 1").select("token", "main"))
    members = labelled.join(mixed, "token").select("main", "set_id", "label").distinct()
    groups = members.groupBy("main").agg(F.count("*").alias("n"), F.count_if(F.col("label") != F.col("main")).alias("outside"))
    total = groups.agg(F.sum("n")).first()[0] or 0
    buckets = -(-total // block) or 1
    # Small groups share a bucket; a group that exceeds it is cut into blocks of its own.
    large = groups.filter(F.col("n") > block).select(
        "main", F.ceil(F.col("n") / block).cast("int").alias("blocks"), F.ceil(F.col("outside") / block).cast("int").alias("outer"))
    placed = members.join(large, "main", "left").select(
        "set_id", "label", (F.col("label") != F.col("main")).alias("outside"),
        F.coalesce(F.when(F.col("blocks").isNotNull(), F.col("main")), F.pmod("main", F.lit(buckets))).alias("bucket"),
        F.coalesce("blocks", F.lit(1)).alias("blocks"), F.coalesce("outer", F.lit(1)).alias("outer"))
    slot = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    with_sets = lambda rows: rows.distinct().join(sets.select("set_id", "size", "tokens", "prefixes"), "set_id")
    left = with_sets(placed.filter("outside").select("set_id", "label", "bucket", slot("outer").alias("x"), every("blocks").alias("y")))
    right = with_sets(placed.select("set_id", "label", "bucket", slot("blocks").alias("y"), every("outer").alias("x")))

    def compared(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(block_links(own, others, percent), columns=["a", "b"], dtype="int64")

    right = right.toDF(*right.columns)  # columns of their own, since both sides come from the same rows
    key = ["bucket", "x", "y"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compared, "a long, b long")


def group_near_duplicates(documents: DataFrame, percent: int = 80, block: int = 2048) -> DataFrame:
    """Documents joined, directly or through others, by word shingles that are ``percent`` alike.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of five words) and ``component_id``, the
    smallest id in the group. A text of one to four words has one shingle; a null text or one
    without words has none and is alone, even among others of its kind. Every link counts:
    nothing is sampled or capped. Rows that repeat a ``doc_id`` are like any copies.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    members = store(document_sets(texts), "document-sets")
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    sets = store(profiles(texts, percent, total), "set-profiles")
    postings = sets.select("set_id", "size", "unique", F.posexplode(F.col("prefixes")[0]).alias("i", "token")).select(
        "token", "set_id", "size", (F.col("unique") + F.col("i")).alias("at"))
    links = store(first_links(sets, postings, percent), "links")
    more = store(remaining_links(sets, postings, connected_components(links), percent, block), "more-links")
    joined = connected_components(links.unionByName(more))
    groups = (members.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
              .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("set_id", "first", F.coalesce("component", "set_id").alias("component")))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = store(groups.join(least, "component").select("set_id", "component_id"), "set-components")
    return members.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
