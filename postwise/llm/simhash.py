"""Groups of documents with nearly the same SimHash, by the general pigeonhole principle.

If two fingerprints differ in at most ``t`` bits and their bits are dealt into parts, then
for any whole numbers ``u`` that add up to ``t + 1`` the two differ in fewer than ``u`` bits
of some part. A part with ``u = 0`` needs no search, and one that tells documents apart well
can be searched wider than one that does not.

1. Each fingerprint counts once, however many documents have it.
2. Bits that go together share a part, so that the other parts tell more.
3. Dynamic programming spreads the ``u`` over the parts, by the number of fingerprints that
   agree in a part and how often its bits differ. Few wide and many narrow parts compete.
4. Fingerprints meet under the values of their parts with fewer than ``u`` set bits cleared,
   since two values turn into their common bits that way. Where they meet, they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwise.llm.common import store
from postwise.operators.components import connected_components

BITS = 64
SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Shingles of a text that are hashed at a time.
LOT = 1 << 16
#: To move a fingerprint to where it meets others takes as long as to compare so many pairs.
MOVE = 1000


def fingerprint(text: str, width: int = 3) -> int:
    """The majority of each bit over the hashes of all runs of ``width`` words, as a signed number.

    Repeated runs count each time. Fewer words are one run, and no words give 0. A bit that
    is set in just half of the hashes is 0.
    """
    words = text.encode().translate(LOWER).split()
    runs = max(len(words) - width + 1, min(len(words), 1))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, runs, LOT):
        some = words[at:min(at + LOT, runs) + width - 1]
        joined = b" ".join(some)
        ends = np.cumsum([len(word) + 1 for word in some])
        starts = [0, *ends[:-1].tolist()][:min(LOT, runs - at)]
        ends = (ends[width - 1:] if len(some) >= width else ends[-1:]) - 1
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends.tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each whole text; a null text counts as empty."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        described, f"doc_id {kind}, fingerprint long")


def ones_together(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both of any two bits set; on the diagonal, each bit by itself."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            total += bits.T.astype(np.float64) @ bits
        yield pd.DataFrame({"at": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})

    together = np.zeros(BITS * BITS)
    for at, n in prints.select("fingerprint").mapInPandas(counted, "at int, n long").groupBy("at").agg(F.sum("n")).collect():
        together[at] = n
    return together.reshape(BITS, BITS)


def correlated_parts(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """All bits in ``parts`` parts of equal width. Each part starts with the two free bits that
    are most alike and takes in the bit that is most like those it has."""
    share = together.diagonal() / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    free, found = set(range(BITS)), []
    while free:
        part = [max(free, key=lambda b: alike[b, list(free)].max())]
        free.remove(part[0])
        while len(part) < BITS // parts:
            part.append(max(free, key=lambda b: alike[b, part].sum()))
            free.remove(part[-1])
        found.append(sorted(part))
    return found


def mask(part: list[int]) -> int:
    """The bits of a part as a signed number."""
    return int(np.array([sum(1 << b for b in part)], np.uint64).view(np.int64)[0])


@dataclass(frozen=True)
class Search:
    """A part and how many of its set bits may be cleared."""

    part: list[int]
    cleared: int


def cheapest(parts: list[list[int]], agreeing: list[int], share: np.ndarray, n: int, most: int) -> tuple[float, list[Search]]:
    """How wide to search each part so that no two fingerprints within ``most`` bits are missed,
    and the estimated cost. ``agreeing`` is the number of pairs that agree in each part."""
    differ = 2 * share * (1 - share)
    best: dict[int, tuple[float, list[Search]]] = {0: (0.0, [])}
    for part, pairs in zip(parts, agreeing):
        # How many times more pairs differ in k bits of the part than in none, and set bits to clear.
        more, clear = np.zeros(most + 1), np.zeros(most + 1)
        more[0] = clear[0] = 1
        for b in part:
            more[1:] += more[:-1] * differ[b] / (1 - differ[b])
            clear[1:] += clear[:-1] * share[b]
        costs = [0.0, *np.cumsum(more) * pairs + np.cumsum(clear) * n * MOVE]
        best = {total: min(((best[total - u][0] + costs[u], best[total - u][1] + ([Search(part, u - 1)] if u else []))
                            for u in range(total + 1) if total - u in best), key=lambda found: found[0])
                for total in range(most + 2)}
    return best[most + 1]


def plan_search(prints: DataFrame, n: int, most: int, widths: tuple[int, ...] = (2, 4)) -> list[Search]:
    """The cheapest search over all ways to deal the bits into one of ``widths`` parts."""
    together = ones_together(prints)
    ways = [correlated_parts(together, n, parts) for parts in widths]
    masks = F.array(*[F.lit(mask(part)) for parts in ways for part in parts])
    values = prints.select("fingerprint", F.posexplode(masks).alias("part", "mask")).select(
        "part", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"))
    agreeing = dict(values.groupBy("part", "value").agg(F.count("*").alias("n")).groupBy("part").agg(
        F.sum(F.col("n").cast("double") * (F.col("n") - 1) / 2)).collect())
    plans, at = [], 0
    for parts in ways:
        plans.append(cheapest(parts, [agreeing.get(at + i, 0) for i in range(len(parts))], together.diagonal() / n, n, most))
        at += len(parts)
    return min(plans, key=lambda plan: plan[0])[1]


def meeting_points(prints: DataFrame, search: list[Search]) -> DataFrame:
    """``bucket`` and ``fingerprint``: all places where a fingerprint may meet one like it."""
    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            for i, s in enumerate(search):
                values = own & np.int64(mask(s.part))
                for k in range(s.cleared + 1):
                    for bits in combinations(s.part, k):
                        gone = np.int64(mask(list(bits)))
                        has = (values & gone) == gone
                        yield pd.DataFrame({"part": i, "value": values[has] ^ gone, "fingerprint": own[has]})

    return prints.select("fingerprint").mapInPandas(placed, "part int, value long, fingerprint long").select(
        F.xxhash64("part", "value").alias("bucket"), "fingerprint")


def near_pairs(buckets: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one bucket within ``most`` bits: enough of them to join all that are joined by any."""
    order = np.lexsort((prints, buckets))
    buckets, prints = buckets[order], prints[order]
    group = np.arange(len(prints))
    left, right = [prints[:0]], [prints[:0]]
    i, step = np.arange(len(prints)), 0
    while len(i):
        step += 1
        i = i[i + step < len(prints)]
        i = i[buckets[i] == buckets[i + step]]
        near = i[np.bitwise_count((prints[i] ^ prints[i + step]).view(np.uint64)) <= most]
        near = near[group[near] != group[near + step]]
        left.append(prints[near])
        right.append(prints[near + step])
        while len(near):
            a, b = group[near], group[near + step]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
            near = near[group[near] != group[near + step]]
    return np.concatenate(left), np.concatenate(right)


def links(prints: DataFrame, search: list[Search], n: int, most: int, block: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints within ``most`` bits. A bucket of more than ``block``
    fingerprints is cut into blocks, any two of which meet in a task of their own."""
    points = store(meeting_points(prints, search), "meeting-points")
    sizes = points.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    sizes = store(sizes.select("bucket", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "buckets")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    met = points.join(sizes, "bucket").select(
        "bucket", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fingerprint")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = pd.concat([pd.DataFrame({"bucket": [], "fingerprint": []}, dtype=np.int64), *batches])
        a, b = near_pairs(whole["bucket"].to_numpy(), whole["fingerprint"].to_numpy(), most)
        yield pd.DataFrame({"a": a, "b": b})

    tasks = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n * len(search) // 500_000))
    return met.repartition(tasks, "bucket").mapInPandas(compared, "a long, b long")


def group_near_duplicates(documents: DataFrame, most: int = 3, block: int = 4096) -> DataFrame:
    """Documents joined, directly or through others, by fingerprints that differ in at most ``most`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id in the group. Null texts, empty ones and those without words share the
    fingerprint 0 and are linked like any others. Repeated rows are like any copies, and a
    row without an id takes its group's. No link is dropped, however many documents meet.
    """
    members = store(fingerprints(documents), "fingerprints")
    prints = store(members.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    n = prints.count()
    search = plan_search(prints, n, most) if n else []
    joined = connected_components(links(prints, search, n, most, block)) if n > 1 else None
    labels = prints.withColumn("component", F.col("fingerprint"))
    if joined is not None:
        labels = prints.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = store(labels.join(least, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return members.join(labels, "fingerprint").select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def hex_digits(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))
