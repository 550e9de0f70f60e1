"""What conversations share: the trie of their turns, with totals for each node.

Conversations are sorted by their turns and dealt out in ranges, the shards. A node whose
conversations all lie in one shard is finished there. Any other node holds the first
conversation of some shard, so it lies on the path of one of the splitters between shards.
The trie of these paths, the skeleton, is small and known to every task: shards hand in what
they know of its nodes, which is added up over shards and then from the leaves to the root.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwise.llm.common import store

#: Bytes that stand for one turn in a path.
TURN = 16
#: Sampled conversations for each splitter.
SAMPLED = 32
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SHARD_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string, parent long, node long, shard int, size long, ends string")


@dataclass(eq=False, slots=True)
class Node:
    above: Node | None
    depth: int
    #: UTF-8 bytes of its last text.
    size: int
    #: Its number in the skeleton, if it lies there.
    number: int | None = None
    first: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)

    def add(self, first: int | None, n_convs: int) -> None:
        self.n_convs += n_convs
        if self.first is None or first is not None and first < self.first:
            self.first = first

    def finish(self) -> None:
        """Complete the totals, once all nodes below have been finished, and hand them up."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.size
        if self.above is not None:
            self.above.add(self.first, self.n_convs)
            self.above.n_children += 1
            self.above.n_leaves += self.n_leaves
            self.above.saved += self.saved


Skeleton = dict[tuple[int, bytes], int]


def skeleton_of(paths: list[bytes]) -> Skeleton:
    """Numbers of all nodes on ``paths``, by the number of the node above and the turn. The root is 0."""
    found: Skeleton = {}
    for path in paths:
        number = 0
        for at in range(0, len(path), TURN):
            number = found.setdefault((number, path[at:at + TURN]), len(found) + 1)
    return found


def shared_turns(a: bytes, b: bytes) -> int:
    if a == b[:len(a)]:
        return len(a) // TURN
    at = 0
    while a[at:at + TURN] == b[at:at + TURN]:
        at += TURN
    return at // TURN


def shard_nodes(conversations: list[tuple[bytes, int, list[int]]], skeleton: Skeleton) -> list[Node]:
    """The nodes of a shard's sorted conversations (path, id, sizes of its texts), each after the one above it."""
    root = Node(None, 0, 0, 0)
    nodes, stack, before = [root], [root], b""
    for path, conv_id, sizes in conversations:
        del stack[shared_turns(before, path) + 1:]
        for at in range((len(stack) - 1) * TURN, len(path), TURN):
            above = stack[-1]
            number = None if above.number is None else skeleton.get((above.number, path[at:at + TURN]))
            stack.append(Node(above, above.depth + 1, sizes[at // TURN], number))
            nodes.append(stack[-1])
        stack[-1].add(conv_id, 1)
        stack[-1].ends.append(conv_id)
        before = path
    for node in reversed(nodes):
        if node.number is None:
            node.finish()
    return nodes


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``path`` (a digest of each turn, in order) and ``sizes`` of the texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    said = turns.filter("conv_id is not null").select(
        "conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.filter("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    ordered = said.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.size").alias("sizes"))


def splitters(paths: DataFrame, shard_turns: int) -> list[tuple[bytes, int]]:
    """Conversations (path and id) that part all others into ranges of about ``shard_turns`` turns.

    They come from a sample of bounded size, which decides how even the ranges are, not what
    the result is.
    """
    total, turns = paths.agg(F.count("*"), F.sum(F.size("sizes") + 1)).first()
    shards = -(-(turns or 0) // shard_turns)
    if shards < 2:
        return []
    steps = 1 << 30
    share = min(steps, -(-steps * SAMPLED * shards // total))
    rows = paths.filter(F.pmod(F.xxhash64("conv_id"), F.lit(steps)) < share).select("path", "conv_id").collect()
    found = sorted((bytes(r["path"]), r["conv_id"]) for r in rows)
    return [found[i * len(found) // shards] for i in range(1, shards)] if len(found) >= shards else found


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 100_000) -> DataFrame:
    """One row for each distinct start of a conversation, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may add ids that
    have no turns. Turns are ordered by ``turn``, null first, and equal ones by a digest. Null
    roles and texts are empty, and rows without a ``conv_id`` take no part. Without any
    conversation there are no nodes.

    ``conv_id`` is the smallest conversation that begins this way and ``n_convs`` their number;
    ``parent_conv_id`` is that of the node above. ``n_children`` and ``n_leaves`` count the nodes
    right below and the ends of the subtree. ``saved_tokens`` are the bytes of text that the
    subtree saves by storing each node once. ``ends_sha256`` is a digest of the conversations
    that end here: their ids in order, joined by commas.
    """
    spark = turns.sparkSession
    paths = store(conversation_paths(turns, conversations), "conversation-paths")
    cuts = splitters(paths, shard_turns)
    skeleton = skeleton_of([path for path, _ in cuts])
    sent = spark.sparkContext.broadcast((cuts, skeleton))

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(sent.value[0], (bytes(p), c)) for p, c in zip(path, conv_id)], dtype="int32")

    def finished(key: tuple[int], shard: pd.DataFrame) -> pd.DataFrame:
        rows = sorted(zip(map(bytes, shard["path"]), shard["conv_id"].tolist(), shard["sizes"]), key=lambda r: r[:2])
        out = []
        for n in shard_nodes(rows, sent.value[1]):
            ends = ",".join(map(str, n.ends))
            totals = (n.n_convs, n.n_children, n.n_leaves, n.saved)
            if n.number is None:
                # What lies right below the skeleton learns later which conversation is the first above it.
                inner = n.above.number is None
                out.append((n.first, n.depth, n.above.first if inner else None, *totals, sha256(ends.encode()).hexdigest(),
                            None if inner else n.above.number, None, key[0], n.size, None))
            else:
                out.append((n.first, n.depth, None, *totals, None, None, n.number, key[0], n.size, ends))
        frame = pd.DataFrame(out, columns=[*COLUMNS, "parent", "node", "shard", "size", "ends"])
        return frame.astype({c: "Int64" for c in ("conv_id", "parent_conv_id", "parent", "node")})

    nodes = store(paths.withColumn("shard", shard_of("path", "conv_id")).groupBy("shard").applyInPandas(finished, SHARD_SCHEMA),
                  "trie-nodes")
    top = skeleton_totals(nodes.filter("node is not null"), skeleton)
    known = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    low = nodes.filter("node is null").join(known, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return low.select(*COLUMNS).unionByName(top.select(*COLUMNS))


def skeleton_totals(parts: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Finished nodes of the skeleton, from what each shard knows of them. Only one row for each
    such node reaches the driver."""
    sums = {r["node"]: r for r in parts.groupBy("node").agg(
        F.min("conv_id").alias("first"), F.max("depth").alias("depth"), F.max("size").alias("size"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()}
    nodes: dict[int, Node] = {}
    for above, number in [(None, 0), *((above, number) for (above, _), number in skeleton.items())]:
        if r := sums.get(number):
            nodes[number] = Node(nodes.get(above), r["depth"], r["size"], number, r["first"], r["n_convs"], r["n_children"],
                                 r["n_leaves"], r["saved_tokens"])
    for node in reversed(nodes.values()):
        node.finish()
    rows = [(number, n.first, n.depth, n.above.first if n.above else None, n.n_convs, n.n_children, n.n_leaves, n.saved)
            for number, n in nodes.items()]
    known = parts.sparkSession.createDataFrame(rows, "node long, " + ", ".join(f"{c} long" for c in COLUMNS[:-1]))

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The digest of each node's ends, a piece at a time: they can be a third of all conversations."""
        node, digest = None, None
        for batch in batches:
            for number, ends in zip(batch["node"], batch["ends"]):
                if number == node:
                    digest.update(b"," + ends.encode())
                    continue
                if digest:
                    yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest = number, sha256(ends.encode())
        if digest:
            yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})

    ends = parts.filter("ends <> ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    ends = ends.select("node", "ends").mapInPandas(digested, "node long, ends_sha256 string")
    return known.join(ends, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())))
