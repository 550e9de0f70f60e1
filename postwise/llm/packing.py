"""Pack documents into training sequences with little padding and few broken sentences.

The documents of a partition form one stream of tokens, in stored order. Dynamic
programming picks the places where the stream is cut into sequences: best at the end of
a document, else at the end of a sentence, and inside a sentence only where there is no
other place within reach. A sequence costs its padding, a cut inside a document a
penalty. The cheapest earlier cut within one sequence length is kept at the head of a
monotone queue, so the time is linear in the number of places.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwise.llm.byte_bpe import byte_bpe
from postwise.llm.common import id_text, tokenizer_file, with_ids_of

COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


@dataclass(frozen=True)
class Costs:
    """All in tokens of padding that a cut or a sequence is worth."""

    limit: int = 2048
    sentence_cut: float = 4.0
    token_cut: float = 48.0
    #: Sequences of these lengths need no padding.
    exact: tuple[int, ...] = (256, 512, 1024)


def best_cuts(places: list[int], penalties: list[float], costs: Costs) -> list[int]:
    """The chosen places, from the first to the last one. Neighbours may lie ``limit`` apart at most."""
    best, back, queue = [0.0] * len(places), [0] * len(places), deque([(places[0] * 1.0, 0)])
    index = {p: i for i, p in enumerate(places)}
    for i in range(1, len(places)):
        at = places[i]
        while places[queue[0][1]] < at - costs.limit:
            queue.popleft()
        found, j = queue[0]
        found += costs.limit - at
        for length in costs.exact:
            k = index.get(at - length)
            if k is not None and best[k] < found:
                found, j = best[k], k
        best[i], back[i] = found + penalties[i], j
        key = best[i] + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    cuts, i = [places[-1]], len(places) - 1
    while i:
        i = back[i]
        cuts.append(places[i])
    return cuts[::-1]


def cut_places(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray, costs: Costs, apart: int = 12):
    """Where ``ids`` may be cut, and at what penalty. ``ends`` are the documents' ends and
    ``closing`` tells of each token id whether it closes a sentence. Of sentence ends closer
    than ``apart`` tokens one is enough."""
    sentences = np.flatnonzero(closing[ids]) + 1
    sentences = sentences[np.diff(sentences // apart, append=-1) != 0]
    places = np.union1d(np.concatenate([[0], ends]), sentences)
    penalties = np.where(np.isin(places, ends), 0.0, costs.sentence_cut)
    wide = np.flatnonzero(np.diff(places) > costs.limit)
    if wide.size:  # sentences longer than a sequence
        inner = np.concatenate([np.arange(places[i] + costs.limit, places[i + 1], costs.limit) for i in wide])
        at = np.searchsorted(places, inner)
        places, penalties = np.insert(places, at, inner), np.insert(penalties, at, costs.token_cut)
    return places.tolist(), penalties.tolist()


def last_lengths(left: int, costs: Costs) -> list[int]:
    """How to lay out what is left at the end: as one padded sequence or, if that is
    cheaper, as several whose lengths are powers of two."""
    bits = [1 << i for i in range(left.bit_length() - 1, -1, -1) if left >> i & 1]
    return bits if (len(bits) - 1) * costs.token_cut < costs.limit - left else [left]


@dataclass
class Piece:
    """Some consecutive tokens of a document."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int


class Packer:
    """Packs a stream of documents batch by batch; what does not fill a sequence waits."""

    def __init__(self, closing: np.ndarray, first_id: int = 0, costs: Costs = Costs()):
        self.closing, self.next_id, self.costs, self.waiting = closing, first_id, costs, []

    def add(self, documents: list[Piece], last: bool = False) -> list[tuple]:
        """Rows of the sequences that are complete now; with ``last``, of all that is left."""
        pieces = self.waiting + documents
        self.waiting = []
        if not pieces:
            return []
        ids = np.concatenate([p.ids for p in pieces])
        ends = np.cumsum([len(p.ids) for p in pieces])
        cuts = best_cuts(*cut_places(ids, ends, self.closing, self.costs), self.costs)
        tail = cuts[-1] - cuts[-2]
        if tail not in (*self.costs.exact, self.costs.limit):
            cuts.pop()
            if last:
                cuts += (cuts[-1] + np.cumsum(last_lengths(tail, self.costs))).tolist()
        rows, starts = [], [0, *ends.tolist()]
        for begin, end in zip(cuts, cuts[1:]):
            for piece, a, b, at in parts(pieces, starts, begin, end):
                own = piece.ids[a:b]
                rows.append((piece.doc_id, piece.start + a, len(own), crc32(own.astype("<u4").tobytes()),
                             piece.doc_tokens, self.next_id, at - begin))
            self.next_id += 1
        if cuts[-1] < starts[-1]:
            self.waiting = [Piece(p.doc_id, p.start + a, p.ids[a:b].copy(), p.doc_tokens)
                            for p, a, b, _ in parts(pieces, starts, cuts[-1], starts[-1])]
        return rows


def parts(pieces: list[Piece], starts: list[int], begin: int, end: int):
    """Of the pieces between two places of the stream: the piece, which of its ids lie
    there, and where these begin in the stream."""
    i = bisect_right(starts, begin) - 1
    while i < len(pieces) and starts[i] < end:
        at = starts[i]
        yield pieces[i], max(begin - at, 0), min(end - at, len(pieces[i].ids)), max(begin, at)
        i += 1


def pack_documents(documents: DataFrame, ranks: bytes | None = None, end_id: int = 1,
                   costs: Costs = Costs()) -> DataFrame:
    """Pack every whole text into sequences of at most ``costs.limit`` tokens.

    A document is its token ids followed by ``end_id``; null and empty texts are that id
    alone. Every token lies in exactly one piece. A sequence is meant to be padded to the
    limit unless its length is a power of two. Repeated rows are packed one by one.

    Returns one row per piece: ``doc_id``; ``start`` in the document and ``length`` in
    tokens; ``ids_crc32`` of its ids as little-endian 32-bit numbers; ``doc_tokens`` of the
    whole document; ``sequence_id``; ``offset`` in the sequence. Partitions are packed
    independently, so nothing is shuffled and a lost task is simply run again.
    """
    sent = documents.sparkSession.sparkContext.broadcast(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe(sent.value)
        closing = np.zeros(max(bpe.lengths) + 1, bool)
        closing[[i for token, i in bpe.vocabulary.items() if token.rstrip(b' "\')\n')[-1:] in (b".", b"!", b"?")
                 or token.endswith(b"\n")]] = True
        packer = Packer(closing, TaskContext.get().partitionId() << 40, costs)
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids = bpe.encoding.encode_ordinary(text)
                ids.append(end_id)
                pieces.append(Piece(doc_id, 0, np.array(ids, np.uint32), len(ids)))
            yield pd.DataFrame(packer.add(pieces), columns=COLUMNS)
        yield pd.DataFrame(packer.add([], last=True), columns=COLUMNS)

    return with_ids_of(documents.select(id_text(), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        packed, "doc_id string, " + ", ".join(f"{c} long" for c in COLUMNS[1:])), documents)
