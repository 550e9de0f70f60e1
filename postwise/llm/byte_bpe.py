"""Byte-level BPE for texts of any length, by joining the encodings of their halves.

Encoding is a homomorphism up to a seam: the tokens of ``left + right`` are those of
``left``, then those of ``right``, except near the place where the two meet. The split
pattern fixes where that ends. A run of letters, or of digits, always ends a piece, and
whether it ends there depends on nothing further left. So the last such end inside
``left`` and the first inside ``right`` are piece ends in the joined text too, and only
the window between them has to be encoded again. The window grows until both are found;
without any it takes in the whole side. Decoding needs no seam: bytes are concatenated.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwise.llm.common import id_text, tokenizer_file, with_ids_of

#: The split pattern of the public rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END = r"\p{L}(?=\P{L})|\p{N}(?=\P{N})"
FIRST_END, LAST_END = regex.compile(_END), regex.compile("(?r)" + _END)


class ByteBpe:
    """Encoder and decoder over one rank file. Texts up to ``leaf_chars`` are encoded at once."""

    def __init__(self, ranks: bytes, leaf_chars: int = 2048):
        self.vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.vocabulary, special_tokens={})
        self.lengths = {rank: len(token) for token, rank in self.vocabulary.items()}
        self.decimal = {rank: str(rank) for rank in self.vocabulary.values()}
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.encoding.encode_ordinary(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The ids of ``left + right`` from those of both sides."""
        last, first = LAST_END.search(left), FIRST_END.search(right)
        start, end = last.end() if last else 0, first.end() if first else len(right)
        keep = len(left_ids) - self._tokens(reversed(left_ids), left[start:])
        skip = self._tokens(right_ids, right[:end])
        return left_ids[:keep] + self.encoding.encode_ordinary(left[start:] + right[:end]) + right_ids[skip:]

    def _tokens(self, ids, text: str) -> int:
        """How many of ``ids``, from their start, make up ``text``."""
        left, count = len(text.encode()), 0
        for i in ids:
            if left <= 0:
                break
            left -= self.lengths[i]
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def byte_bpe(ranks: bytes) -> ByteBpe:
    """One encoder per worker process and rank file."""
    return ByteBpe(ranks)


def encode_documents(documents: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Token ids of every whole text, and a digest of what they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded bytes), both in lowercase hex.
    Null and empty texts have no tokens. Each row is encoded by itself, so repeated
    rows give repeated results. ``ranks`` is the content of a rank file; by default
    the multilingual one in ``TOKENIZER_DIR``.
    """
    sent = documents.sparkSession.sparkContext.broadcast(ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken"))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe(sent.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text)
                decimal = ",".join(map(bpe.decimal.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(decimal.encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", *out.columns]]

    return with_ids_of(documents.select(id_text(), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        encoded, "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string"), documents)
