"""Conversation tries, source divergence and SimHash groups against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from postwise.llm import prefix_trie, simhash, source_divergence

TURNS = "note string, turn long, text string, role string, conv_id long"


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
    rows = set()
    for node, found in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [other for other in below if not any(o[:-1] == other for o in below if o)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node))
        rows.add((min(found), len(node), min(members[node[:-1]]) if node else None, len(found),
                  sum(len(o) == len(node) + 1 for o in below), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [7, 40, 100_000])
def test_trie_equals_brute_force(spark, shard_turns):
    rng = random.Random(5)
    said = {c: [(rng.choice(["user", "", "assistant"]), rng.choice(["a", "é", "", "go on"])) for _ in range(rng.randrange(5))]
            for c in range(80)}
    said |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(100, 160)}  # a third are copies
    said[200] = [("user", "hello")] * 300
    rows = [("x", t if t else None, text or None, role or None, c) for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    rows.append(("x", 1, "nobody's", "user", None))
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in said], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), everyone, shard_turns=shard_turns).collect()
    assert {tuple(r) for r in found} == brute_force_trie(said) and len(found) == len({tuple(r) for r in found})


def test_no_conversations_make_no_trie(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(empty).count() == 0
    one = prefix_trie.prefix_trie(empty, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in one] == [(7, 0, None, 1, 0, 1, 0)]


def brute_force_divergence(rows: list[tuple], least: int, most: int) -> set[tuple]:
    texts = [tuple(x or "" for x in row) for row in rows]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = [(lang, source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))) for lang, source, text in texts]
    out = set()
    for lang in {lang for lang, _, _ in found}:
        seen = Counter(t for l, _, words in found if l == lang for t in set(words))
        kept = sorted(t for t, n in seen.items() if n >= least)
        counts = defaultdict(Counter)
        for l, source, words in found:
            if l == lang:
                counts[source].update(t for t in words if t in kept)
                counts[None].update(t for t in words if t in kept)
        p = {s: {t: 1 + 10**9 * (c[t] + 5) // (c.total() + 5 * len(kept)) for t in kept} for s, c in counts.items()}
        for s in counts:
            if s is None:
                continue
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in counts if o not in (s, None)]
            marks = [(p[None][t] - p[s][t], t.encode()) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(marks)[:most])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)}
    return out


def test_divergence_equals_brute_force(spark):
    rng = random.Random(3)
    words = ["Éa", "éa", "ÉA", "cat", "Cat", "dog", "日本", "x1y", "fish-bone", "it's", "sun", "moon", "\t", "9"]
    rows = [(rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "a", "a", "b", "c", None]),
             " ".join(rng.choices(words, [rng.random() for _ in words], k=rng.randrange(12)))) for _ in range(300)]
    rows += [("fr", "a", "rare"), ("fr", "b", None), ("en", "silent", ""), ("en", "zz", "dog " * 5000)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, value int")
    found = source_divergence.source_divergence(frame, least_documents=9, most_terms=4).collect()
    assert {tuple(r) for r in found} == brute_force_divergence(rows, 9, 4) and len(found) == len({tuple(r) for r in found})


def test_divergence_without_frequent_terms(spark):
    schema = "lang string, source string, text string"
    rows = spark.createDataFrame([("en", "a", "one"), ("en", "b", "two")], schema)
    assert {tuple(r) for r in source_divergence.source_divergence(rows).collect()} == {
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert source_divergence.source_divergence(rows.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["", " \n", "One", "one  TWO", "a b c", "a b c d", "É b c É b c É b", "x " * 70_000 + "y z"]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        runs = [words[i:i + 3] for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == expected


def components(prints: list[int], most: int) -> dict[int, int]:
    """The least member of each one's group, by comparing all pairs."""
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= most and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("search, block", [([(0, 16, 0), (16, 32, 0), (32, 48, 0), (48, 64, 0)], 3),
                                           ([(0, 32, 1), (32, 64, 1)], 4096), ([(0, 20, 2), (20, 64, 0)], 3)])
def test_every_close_pair_meets(spark, search, block):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(12)]
    for p in list(prints):
        for _ in range(4):
            prints.append(prints[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) if rng.random() < .7 else p ^ 7)
    prints = sorted({int(np.uint64(p).astype(np.int64)) for p in prints} | {0, 7, 63})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    parts = [simhash.Search(list(range(a, b)), cleared) for a, b, cleared in search]
    expected = components(prints, 3)
    found = simhash.links(frame, parts, len(prints), 3, block).collect()
    assert all(((r["a"] ^ r["b"]) % 2**64).bit_count() <= 3 for r in found)
    group = {p: p for p in prints}
    for _ in prints:
        for r in found:
            group[r["a"]] = group[r["b"]] = min(group[r["a"]], group[r["b"]])
    assert group == expected


def test_searches_leave_no_gap():
    rng = np.random.default_rng(1)
    parts = [list(range(i, i + 16)) for i in range(0, 64, 16)]
    for pairs in ([5, 5, 5, 5], [10**15, 5, 5, 5], [10**15, 10**15, 10**15, 5], [0, 0, 0, 0]):
        _, found = simhash.cheapest(parts, pairs, rng.uniform(0.3, 0.6, 64), 1000, 3)
        assert sum(s.cleared + 1 for s in found) == 4
    assert len(simhash.cheapest(parts, [10**15, 5, 5, 5], np.full(64, 0.5), 1000, 3)[1]) == 3


def test_correlated_bits_share_a_part():
    bits = np.random.default_rng(2).integers(0, 2, (500, 64))
    bits[:, 40:48] = bits[:, :8]
    found = simhash.correlated_parts((bits.T @ bits).astype(float), 500, 4)
    assert sorted(b for part in found for b in part) == list(range(64))
    assert all(any({i, i + 40} <= set(part) for part in found) for i in range(8))


def test_documents_with_close_fingerprints_are_grouped(spark):
    rng = random.Random(4)
    story = [f"w{rng.randrange(500)}" for _ in range(900)]
    edited = [*story[:450], "new", *story[450:]]
    texts = [" ".join(story), " ".join(edited), " ".join(story).upper(), None, "", " \t", "alone here", "w1 w2 w3 w4"] + ["same words"] * 40
    rows = [(i + 5, text, "x") for i, text in enumerate(texts)] + [(None, "same words", "x"), (5, texts[0], "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = simhash.group_near_duplicates(frame).collect()
    prints = [simhash.fingerprint(text or "") for _, text, _ in rows]
    group = components(list(set(prints)), 3)
    first = {g: min(d for (d, _, _), p in zip(rows, prints) if d is not None and group[p] == g) for g in group.values()}
    expected = Counter((d, f"{p % 2**64:016x}", first[group[p]]) for (d, _, _), p in zip(rows, prints))
    assert Counter(tuple(r) for r in found) == expected
    assert simhash.group_near_duplicates(frame.limit(0)).count() == 0
