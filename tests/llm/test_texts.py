"""Operators on document texts against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postwise.llm import byte_bpe, fingerprints, jaccard_join, language_id, line_dedup, packing, quality
from postwise.llm.common import tokenizer_file
from postwise.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, dropped string, n_lines string"
WORDS = "over under river stone light water garden winter morning paper window silver forest market".split()


def texts(seed: int = 3, n: int = 60) -> list[str | None]:
    """Made-up prose with copies, near copies, shared lines and odd texts."""
    rng = random.Random(seed)
    line = lambda k: " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(k))
    shared = [line(9) for _ in range(3)]
    out: list[str | None] = [None, "", " ", "\n", "a", "Zoë's 'REPORT' we'll", "x" * 9000, "1" * 3000 + "你好" * 2000,
                             " \t \n\n  " * 800, "\n".join(shared), "\n".join(shared)]
    for _ in range(n):
        own = [line(rng.randrange(3, 40)) for _ in range(rng.randrange(1, 6))]
        if rng.random() < 0.5:
            pad = rng.choice(shared)
            own.insert(rng.randrange(len(own) + 1), f"\t{pad.upper() if rng.random() < 0.5 else pad} ")
        out.append("\n".join(own))
        if rng.random() < 0.3:
            words = out[-1].split(" ")
            words[rng.randrange(len(words))] = "changed"
            out += [out[-1], " ".join(words)]
    return out


@pytest.fixture(scope="module")
def documents(spark):
    """Extra columns have names that operators use for their results."""
    return spark.createDataFrame([(7 * i, t, "en", "x", "y") for i, t in enumerate(texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def without_shared_lines(docs: dict[int, str | None], least: int = 5) -> dict[int, tuple]:
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(line_dedup.WHITE_SPACE))
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < least or i == max(holders[key(x)])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_shared_lines_stay_in_one_document(documents, empty):
    docs = {7 * i: t for i, t in enumerate(texts())}
    expected = without_shared_lines(docs)
    assert sum(dropped for _, _, dropped in expected.values()) > 20
    assert by_id(line_dedup.dedup_lines(documents), "text", "n_lines", "n_dropped") == expected
    assert line_dedup.dedup_lines(empty).count() == 0


def test_line_index_forgets_removed_documents(documents):
    references = line_dedup.line_references(documents)
    removed = references.filter("doc_id % 3 = 0")
    index = line_dedup.LineIndex().add(references).remove(removed)
    left = documents.filter("doc_id % 3 <> 0")
    docs = {7 * i: t for i, t in enumerate(texts()) if 7 * i % 3}
    found = line_dedup.drop_shared_lines(left, line_dedup.line_references(left), index)
    assert by_id(found, "text", "n_lines", "n_dropped") == without_shared_lines(docs)
    gone = line_dedup.LineIndex().add(references).remove(references)
    assert gone.counts.count() == 0
    assert all(not np.frombuffer(cells, np.uint16).any() for cells in gone.filters.values())


def test_full_cuckoo_filter_says_maybe():
    a, b = np.random.default_rng(1).integers(-2**63, 2**63 - 1, (2, 900))
    held = line_dedup.CuckooFilter(256)
    held.insert(a, b)
    assert not held.full and held.contains(a, b).all()
    held.delete(a[:500], b[:500])
    assert held.contains(a[500:], b[500:]).all() and held.contains(a[:500], b[:500]).mean() < 0.05
    small = line_dedup.CuckooFilter(16)
    small.insert(a, b)
    assert small.full and small.contains(b, a).all()


@pytest.mark.parametrize("leaf", [1, 7, 2048])
def test_encoding_by_halves_equals_encoding_at_once(leaf):
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"), leaf)
    for text in texts(5, 12):
        ids = bpe.encode((text or "")[:1500])
        assert ids == bpe.encoding.encode_ordinary((text or "")[:1500])
        assert bpe.decode(ids).decode() == (text or "")[:1500]


def test_encoded_documents(documents, empty):
    found = by_id(byte_bpe.encode_documents(documents), "n_tokens", "decoded_sha256")
    assert found[0][0] == found[7][0] == 0
    assert {i: h for i, (_, h) in found.items()} == {
        7 * i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts())}
    assert byte_bpe.encode_documents(empty).count() == 0


def test_every_token_is_packed_once(documents, empty):
    encode = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_50k.tiktoken")).encoding.encode_ordinary
    ids = {7 * i: [*encode(t or ""), 1] for i, t in enumerate(texts())}
    rows = packing.pack_documents(documents).collect()
    at = dict.fromkeys(ids, 0)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        own = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert (r["start"], r["doc_tokens"]) == (at[r["doc_id"]], len(ids[r["doc_id"]]))
        assert r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        at[r["doc_id"]] += r["length"]
    assert at == {i: len(x) for i, x in ids.items()}
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 2048
    assert packing.pack_documents(empty).count() == 0


def test_cuts_are_the_cheapest():
    rng, costs = random.Random(2), packing.Costs(limit=16, exact=(4, 8))
    for _ in range(200):
        places = sorted({0, *rng.sample(range(1, 60), 20)})
        if max(b - a for a, b in zip(places, places[1:])) > 16:
            continue
        penalty = {p: rng.choice([0.0, 4.0]) for p in places}
        cost = {0: 0.0}
        for b in places[1:]:
            cost[b] = penalty[b] + min(cost[a] + (0 if b - a in (4, 8, 16) else 16 - b + a) for a in cost if b - a <= 16)
        cuts = packing.best_cuts(places, [penalty[p] for p in places], costs)
        paid = sum(penalty[b] + (0 if b - a in (4, 8, 16) else 16 - b + a) for a, b in zip(cuts, cuts[1:]))
        assert (cuts[0], cuts[-1], paid) == (0, places[-1], cost[places[-1]])


def groups_by_brute_force(docs: dict[int, str | None]) -> dict[int, tuple]:
    sets = {}
    for i, text in docs.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in docs}
    for i in docs:
        for j in docs:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in docs}


def test_near_duplicates_form_groups(documents, empty):
    expected = groups_by_brute_force({7 * i: t for i, t in enumerate(texts())})
    assert len({g for _, g in expected.values()}) < len(expected) - 10
    found = jaccard_join.group_near_duplicates(documents)
    assert by_id(found, "n_shingles", "component_id") == expected
    assert jaccard_join.group_near_duplicates(empty).count() == 0


def test_family_of_near_copies_in_small_blocks(spark, monkeypatch):
    """Made-up copies of one text with different words changed: many are alike only through others."""
    monkeypatch.setattr(jaccard_join, "TASK_POSTINGS", 500)
    rng, base = random.Random(4), [f"w{i}" for i in range(150)]
    docs = {}
    for i in range(70):
        words = list(base)
        for at in rng.sample(range(150), rng.randrange(0, 6)):
            words[at] = f"edit{rng.randrange(9)}"
        docs[i] = " ".join(words)
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = jaccard_join.group_near_duplicates(frame, block=8)
    assert by_id(found, "n_shingles", "component_id") == groups_by_brute_force(docs)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (2, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100)}
    assert found.count() == 61


def test_fingerprints_of_edited_texts(documents, empty):
    docs = [(7 * i, t or "") for i, t in enumerate(texts())]
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(documents).collect()}
    prints = defaultdict(set)
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i]["near_edited"] <= 1 and (found[i]["near_next"] == 1) == (text == after)
        prints[found[i]["fingerprint"]].add(text)
    assert len(prints) == len({t for _, t in docs}) and all(len(t) == 1 for t in prints.values())
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_documents_without_id_come_first(spark):
    docs = [(None, "no id"), (1, "first one"), (2, "second"), (5, "the last")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.fingerprint_edits(frame).collect()}
    assert found == {i: hashlib.sha256((text[:len(text) - len(text) // 2] + after[:len(text) // 2]).encode()).hexdigest()
                     for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1])}
    assert fingerprints.fingerprint_edits(frame.filter("doc_id is null")).count() == 1


def test_differing_branches_locate_edits(spark):
    pair = spark.createDataFrame([("one\ntwo\n\nthree\nfour", "one\n2\n\nthree\nfour")], "a string, b string")
    of = fingerprints.fingerprint
    assert pair.select(fingerprints.edited_paragraphs(of(F.col("a")), of(F.col("b")))).first()[0] == [2]


def test_fingerprints_stay_alike_after_small_edits(spark):
    rng = random.Random(4)
    words = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(400)]
    edits = [["new", *words], words[1:], [*words[:200], "new", *words[200:]], [*words[:100], *words[101:]], [*words, "new"]]
    other = [rng.choice(WORDS) + str(rng.randrange(50, 99)) for _ in range(400)]
    frame = spark.createDataFrame([(" ".join(words), " ".join(e)) for e in [words, *edits, words[:200] + other[:200], other]], "a string, b string")
    of = fingerprints.fingerprint
    same, *near, half, far = [r[0] for r in frame.select(fingerprints.likeness(of(F.col("a")), of(F.col("b")))).collect()]
    assert same == 1 and all(0.9 < n < 1 for n in near) and 0.35 < half < 0.65 and far < 0.1


def test_language_of_texts_not_learned_from(spark, empty):
    rng = random.Random(1)
    words = {"aa": "kala talo meri pilvi tuuli metsä järvi".split(), "bb": "huis boom water straat brood fiets".split()}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(rng.randrange(2, 30))), lang)
            for i in range(300) for lang in [rng.choice("ab") * 2]]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 + 3 = !", "aa"), (903, "talo meri pilvi", None)]
    found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r for r in found.collect()}
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert not found[900]["accepted"] and found[900]["score"] == 0
    held = [(found[i], lang) for i, text, lang in rows[:300] if found[i]["held_out"]]
    assert len(held) > 50 and np.mean([r["lang_pred"] == lang for r, lang in held]) > 0.97
    assert language_id.identify_languages(empty).count() == 0


def test_quality_of_texts_not_learned_from(spark, empty):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(300):
        bad = rng.random() < 0.3
        some = [rng.choice(WORDS) for _ in range(rng.randrange(5, 60))]
        rows.append((i, " ".join(w + "$$$" for w in some) if bad and i % 2 else " ".join([some[0]] * 30 if bad else some)))
        labels.append((i, 1 - bad))
    frame = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    found = quality.score_quality(frame, spark.createDataFrame([*labels, (902, None)], "doc_id long, quality int"))
    found = {r["doc_id"]: r for r in found.collect()}
    held = [found[i]["predicted"] == good for i, good in labels if found[i]["held_out"]]
    assert len(held) > 30 and np.mean(held) > 0.95
    assert found[900]["score"] == found[901]["score"] and 0 <= found[900]["score"] <= 1
    assert quality.score_quality(empty, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
