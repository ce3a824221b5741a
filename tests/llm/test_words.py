"""Exact copies, spelling variants and collocations against brute-force versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.llm import collocations, exact_copies, spelling

SCHEMA = "doc_id long, text string, lang string, n long, hash string, word string, class int"
A_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts, langs=("en",)):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(k, t, langs[k % len(langs)], 5, "x", "y", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int, words: list[str]) -> str:
    rng = np.random.default_rng(seed)
    picked = rng.choice(words, n, p=(w := 1 / np.arange(1, len(words) + 1)) / w.sum())
    return "".join(w + rng.choice([" ", " ", " ", "  ", ", ", ". ", "\n", "\t"]) for w in picked)


# -- exact copies -----------------------------------------------------------------------


def copies_by_hand(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id is None, -len(text or ""), doc_id))
    out = Counter()
    for content, members in groups.items():
        keep = min(members)[2]
        for *_, doc_id in members:
            digest = hashlib.sha256(content.encode()).hexdigest()
            out[doc_id, keep, len(members), doc_id == keep, digest] += 1
    return out


TEXTS = [None, "", " \n\x0b", "same text", "sametext", "s a m e\ttext", "same  text", "other", "Same text",
         "東京 😀", "東京\n😀", " ", "long " * 50_000, "long " * 50_000]


@pytest.mark.parametrize("hashed", [exact_copies.content_hash, lambda text: F.substring(exact_copies.content_hash(text), 1, 0)])
def test_copies_also_when_all_hashes_collide(spark, hashed):
    docs = documents(spark, TEXTS)
    docs = docs.unionByName(docs.where("doc_id in (5, 7)"))
    got = exact_copies.exact_copies(docs, hashed)
    assert Counter(tuple(r) for r in got.collect()) == copies_by_hand([(r.doc_id, r.text) for r in docs.collect()])
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_copies_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a long  one"), (3, "a long one"), (None, "b")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_copies(docs).collect()}
    assert got == {(None, 3, 2, False), (3, 3, 2, True), (None, None, 1, True)}


# -- spelling variants ------------------------------------------------------------------


def words_by_hand(rows) -> Counter:
    out = Counter()
    for doc_id, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(A_Z)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0 and doc_id is not None:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            out[run] += 1
    return Counter({w: n for w, n in out.items() if len(w) >= 7 and n >= 2})


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def variants_by_hand(counts: Counter) -> set:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]]))
    return out


def test_variants_of_counted_words(spark):
    """Chains of forms, ties, lists of more than one tile, and words of very different lengths."""
    rng = np.random.default_rng(5)
    words = {"remember": 20_000, "remembre": 3, "rememberr": 1_000, "rememberrs": 90, "rememberrrs": 7, "aaaaaaa": 2, "aaaaaaaa": 20,
             "aaaaaaaaa": 200, "éclairs": 2, "eclairs": 20, "iclairs": 20, "x" * 3_000: 5, "x" * 2_999: 60, "y" + "x" * 2_999: 5}
    for a in "abcdefghijklmnopqrstuvwxyzàáâãäå":
        words |= {f"tile{a}{b}s": int(rng.integers(2, 400)) for b in "abcdefghijklm"}
    for _ in range(400):
        words["".join(rng.choice(list("abc"), rng.integers(7, 11)))] = int(rng.integers(2, 300))
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in spelling.variants(table).collect()} == variants_by_hand(Counter(words))


def test_variants_of_texts(spark):
    rng = np.random.default_rng(3)
    names = ["".join(rng.choice(list("etaoinÉé"), rng.integers(5, 12))) for _ in range(60)]
    names += [w[:k] + "x" + w[k:] for w in names[:20] for k in (0, 3)]
    texts = [None, "", "7 !", "KelvinKelvin İstanbul", *(prose(k, 900, names) for k in range(12))]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 9"))
    want = variants_by_hand(words_by_hand([(r.doc_id, r.text) for r in docs.collect()]))
    assert len(want) > 50 and {tuple(r) for r in spelling.word_variants(docs).collect()} == want
    assert spelling.word_variants(docs.where("doc_id < 3")).count() == 0


# -- collocations -----------------------------------------------------------------------


def collocations_by_hand(rows, least: int, top: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = defaultdict(int)
        for p, a in often.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    covered[p[k : k + size]] = max(covered[p[k : k + size]], a)
        best = []
        for p, a in often.items():
            if 100 * covered[p] >= 80 * a:
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def test_collocations(spark):
    vocabulary = "the of Tea green New York city ÉCOLE école 東京 a-b x&y one two three four five six".split()
    texts = [None, "", " .,", "of " * 40_000, *(prose(k, 700, vocabulary) for k in range(20))]
    texts += [texts[5]] * 12
    docs = documents(spark, texts, langs=("en", None, "fr"))
    rows = [(r.lang, r.text) for r in docs.collect()]
    for least, top in ((30, 2000), (4, 7), (200, 2000)):
        want = collocations_by_hand(rows, least, top)
        assert want and sorted(tuple(r) for r in collocations.collocations(docs, least, top).collect()) == want
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    """Made-up counts near the largest possible: the score stays exact."""
    huge = 9 * 10**18
    counts = spark.createDataFrame(
        [("en", "a", 1, huge), ("en", "b", 1, huge - 1), ("en", "a b", 2, huge - 7)], "lang string, phrase string, words int, f long"
    )
    (row,) = collocations.scored(counts).collect()
    assert row["score"] == 2_000_000 * (huge - 7) // (2 * huge - 1)


def test_equal_passages_share_chunks():
    passage = prose(1, 400, [f"w{k}" for k in range(200)])
    inside = set(collocations.chunks("one two " + passage)) & set(collocations.chunks(passage + "three"))
    assert len(inside) >= len(collocations.chunks(passage)) - 2


@pytest.mark.parametrize("n", [2, 3, 64, 65, 200])
def test_tiles_cover_every_pair_once(n):
    seen = Counter()
    for _, left, right in spelling.tiles(np.array([n]), np.array([0])):
        for a, b in zip(left, right):
            seen.update({(i, j) for i in a for j in b if i >= 0 and j >= 0 and (i < j if a[0] == b[0] else True)})
    assert len(seen) == n * (n - 1) // 2 and set(seen.values()) == {1}
