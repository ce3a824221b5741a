"""Text operators against brute-force versions, exact round trips and odd rows.

All texts, secrets, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import re
import time
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from usagelens.llm import disclosure, mixing, packing, quality, repetition, secret_scan, simhash, toxicity
from usagelens.llm.tables import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, blob string, part int"
SOME = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(SOME, n))


def documents(spark, texts, sources=None):
    """Documents with two extra columns whose names the operators use themselves."""
    rows = [
        (k, text, "en" if k % 2 else None, (sources or ["a"] * len(texts))[k], len(text or ""), "x", 7)
        for k, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def odd(spark):
    """Null, empty, blank, one-word, non-Latin and very long texts, and a repeated row."""
    docs = documents(spark, [None, "", " \n ", "one", "déjà vu 東京 😀", "long " * 60_000, sentence(1, 40)])
    return docs.unionByName(docs.where("doc_id = 6"))


EVERY = {
    "packing": lambda docs, path: packing.pack_documents(docs),
    "mixing": lambda docs, path: mixing.mix(docs),
    "mixed texts": lambda docs, path: mixing.apply_mix(docs),
    "near duplicates": lambda docs, path: simhash.near_duplicates(docs),
    "unique texts": lambda docs, path: simhash.without_near_duplicates(docs),
    "secrets": lambda docs, path: secret_scan.scan_versions(docs, path),
    "redaction": lambda docs, path: secret_scan.redact(docs, path),
    "quality": lambda docs, path: quality.judge(docs, docs.select("doc_id")),
    "repetition": lambda docs, path: repetition.repetition(docs),
    "personal data": lambda docs, path: disclosure.personal_data(docs),
    "toxicity": lambda docs, path: toxicity.score(docs, np.zeros(1 << toxicity.BITS, np.float32), -1.0),
}


@pytest.mark.parametrize("name", EVERY)
def test_odd_rows_and_empty_tables(odd, tmp_path, name):
    assert {r["doc_id"] for r in EVERY[name](odd, str(tmp_path / "ledger")).select("doc_id").collect()} <= set(range(7))
    assert EVERY[name](odd.limit(0), str(tmp_path / "none")).count() == 0


def test_packing_round_trip(spark, small_dir):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 200").toPandas()
    docs.loc[0, "text"] = "ends with <|endoftext|> and 東京 😀"
    docs.loc[1, "text"] = None
    rows = packing.pack_documents(spark.createDataFrame(docs[["doc_id", "text"]])).toPandas()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {d: [*own.encode(t or "", add_special_tokens=False).ids, 0] for d, t in zip(docs["doc_id"], docs["text"])}
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        assert pieces["piece"].tolist() == list(range(len(pieces)))
        assert (pieces["length"][1:] == 2048).all() and pieces["length"].sum() == len(ids[doc_id])
        for r in pieces.itertuples():
            part = np.array(ids[doc_id][r.start : r.start + r.length], "<u4")
            assert zlib.crc32(part.tobytes()) == r.ids_crc32
    assert set(rows["doc_id"]) == set(ids)
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert pieces["length"].sum() <= 2048
    assert rows["sequence_id"].nunique() <= rows["length"].sum() / 2048 * 1.02 + 2


def test_lower_bound_never_exceeds_the_best_packing():
    def fewest(sizes, capacity):
        best = len(sizes)

        def place(k, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if k == len(sizes):
                best = len(bins)
                return
            for i in range(len(bins)):
                if bins[i] + sizes[k] <= capacity:
                    place(k + 1, [*bins[:i], bins[i] + sizes[k], *bins[i + 1 :]])
            place(k + 1, [*bins, sizes[k]])

        place(0, [])
        return best

    for seed in range(60):
        sizes = np.random.default_rng(seed).integers(1, 21, 7)
        bins, offsets, n = packing.best_fit_decreasing(sizes, 20)
        assert packing.lower_bound(sizes, 20) <= fewest(sizes.tolist(), 20) <= n
        assert np.bincount(bins, sizes).max() <= 20
    assert packing.lower_bound(np.array([11, 11, 11]), 20) == 3  # more than their sum needs


def test_mix_meets_targets(spark):
    texts = [sentence(k, 1 + k % 90) for k in range(400)]
    docs = documents(spark, texts, [("a", "b", "c", None)[min(k % 7, 3)] for k in range(400)])
    rows = mixing.mix(docs).toPandas()
    assert rows["taken"].sum() == pytest.approx(1.5 * rows["size"].sum(), abs=4)
    assert (rows["taken"] <= 2 * rows["size"]).all()
    for _, own in rows.groupby("source", dropna=False):
        assert own["taken"].sum() == pytest.approx(own["target"].iloc[0], abs=1)
    # 5, 2, 1 and 5 for a, b, c and null; a and b end at their cap
    sizes = rows.groupby("source", dropna=False)["source_size"].first()
    targets = rows.groupby("source", dropna=False)["target"].first()
    free = targets < 2 * sizes - 1e-6
    shares = (targets / pd.Series([5, 2, 1, 5], targets.index))[free]
    assert shares.max() - shares.min() < 1e-6
    assert ((targets / pd.Series([5, 2, 1, 5], targets.index))[~free] <= shares.min() + 1e-6).all()
    assert mixing.mix(docs).toPandas().sort_values("doc_id").equals(mixing.mix(docs).toPandas().sort_values("doc_id"))
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.n_words("text"))).first()[0] == rows["taken"].sum()


def test_documents_without_or_with_repeated_ids_stay(spark):
    texts = [sentence(k, 60) for k in range(6)]
    ids = [4, 4, None, None, 2, 1]
    rows = [(i, t, "en", "a", len(t), "x", 7) for i, t in zip([*ids, 9, None, 4], [*texts, texts[2], texts[5], texts[0]])]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    # an id is preferred to none; the repeated row and the copies go
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {
        (9 if k == 2 else i, t) for k, (i, t) in enumerate(zip(ids, texts))
    }
    assert kept.count() == 6
    mixed = mixing.apply_mix(kept, epochs=2.0)
    assert sorted(r["text"] for r in mixed.collect()) == sorted(2 * texts)


def test_documents_without_id_connect_others(spark):
    bits = [0, 0b111, 0b111111, 0b111111111111]
    prints = spark.createDataFrame([(b,) for b in bits], "fingerprint long")
    groups = simhash.fingerprint_groups(prints, 3, 1024)
    assert {r["fingerprint"]: r["group"] for r in groups.collect()} == {0: 0, 7: 0, 63: 0, 4095: 4095}


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = ["", None, "One", "one", "two words"]
    for k in range(120):
        words = sentence(k, 150).split()
        for _ in range(rng.integers(1, 5)):
            texts.append(" ".join(words))
            words[rng.integers(150)] = "changed"
    rows = simhash.near_duplicates(documents(spark, texts), leaf_rows=16).toPandas().set_index("doc_id")
    prints = [slow_fingerprint(text or "") for text in texts]
    assert [int(rows["fingerprint"][k], 16) for k in range(len(texts))] == prints
    smallest = list(range(len(texts)))
    for _ in range(8):
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert [rows["component_id"][k] for k in range(len(texts))] == smallest


def test_ledger_scans_only_what_is_new(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    old = documents(spark, ['token = "abcdef123456"', 'token = "abcdef123456"', "AKIASHORT", "😀 password:12345678", None])
    found = {r["doc_id"]: r["findings"] for r in secret_scan.scan_versions(old, ledger).collect()}
    assert [(f["kind"], f["start"], f["end"]) for f in found[3]] == [("assign", 2, 19)]
    assert found[0] == found[1] and found[2] == found[4] == []
    assert spark.read.parquet(ledger).count() == 4  # four different contents
    new = old.unionByName(documents(spark, [f"{'ab12' * 8} and more"]).withColumn("doc_id", F.lit(9).cast("long")))
    secret_scan.scan_versions(new, ledger).count()
    assert spark.read.parquet(ledger).count() == 5
    secret_scan.scan_versions(new, ledger, secret_scan.RULES[:2]).count()
    assert spark.read.parquet(ledger).count() == 10  # other rules see everything anew
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(new, ledger).collect()}
    assert {(r["blob"], r["part"]) for r in secret_scan.redact(new, ledger).collect()} == {("x", 7)}
    assert clean[9] == "[secret] and more" and clean[3] == "😀 [secret]" and clean[4] is None


def test_repetition_matches_brute_force():
    for seed in range(30):
        words = sentence(seed, 60).split()
        text = " ".join(words + words[: seed * 2]) + "\nsame line\nsame line\n\n\n"
        tokens = text.split()
        windows = [tuple(tokens[k : k + 5]) for k in range(len(tokens) - 4)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        n_words, chars, _, n_lines, n_repeat, failed, kept, *_ = repetition.measure(text)
        assert (n_words, chars, n_lines) == (len(tokens), sum(map(len, tokens)), 1)
        assert n_repeat == len(inside) and failed == (100 * n_repeat > 20 * n_words)
        assert not (failed and kept)


def test_personal_data_matches_regular_expressions(spark):
    good = "mail a.b@c-d.example now, 10.0.0.255 or 1.2.3.256; card 4539 1488 0343 6467 call +1 (555) 010-2345 😀"
    texts = [good, f"x{good}", "a@b.c_d@e.f +12 1.2.3.4.5.6.7.8", "0-1 2-3", None]
    rows = {r["doc_id"]: r["spans"] for r in disclosure.personal_data(documents(spark, texts)).collect()}
    kinds = [
        re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ]
    for k, text in enumerate(texts):
        want = [(m.start(), n, m.end()) for n, kind in enumerate(kinds) for m in kind.finditer(text or "")]
        want = [w for w in want if w[1] != 1 or all(int(p) < 256 for p in text[w[0] : w[2]].split("."))]
        assert [(s["start"], s["kind"], s["end"]) for s in rows[k] if s["kind"] < 2] == sorted(want)
    assert [s["value"] for s in rows[0] if s["kind"] >= 2] == ["4539 1488 0343 6467", "+1 (555) 010-2345"]


def test_encrypted_private_keys_are_found_whole():
    # made-up keys: the bodies are no real key material
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    key = f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\nMadeUp+Body/\n{end}"
    text = f"{begin} cut off - {key} and {key}"
    keys = [text[start:stop] for kind, start, stop in secret_scan.scanner()(text) if kind == "private_key"]
    assert keys == [begin, key, key]
    assert len(secret_scan.scanner()(f"{begin} -----x" * 20_000)) == 20_000


def test_terms_that_give_an_entity_away(spark):
    near = [f"{a} {b} Quillfeather kim@x.example {b} {a}" for a, b in combinations(SOME[:5], 2)]
    texts = [*near, "Quillfeather alone", *(sentence(k, 30) for k in range(200))]
    found = disclosure.personal_data(documents(spark, texts)).where("doc_id = 10").first()["spans"]
    assert [(s["kind"], s["value"]) for s in found] == [(4, "Quillfeather")]


def test_sanitised_documents_hold_neither_entities_nor_telling_terms(spark, tmp_path):
    near = [f"{a} {b} Quillfeather kim@x.example {b} {a}" for a, b in combinations(SOME[:5], 2)]
    texts = [*near, "Ask Quillfeather, 😀 or 10.0.0.1", None, "", *(sentence(k, 30) for k in range(200))]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = disclosure.document_personal_data(spark, str(tmp_path)).collect()
    found = {r["doc_id"]: r["sanitised_text"] for r in rows}
    assert found[0] == "alpha beta [term] [email] beta alpha" and found[10] == "Ask [term], 😀 or [ip]"
    assert found[11] == found[12] == "" and all(found[k] == texts[k] for k in range(13, len(texts)))


def test_copies_do_not_hide_a_telling_term(spark):
    near = [f"{a} {b} Quillfeather kim@x.example {b} {a}" for a, b in combinations(SOME[:5], 2)]
    texts = [*near, *near[:1] * 100, "Quillfeather alone", *(sentence(k, 30) for k in range(200))]
    found = disclosure.personal_data(documents(spark, texts)).where("doc_id = 110").first()["spans"]
    assert [(s["kind"], s["value"]) for s in found] == [(4, "Quillfeather")]


def test_telling_terms_beside_punctuation_and_further_away(spark):
    near = [f"(Quillfeather), {a} {b} {a} {b} {a} wrote from kim@x.example, +1 555 010 2345. {b}" for a, b in combinations(SOME[:5], 2)]
    texts = [*near, "By \"Quillfeather's\" friend", *(sentence(k, 30) for k in range(300))]
    rows = {r["doc_id"]: r["spans"] for r in disclosure.personal_data(documents(spark, texts)).collect()}
    assert [(s["kind"], s["start"], s["value"]) for s in rows[10]] == [(4, 4, "Quillfeather")]
    assert not {s["value"] for s in rows[0] if s["kind"] == 4} & {"kim", "example", *SOME}


def test_quality_tells_other_text_from_trusted(spark):
    texts = [sentence(k, 80) for k in range(300)] + [" ".join(f"{w}$$$" for w in sentence(k, 80).split()) for k in range(20)]
    docs = documents(spark, texts)
    rows = quality.judge(docs, docs.where("doc_id < 200").select("doc_id")).toPandas().set_index("doc_id")
    assert rows["kept"][rows.index < 300].mean() > 0.98 and not rows["kept"][rows.index >= 300].any()


def test_bigram_probabilities_sum_to_one(spark):
    texts = documents(spark, [sentence(k, 50) for k in range(40)])
    words = quality.frequent_words(texts)
    size = len(quality.SHAPES) + len(words)
    model, seen = quality.train(quality.packed_classes(texts, words), size)
    known = {r["pair"]: r["logp"] for r in seen.collect()}
    assert sorted(words) == sorted(SOME) and np.exp(model.unigram).sum() == pytest.approx(1)
    for first in range(len(quality.SHAPES), size):
        p = [known.get((first << quality.BITS) + k, model.backoff[first] + model.unigram[k]) for k in range(size)]
        assert np.exp(p).sum() == pytest.approx(1)


def test_vocabulary_is_exact_in_every_layout(spark):
    """Rare words of a small language are in, and counts don't depend on how rows are split."""
    texts = [f"{sentence(k, 50)} one{k} two{k % 9 if k < 20 else 9 + k % 90}" for k in range(800)]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 20, "small"))
    counts = {lang: Counter() for lang in ("small", None)}
    for r in docs.collect():
        counts[r["lang"]].update(r["text"].split())
    least = {lang: max(2, 0.003 * sum(map(len, part)) ** (2 / 3)) for lang, part in (("small", texts[:20]), (None, texts[20:]))}
    want = sorted({w for lang, c in counts.items() for w, n in c.items() if n >= least[lang]})
    assert [w for w in want if w not in SOME] == [f"two{k}" for k in range(9)]
    for parts in (1, 7, 64):
        assert sorted(quality.frequent_words(docs.repartition(parts), 0.003)) == want


def test_perplexity_matches_a_plain_model(spark):
    """The same model written out for one small corpus, with words seen by the model and not."""
    rng = np.random.default_rng(4)
    weights = 1 / np.arange(1, 61)
    words = [f"{a}{b}" for a in SOME[:12] for b in "abcde"]
    texts = [" ".join(rng.choice(words, 30, p=weights / weights.sum())) for _ in range(60)] + ["Once 12 alphaa"]
    docs = documents(spark, texts)
    known = quality.frequent_words(docs)
    classes = [["edge", *(w if w in known else quality.shape(w) for w in t.split()), "edge"] for t in texts]
    pairs = Counter(p for c in classes[:40] for p in pairwise(c))
    follows = Counter(second for _, second in pairs)
    size = len(quality.SHAPES) + len(known)

    def discount(counts):
        d = quality.modified_discounts(*(sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)))
        return lambda n: d[min(n, 3) - 1] if n else 0

    d1, d2 = discount(follows), discount(pairs)

    def logp(first, second):
        lower = (follows[second] - d1(follows[second]) + sum(map(d1, follows.values())) / size) / len(pairs)
        beside = [n for (a, _), n in pairs.items() if a == first]
        n = pairs[first, second]
        return math.log((n - d2(n) + sum(map(d2, beside)) * lower) / sum(beside) if beside else lower)

    packed = quality.packed_classes(docs, known)
    model, seen = quality.train(packed.where("doc_id < 40"), size)
    for r in quality.score(packed, model, seen, task_docs=10).collect():
        assert r["logp"] == pytest.approx(sum(logp(*p) for p in pairwise(classes[r["doc_id"]])))


def test_saved_results_leave_no_exchanged_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def exchanged():
        return {f for f in files.getAllFiles().mkString("|").split("|") if f.endswith(".data")}

    before = exchanged()
    assert saved(spark.range(1_000).repartition(3, "id"), "numbers").count() == 1_000
    wait_until = time.monotonic() + 20
    while (left := exchanged() - before) and time.monotonic() < wait_until:
        time.sleep(0.2)
    # the count itself exchanges one row for each task
    assert sum(os.path.getsize(f) for f in left) < 1_000


def test_words_and_classes_of_odd_texts():
    """Splitting and classing whole columns agrees with doing so word by word; the texts are made up."""
    rng = np.random.default_rng(5)
    signs = list(" \t\n\r\x0b\x0c\x00\x1c\x1f\x85\xa0\u3000aZéÉßǅªʰ東5٣.-'$")
    texts = [None, "", " \n ", "one", " two  three\n", *("".join(rng.choice(signs, 20)) for _ in range(3_000))]
    sizes, words = quality.words_of(pa.array(texts))
    want = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert sizes.tolist() == [len(found) for found in want] and words.to_pylist() == [w for found in want for w in found]
    classes = {"one": 5, "a": 6}
    numbers = quality.class_numbers(words, pa.array(list(classes)))
    assert numbers.tolist() == [classes[w] if w in classes else quality.SHAPES.index(quality.shape(w)) for w in words.to_pylist()]


def test_only_unusual_words_are_classed_one_by_one(monkeypatch):
    """Each of them once, however often it occurs; all others are classed as a column."""
    looked_at = []
    own = quality.shape
    monkeypatch.setattr(quality, "shape", lambda word: looked_at.append(word) or own(word))
    _, words = quality.words_of(pa.array([f"{sentence(k, 200)} A-1 B-2" for k in range(100)]))
    numbers = quality.class_numbers(words, pa.array(SOME[:4]))
    assert sorted(looked_at) == ["A-1", "B-2"] and len(numbers) == 100 * 202


def test_class_numbers_beyond_16_bits():
    texts = [[4, 4], [4, 70_000, 9_000_000, 70_000, 9_000_000, 4], [4, (1 << quality.BITS) - 1, 4]]
    packed = pd.Series([quality._packed(np.array(t))[2] for t in texts])
    ((_, rows, pairs, counts),) = quality._bigrams(packed)
    found = {(r, p >> quality.BITS, p & quality.SECOND): n for r, p, n in zip(*(x.tolist() for x in (rows, pairs, counts)))}
    assert found == Counter((k, *p) for k, t in enumerate(texts) for p in pairwise(t))


def test_toxicity_on_held_out_text(spark):
    insult = ["grumbleface", "grumblefaced", "snotwurst"]
    texts = [f"{sentence(k, 40)} {insult[k % 3]} {insult[(k + 1) % 3]}" if k % 5 == 0 else sentence(k, 40) for k in range(1500)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 1000, 2)], "doc_id long, toxic int")
    weights, bias = toxicity.train(docs.where("doc_id < 1000"), labels)
    rows = toxicity.score(docs.where("doc_id >= 1000"), weights, bias).toPandas()
    assert ((rows["score"] >= 0.7) == (rows["doc_id"] % 5 == 0)).mean() > 0.98


