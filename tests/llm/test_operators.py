"""Each operator against a plain brute-force version of what it computes, over small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.documents import empty, prose, rows, table, words
from trade_context.llm import (
    decontamination,
    fingerprints,
    language,
    language_model,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    sharding,
    toxicity,
)


def test_leaks_match_a_search_of_every_window(spark):
    items = [("a", prose(1, 40)), ("b", prose(2, 12)), ("c", "three short words"), ("d", None), ("e", "?!"), ("f", prose(1, 40))]
    texts = [prose(1, 40), f"{prose(5, 9)} {prose(2, 12)} {prose(6, 9)}", "Three, SHORT words! three short words", prose(7, 80)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    phrases = defaultdict(set)
    for item, t in items:
        w = words(t)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            phrases[tuple(w[k : k + size])].add(item)
    expected = Counter()
    for doc in rows(texts):
        w, hit, found = words(doc[1]), set(), set()
        for k in range(len(w)):
            for size in {len(p) for p in phrases if k + len(p) <= len(w)}:
                window = tuple(w[k : k + size])
                if window in phrases:
                    found |= phrases[window]
                    hit |= set(range(k, k + size))
        expected[doc[0], len(w), len(hit), tuple(sorted(found))] += 1
    for block_bytes in (1 << 20, 100):  # in one pass, and in several
        leaks = decontamination.find_leaks(table(spark, texts), benchmark, block_bytes=block_bytes)
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in leaks.collect()) == expected
    cut = decontamination.cut_leaks(leaks).drop("n_words", "n_hit", "item_ids", "leak_spans")
    again = decontamination.find_leaks(cut, benchmark).collect()
    assert again and all(r.n_hit == 0 for r in again)
    assert 3 in {r.doc_id for r in again} and 0 not in {r.doc_id for r in again}
    assert decontamination.find_leaks(empty(spark), benchmark).count() == 0


def test_water_filling_shares_by_weight_below_the_caps(spark):
    sources = spark.createDataFrame([("a", 5.0, 10), ("b", 2.0, 100), (None, 1.0, 100), ("z", 1.0, 0)], "source string, weight double, source_size long")
    got = {r.source: r.target for r in mixing.fill_targets(sources).collect()}
    # 315 words are wanted; a stops at 20, z at 0, b at 200 would take 196.67 of the other 295
    assert got == {"a": 20.0, "z": 0.0, "b": pytest.approx(295 * 2 / 3), None: pytest.approx(295 / 3)}


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = table(spark, [prose(k, 5 + k % 60) for k in range(300)]).where("coalesce(length(text), 0) < 10000")
    runs = [mixing.mix_sources(docs, mixing.weights_in_turn(docs)).collect() for _ in range(2)]
    assert Counter(map(str, runs[0])) == Counter(map(str, runs[1]))
    assert len(runs[0]) == docs.count()
    taken, target = Counter(), {}
    for r in runs[0]:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 2
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= max(5, 0.05 * t) for s, t in target.items())
    mixed = mixing.mix_sources(docs, mixing.weights_in_turn(docs))
    assert mixing.repeat_documents(mixed).count() == sum(r.copies for r in runs[0])
    assert mixing.mix_sources(empty(spark), mixing.weights_in_turn(empty(spark))).count() == 0


def test_edited_texts_stay_nearer_than_other_texts(spark):
    texts = [prose(k, 200) for k in range(30)]
    docs = table(spark, texts).where("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = sorted(docs.collect(), key=lambda r: -r.doc_id)
    assert len(got) == len(order)
    for own, following in zip(order, order[1:] + order[:1], strict=True):
        t, part = own.text or "", len(own.text or "") // 3
        edited = t[: len(t) - part] + (following.text or "")[:part]
        r = got[own.doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
    assert sum(got[k].near_edited > got[k].near_next for k in range(30)) >= 29
    assert fingerprints.fingerprint_edits(empty(spark)).count() == 0
    alike = {r.fingerprint for r in fingerprints.fingerprint(table(spark, texts)).where("text = '!!'").collect()}
    assert len(alike) == 1


@pytest.mark.parametrize("common, top", [(2.0**-20, 2.0**-11), (2.0**-20, 1), (0.02, 0.1), (1, 1)])
def test_language_model_scores_match_plain_counting(spark, common, top):
    """Whichever counts are held by every task, and however rare a word is."""
    rare = " ".join(f"w{k}" for k in range(300))
    texts = [f"{prose(k, 30, 'a b c d')} {prose(k % 30, 12, rare)}" for k in range(40)] + [prose(k, 5, rare) for k in range(20)]
    docs = table(spark, texts).dropDuplicates(["doc_id"])
    single, pairs, uses = Counter(), Counter(), Counter()
    collected = docs.collect()
    for r in collected:
        w = words(r.text)
        single.update(w), pairs.update(zip(w, w[1:])), uses.update(w[:-1])
    got = {r.doc_id: r for r in language_model.score_documents(docs, common_share=common, top_share=top).collect()}
    for r in collected:
        w, known = words(r.text), 0
        own = Counter(zip(w, w[1:]))
        score = math.log(single[w[0]] / single.total()) if w else None
        for a, b in zip(w, w[1:]):
            elsewhere = pairs[a, b] - own[a, b]
            known += elsewhere > 0
            score += math.log(elsewhere / uses[a]) if elsewhere else math.log(0.4 * single[b] / single.total())
        assert (got[r.doc_id].n_words, got[r.doc_id].n_known) == (len(w), known)
        assert got[r.doc_id].log_score == (pytest.approx(score / len(w), abs=0.001) if w else None)
    assert language_model.score_documents(empty(spark)).count() == 0


def test_languages_and_their_mixtures(spark):
    tongues = {"aa": "lorai senta moviu pelda", "bb": "krzt wchod strumg plink", "cc": "été çava où être"}
    texts = [(k, prose(k, 60, v), name) for i, (name, v) in enumerate(tongues.items()) for k in range(i * 20, i * 20 + 20)]
    texts += [(900, f"{prose(1, 90, tongues['aa'])} {prose(2, 60, tongues['bb'])}", None), (901, None, "aa"), (902, " 12 ?", "bb")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs, language.train_languages(docs)).collect()}
    assert all(got[k].language == name for k, _, name in texts[:60])
    assert set(got[900].languages) == {"aa", "bb"} and got[900].languages["aa"] == pytest.approx(0.6, abs=0.08)
    assert got[901].language == got[902].language == "und"
    nothing = language.train_languages(docs.where("lang = 'zz'"))
    assert {r.language for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_classes_match_every_pair_compared(spark):
    base = prose(3, 120)
    texts = [base, base.replace(" ", "  "), base + " end", *[prose(k, 60) for k in range(10, 30)], "few words", "few, words"]
    texts += [" ".join([*base.split()[:k], "changed", *base.split()[k + 1 :]]) for k in range(5, 60, 5)]
    docs = table(spark, texts).where("doc_id is not null").dropDuplicates(["doc_id"])
    runs = {}
    for r in docs.where("text is not null").collect():
        w = words(r.text)
        runs[r.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else {r.text}
    group = {k: k for k in runs}
    for _ in runs:  # spread the smallest id over all links
        for a in runs:
            for b in runs:
                if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in found if r.doc_id in group} == group
    kept = near_duplicates.drop_near_duplicates(table(spark, texts).where("doc_id is not null"))
    alone = docs.where("text is null").count()
    assert kept.count() == len(set(group.values())) + alone and kept.columns == docs.columns
    assert near_duplicates.near_duplicates(empty(spark)).count() == 0


def test_light_edits_of_an_absent_text_are_all_linked(spark):
    texts = []
    for k in range(200):
        draw, edited = random.Random(k), [f"w{i}" for i in range(400)]
        for at in draw.sample(range(400), 6):
            edited[at] = f"edit{k}x{at}"
        texts.append(edited)
    runs = [{tuple(w[i : i + 5]) for i in range(396)} for w in texts]
    group = list(range(200))
    for a, b in itertools.combinations(range(200), 2):
        if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 20 < len(set(group)) < 195
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(group))


def test_a_passage_repeated_in_one_text_only_does_not_part_a_pair(spark):
    texts = []
    for k in range(20):
        plain = " ".join(f"t{k}w{i}" for i in range(304))
        passage = " ".join(f"t{k}p{i}" for i in range(50))
        texts += [plain, " ".join([plain, *[passage] * 200])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {k: k - k % 2 for k in range(40)}


def test_registers_agree_as_often_as_weighted_sets_overlap():
    keys = np.arange(1, 301, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    agreed = []
    for k in range(20):
        own = keys + np.uint64(k)
        row = np.repeat([0, 1], 200)
        both = near_duplicates.signatures(np.concatenate([own[:200], own[100:]]), np.ones(400), row, 2)
        agreed.append((both[0] == both[1]).mean())
    assert np.mean(agreed) == pytest.approx(1 / 3, abs=0.04)


def test_secrets_match_plain_expressions(spark):
    # Made-up credentials for the test.
    parts = ["password", "Secret", "api_key", "token", "=", ": ", '"', "AKIA", "AKIAQWERTYUIOPASD", "0123456789abcdef", "x", "é", "\n", "cafe"]
    draw = np.random.default_rng(5)
    texts = ["".join(draw.choice(parts, draw.integers(1, 12))) for _ in range(3000)]
    assign = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A)
    plain = (("assign", assign, 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16))
    found = secret_scan.find_secrets(table(spark, texts)).collect()
    for r in found:
        spans = [(m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(plain) for m in p.finditer(r.text or "") if len(m[g]) >= least]
        assert [(s.kind, s.start, s.end) for s in r.secrets] == [(plain[k][0], a, b) for a, k, b in sorted(spans)]
    assert sum(len(r.secrets) for r in found) > 500


def test_shards_are_gapless_repeatable_and_grow_in_place(spark):
    docs = table(spark, [prose(k % 7, 20) for k in range(500)])
    runs = [sharding.shard_documents(docs, 4, bucket_bytes=20_000).collect() for _ in range(2)]
    assert Counter(map(str, runs[0])) == Counter(map(str, runs[1]))
    slots = defaultdict(list)
    for r in runs[0]:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(runs[0]) == docs.count()
    both = docs.select("doc_id", sharding.shard_of(docs.doc_id, 4).alias("old"), sharding.shard_of(docs.doc_id, 5).alias("new"))
    assert all(r.new in (r.old, 4) for r in both.collect())
    assert sharding.shard_documents(empty(spark)).count() == 0


def test_classifiers_on_held_out_documents(spark):
    # Made-up texts: toxic ones hold a few rude words, poor ones are shouted.
    texts = [(k, prose(k, 60) + " nasty rotten awful" * (k % 3 == 0)) for k in range(600)]
    texts = [(k, t.upper().replace(" ", "!! ") if k % 4 == 0 else t) for k, t in texts]
    docs = spark.createDataFrame([*texts, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0), int(k % 4 != 0)) for k in range(600)] + [(1, None, None)], "doc_id long, toxic int, quality int")
    bad = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in bad if r.doc_id < 600]) > 0.97
    good = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert np.mean([(r.quality >= 0.5) == (r.doc_id % 4 != 0) for r in good if r.doc_id < 600]) > 0.97
    assert all(0 <= r.toxicity <= 1 for r in bad) and all(0 <= r.quality <= 1 for r in good)
    none = labels.where("toxic > 1")
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, none)).where("toxicity >= 0.5").isEmpty()
    assert quality.score_quality(docs, quality.train_quality(docs, none)).count() == 602


def test_cutting_leaks_leaves_an_ellipsis_and_drops_what_is_empty(spark):
    benchmark = spark.createDataFrame([("i", "red blue green"), ("j", "é ß")], "item_id string, text string")
    texts = {"é, red blue GREEN! éa": "é, …! éa", "red blue green": None, "a é ß red blue green. b": "a …. b", "x": "x", "": "", None: None}
    docs = spark.createDataFrame([(t, str(t)) for t in texts], "text string, was string")
    cut = {r.was: r.text for r in decontamination.cut_leaks(decontamination.find_leaks(docs, benchmark)).collect()}
    assert "red blue green" not in cut and len(cut) == len(texts) - 1
    assert all(texts[None if k == "None" else k] == v for k, v in cut.items())
