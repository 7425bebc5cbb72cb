"""Personal data: the rules against plain regular expressions, the tagger on documents that it never saw.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tests.llm.documents import SCHEMA, empty, prose, table
from trade_context.llm import jobs, personal_data
from trade_context.llm.sequence_tagger import SYMBOLS, Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for k, d in enumerate(reversed(digits))) % 10 == 0


def plainly(own: str) -> list[tuple[int, int, int]]:
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, own):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def texts(n: int, seed: int, respelt: bool = False) -> list[str]:
    draw = np.random.default_rng(seed)
    found = []
    for k in range(n):
        card = "".join(map(str, draw.integers(0, 10, 15)))
        card += next(d for d in "0123456789" if luhn(card + d))
        ip = ".".join(map(str, draw.integers(0, 256, 4)))
        own = [f"{prose(k, 1)[:4]}.{k}@mail{k % 7}.example.org", ip, card, f"+1 ({draw.integers(100, 999)}) 555-{draw.integers(1000, 9999)}"][k % 4]
        if respelt:
            own = own.replace("@", " @ ").replace("+1 ", "001 ") if k % 4 in (0, 3) else own.replace(".", "[.]")
            own = "/".join(re.findall("....", own)) if k % 4 == 2 else own
        found.append(re.sub("[0-9]", "", prose(seed + k, 30)) + f" {own} " + re.sub("[0-9]", "", prose(seed - k, 30)))
    return found


def test_rules_match_plain_expressions():
    draw = np.random.default_rng(2)
    parts = ["a", "b.c", "@", "x@y.zz", ".", "1", "255", "300", "4111 1111-1111 1111", "+49", " ", "-", "(0)", "é", "7.7.7.7", "00", "_"]
    for _ in range(20_000):
        own = "".join(draw.choice(parts, draw.integers(1, 14)))
        assert personal_data.rule_spans(own) == plainly(own), own


def test_slopes_match_small_changes_of_the_weights():
    draw = np.random.default_rng(0)
    tagger = Tagger(5)
    tagger.start(draw)
    tagger.weights = {k: v.astype(float) + draw.normal(0, 0.1, v.shape) for k, v in tagger.weights.items()}
    codes, truth = draw.integers(0, SYMBOLS, (3, 9)), draw.integers(0, 5, (3, 9))
    _, slopes = tagger.slope(codes, truth)
    for name, weights in tagger.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        before, losses = weights[at], []
        for step in (1e-4, -1e-4):
            weights[at] = before + step
            losses.append(tagger.slope(codes, truth)[0])
        weights[at] = before
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(slopes[name][at], rel=1e-3)


def test_tagger_adds_respelt_data_and_leaves_clean_text_alone(spark, scratch):
    docs = table(spark, texts(400, 1))
    tagger = personal_data.train_tagger(personal_data.label_by_rules(docs))
    held_out = texts(200, 9000, respelt=True)
    clean = [prose(k, 200) + " version 3.1, 2021-07-05, 5927243074273351" for k in range(50)]
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in held_out + clean], "text string"), tagger).collect()
    kinds = {r.text: [(s.kind, s.by_rule) for s in r.personal_data] for r in found}
    right = [kinds[t] == [(personal_data.KINDS[k % 4], False)] for k, t in enumerate(held_out)]
    assert np.mean(right) >= 0.9
    assert all(not kinds[t] for t in clean)

    docs.write.parquet(f"{scratch}/documents.parquet")
    for r in jobs.document_personal_data(spark, scratch).join(docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        own = plainly(r.text or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in own) for k in range(4)]
        listed = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in own)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= {*r.spans.split(","), ""}


def test_long_spans_run_on_and_odd_tables_have_none(spark):
    docs = table(spark, ["1 " * 3000, "7" * 50_000, "@" * 3000, "a" * 30_000 + "@"])
    tagger = personal_data.train_tagger(personal_data.label_by_rules(docs))
    found = personal_data.find_personal_data(docs, tagger)
    assert found.count() == docs.count() and "size" in found.columns
    assert all(r.personal_data == [] for r in found.where("doc_id < 4 or text is null or text = ''").collect())
    none = empty(spark)
    assert personal_data.find_personal_data(none, personal_data.train_tagger(personal_data.label_by_rules(none))).count() == 0
    assert SCHEMA.count(",") + 2 == len(found.columns)
