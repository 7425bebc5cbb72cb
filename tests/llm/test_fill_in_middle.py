"""Fill-in-the-middle against a plain version that slices Python strings, over texts longer and shorter than a block."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.documents import empty, prose, rows, table
from trade_context.llm import fill_in_middle as fim
from trade_context.llm import jobs

TEXTS = [
    "é" * 700,
    "a\U0001f600b\n\nc  d",
    "already <S> marked",
    "almost <S a mark <",
    *(prose(k, 5 * k) + "\n" + "ñ<" * k for k in range(60)),
]
UNITS = {"character": r"[\s\S]", "word": r"[ \t-\r]*[^ \t-\r]*[ \t-\r]+|[\s\S]+", "line": r"[^\n]*\n|[^\n]+"}


def plainly(doc_id: int | None, text: str | None, unit: str = "character") -> tuple:
    text = text or ""
    found = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(found)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(found[:a]), "".join(found[a:b]), "".join(found[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", fim.UNITS)
def test_cuts_match_slices_of_strings(spark, unit):
    cut = fim.fill_in_middle(table(spark, TEXTS), unit=unit)
    fields = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text"]
    expected = Counter(plainly(r[0], r[1], unit) for r in rows(TEXTS))
    assert Counter(tuple(r) for r in cut.select(fields).collect()) == expected
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}
    back = Counter(r[0] for r in cut.select(fim.restore(F.col("text"), F.col("form"))).collect())
    assert back == Counter(r[1] or "" for r in rows(TEXTS))


def test_no_rows_and_unknown_units(spark):
    assert fim.fill_in_middle(empty(spark)).count() == 0
    with pytest.raises(ValueError, match="unit"):
        fim.fill_in_middle(empty(spark), unit="page")


def test_landed_documents_are_restored_exactly(spark, scratch):
    table(spark, TEXTS).write.parquet(f"{scratch}/documents.parquet")

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter()
    for r in rows(TEXTS):
        *head, output = plainly(r[0], r[1])
        expected[(*head, sha(output), sha(r[1] or ""))] += 1
    assert Counter(tuple(r) for r in jobs.document_gaps(spark, scratch).collect()) == expected
