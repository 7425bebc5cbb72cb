"""Small tables of documents for the tests, odd rows included. All texts, labels and secrets are made up."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, copies string, language string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed: int, n: int, vocabulary: str = "river stone light carries under morning green wind hill paper") -> str:
    draw = random.Random(seed)
    stems = vocabulary.split()
    return " ".join(draw.choice(stems) + str(draw.randrange(40)) for _ in range(n))


def rows(texts: list[str | None]) -> list[tuple]:
    """Documents with ids from 0, columns that clash with those of the operators, and odd rows at the end."""
    odd = [None, "", "   ", "!!", "!!", "é", "one", prose(99, 30_000), texts[0]]
    found = [(i, t, "en", f"s{i % 3}", 0, "kept?", None, "x") for i, t in enumerate([*texts, *odd])]
    return [*found, (None, "no id at all", None, None, None, None, None, None), found[1], found[1]]


def table(spark, texts: list[str | None]):
    return spark.createDataFrame(rows(texts), SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
