"""Personal data: e-mail addresses, network addresses, card numbers and phone numbers, by rules and by a learnt tagger.

The rules find what is written in the usual way. Their finds in a bounded sample of documents are also the labelled spans
from which a character tagger learns, half of them respelt as people do to be tidy or to hide them (``a @ b.org``,
``10[.]0[.]0[.]1``, a phone number without its plus). The tagger then adds such spans to those of the rules. What it
adds must pass the same checks, so a number that only looks like a card isn't reported.

All four kinds hold a digit or an @, so only windows with such a character are tagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trade_context.llm import text
from trade_context.llm.sequence_tagger import MARGIN, PAD, STRIDE, SYMBOLS, WINDOW, Tagger, symbols, train, windows
from trade_context.llm.training import fit

KINDS = ("email", "ip", "card", "phone")
#: Documents that are searched for labelled spans, and excerpts that the tagger learns from.
SAMPLED_DOCUMENTS, EXCERPTS = 50_000, 6_000
#: Windows in a training step, and steps.
BATCH, STEPS = 96, 300

_NAME, _HOST = "A-Za-z0-9._%+-", r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_BEFORE_AT, _AFTER_AT = re.compile(f"[{_NAME}]*$"), re.compile(_HOST)
_EMAIL = re.compile(f"[{_NAME}]+@{_HOST}")
# A number read from its second digit fails as it does from its first, so each is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKS = np.zeros(256, bool)
_MARKS[[*range(ord("0"), ord("9") + 1), ord("@")]] = True

SPANS = "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _shapes(own: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of all that is written like one of the kinds, before the numbers are checked."""
    past = at = 0
    while (at := own.find("@", at)) >= 0:
        start = at
        while start > past and (own[start - 1].isascii() and own[start - 1].isalnum() or own[start - 1] in "._%+-"):
            start -= 1
        host = _AFTER_AT.match(own, at + 1)
        if start < at and host:
            yield start, 0, host.end()
            past = host.end()
        at += 1
    for kind, pattern, low, high in ((1, _IP, 4, None), (2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(own):
            if high is None or low <= len(_digits(m[0])) <= high:
                yield m.start(), kind, m.end()


def _holds(kind: int, found: str) -> bool:
    """Whether the numbers of a span can be what they look like."""
    if kind == 1:
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (n.lstrip("0") for n in re.findall("[0-9]+", found)))
    return kind != 2 or _passes_luhn(_digits(found))


def rule_spans(own: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the rules find, ordered; spans of one kind never overlap."""
    return sorted((a, kind, b) for a, kind, b in _shapes(own) if _holds(kind, own[a:b]))


def _holds_respelt(kind: int, own: str, a: int, b: int) -> bool:
    """The check of a span that the tagger adds: whole, and the right kind once respelling is undone."""
    found, beside = own[a:b], own[max(a - 1, 0) : a] + own[b : b + 1]
    if not found or any(c.isalnum() for c in beside):
        return False
    if kind == 0:
        return bool(_EMAIL.fullmatch(re.sub(r"[\s\[\](){}<>]", "", found)))
    size = len(_digits(found))
    if any(c.isalpha() for c in found):
        return False
    if kind == 1:
        return len(re.findall("[0-9]+", found)) == 4 and _holds(1, found)
    low, high = ((12, 19), (9, 15))[kind - 2]
    return low <= size <= high and _holds(kind, found)


def _respelt(kind: int, found: str, draw: np.random.Generator) -> str:
    """The same data in a spelling that the rules don't know."""
    if kind == 0:
        return found.replace("@", str(draw.choice([" @ ", "@ ", " @", "[@]", "(@)"])))
    if kind == 1:
        return found.replace(".", str(draw.choice(["[.]", " . ", "(.)", ". "])))
    if kind == 2:
        digits, between = _digits(found), str(draw.choice([".", "/", " - ", "  ", "_"]))
        return between.join(digits[k : k + 4] for k in range(0, len(digits), 4))
    plain = found.removeprefix("+")
    if draw.random() < 0.5:
        plain = re.sub("[ -]", str(draw.choice([".", "/", " "])), plain)
    return str(draw.choice(["", "00", "+"])) + plain


def _excerpts(own: str) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """(start, end, spans) of stretches around the numbers and addresses of a text; spans that begin in another are left out."""
    spans, past = [], 0
    for span in sorted(_shapes(own)):
        if span[0] >= past:
            spans.append(span)
            past = span[2]
    past = k = 0
    for m in re.finditer("[0-9@]+", own):
        if m.start() >= past:
            start, past = max(0, m.start() - WINDOW), m.end() + WINDOW
            while k < len(spans) and spans[k][2] <= start:
                k += 1
            yield start, past, [s for s in spans[k : k + WINDOW] if s[0] < past]


def label_by_rules(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, text, spans): at most EXCERPTS excerpts around numbers and addresses, from about SAMPLED_DOCUMENTS documents.

    The choice hangs on the ids, so reruns agree. Numbers that only fail their check digit are labelled too: their
    spelling is the same. Where two kinds overlap, the one that begins first counts.
    """
    share = min(1.0, SAMPLED_DOCUMENTS / max(docs.count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit("spans"), id_col), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = docs.where(drawn).select(F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"))

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        schema = pa.schema([("key", pa.int64()), ("text", pa.string()), ("spans", span)])
        for batch in batches:
            rows = []
            for key, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for a, b, spans in _excerpts(own or ""):
                    found = [{"kind": KINDS[k], "start": max(s, a) - a, "end": min(e, b) - a} for s, k, e in spans]
                    rows.append({"key": key, "text": own[a:b], "spans": found})
            yield pa.RecordBatch.from_pylist(rows, schema)

    found = sample.mapInArrow(excerpts, "key bigint, text string, spans array<struct<kind: string, start: bigint, end: bigint>>")
    return found.orderBy(F.xxhash64("key", "text")).limit(EXCERPTS)


def _example(own: str, spans: list[tuple[int, int, int]], draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A window of an excerpt with the tag of each character, its spans respelt every other time."""
    codes, tags, past, respell = [], [], 0, draw.random() < 0.5
    for a, kind, b in spans:
        found = _respelt(kind, own[a:b], draw) if respell else own[a:b]
        codes += [symbols(own[past:a]), symbols(found)]
        inside = np.full(len(codes[-1]), 2 + 2 * kind)
        inside[:1] = 1 + 2 * kind
        tags += [np.zeros(len(codes[-2]), int), inside]
        past = b
    codes, tags = np.concatenate([*codes, symbols(own[past:])]), np.concatenate([*tags, np.zeros(len(own) - past, int)])
    codes, tags = np.pad(codes, WINDOW, constant_values=PAD), np.pad(tags, WINDOW)
    wanted = np.flatnonzero(tags) if tags.any() else np.flatnonzero(_MARKS[codes])
    at = int(draw.choice(wanted)) - draw.integers(WINDOW) if len(wanted) else WINDOW
    at = min(max(at, 0), len(codes) - WINDOW)
    return codes[at : at + WINDOW], tags[at : at + WINDOW]


def learn(batches: Iterator[pa.RecordBatch]) -> Tagger | None:
    """A tagger from labelled excerpts (text, spans), each kind drawn as often as the others; None if there are none."""
    groups: dict[int, list] = {}
    for batch in batches:
        for own, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            found = [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in spans]
            for kind in {k for _, k, _ in found} or {-1}:
                groups.setdefault(kind, []).append((own, found))
    if not groups.keys() - {-1}:
        return None
    kinds = sorted(groups)

    def examples(draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        chosen = [groups[kinds[k % len(kinds)]] for k in range(BATCH)]
        pairs = [_example(*group[draw.integers(len(group))], draw) for group in chosen]
        return np.stack([c for c, _ in pairs]), np.stack([t for _, t in pairs])

    return train(1 + 2 * len(KINDS), examples, steps=STEPS)


def train_tagger(labelled: DataFrame) -> Broadcast:
    """Fit the tagger to a bounded table of labelled texts (key, text, spans), such as ``label_by_rules`` gives."""
    return fit(labelled, learn)


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of what the tagger finds in each text. A span runs on from one window into the next."""
    marks = np.append(_MARKS[:128], np.zeros(SYMBOLS - 128, bool))
    numbers, codes, rows = [], [], []
    for row, own in enumerate(texts):
        coded = symbols(own)
        near = (np.flatnonzero(marks[coded]) + MARGIN) // STRIDE
        number = np.unique(np.concatenate([near, np.maximum(near - 1, 0)]))
        numbers.append(number)
        codes.append(windows(coded, number))
        rows.append(np.full(len(number), row))
    if not texts:
        return []
    tags = tagger.tag(np.concatenate(codes))[:, MARGIN : MARGIN + STRIDE].reshape(-1).astype(int)
    place = (np.concatenate(numbers)[:, None] * STRIDE + np.arange(STRIDE)).reshape(-1)
    row = np.repeat(np.concatenate(rows), STRIDE)
    kind = (tags + 1) // 2
    runs_on = np.zeros(len(tags) + 1, bool)
    same = (row[1:] == row[:-1]) & (place[1:] == place[:-1] + 1) & (kind[1:] == kind[:-1])
    runs_on[1:-1] = same & (tags[1:] % 2 == 0)
    first, last = np.flatnonzero((kind > 0) & ~runs_on[:-1]), np.flatnonzero((kind > 0) & ~runs_on[1:])
    found: list[list] = [[] for _ in texts]
    for a, b in zip(first, last, strict=True):
        found[row[a]].append((int(place[a]), int(kind[a]) - 1, int(place[b]) + 1))
    return found


def find_personal_data(docs: DataFrame, tagger: Broadcast, *, text_col: str = "text") -> DataFrame:
    """Add ``personal_data``, an array of (kind, start, end, by_rule): where a whole text holds personal data, in characters.

    Spans are ordered by start, then as KINDS lists them; the end is exclusive. Those of one rule never overlap, and what
    the tagger adds overlaps no other span. Null and empty texts have none. An input column of this name is replaced.
    """

    def search(batch: pa.RecordBatch) -> list[pa.Array]:
        found: list[list[dict]] = []
        for _, data, offsets in text.slices(batch.column(text_col)):
            marked = np.concatenate([[0], np.cumsum(_MARKS[data])])[offsets]
            rows, raw = np.flatnonzero(np.diff(marked)), data.tobytes()
            texts = [raw[offsets[r] : offsets[r + 1]].decode() for r in rows]
            added = tagged_spans(tagger.value, texts) if tagger.value else [[] for _ in texts]
            own_spans: list[list[dict]] = [[] for _ in offsets[1:]]
            for r, own, more in zip(rows, texts, added, strict=True):
                spans = [(a, kind, b, True) for a, kind, b in rule_spans(own)]
                taken = np.zeros(len(own) + 1, bool)
                for a, _, b, _ in spans:
                    taken[a:b] = True
                spans += [(a, k, b, False) for a, k, b in more if not taken[a:b].any() and _holds_respelt(k, own, a, b)]
                own_spans[r] = [{"kind": KINDS[k], "start": a, "end": b, "by_rule": rule} for a, k, b, rule in sorted(spans)]
            found += own_spans
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())])
        return [pa.array(found, pa.list_(span))]

    return text.add_columns(docs, search, f"personal_data {SPANS}")
