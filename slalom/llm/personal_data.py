"""Personal data: fixed patterns, extended by a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers that are valid.  The random field
labels all words that hold a digit or an at sign, so it also finds what the patterns miss: a card number with a wrong
check digit, an address with a part above 255, a second mention without its prefix.

Potentials are log-linear and learned from the patterns' own finds in all documents: how often a word of a given shape
has each label, and how much more often than by chance two labels meet on neighbouring words and on words that repeat or
look alike anywhere in the document (the skip edges).  Words that match a pattern but fail its check teach nothing, as
their label is unknown.  There are at most some thousand shapes, so the counts stay small however large the corpus.

Each word is joined to the first one in the document that repeats or looks like it.  Any two mentions are then two edges
apart, and edges grow with the text, not its square.  Labels are inferred by loopy belief propagation over many documents at
once; each document's messages are passed until they settle, so its labels do not depend on the others.

A null text is empty.  Rows that repeat a document get the same spans.  Spans count code points; the end is exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import text_of

KINDS = ("email", "ip", "card", "phone")
SMOOTHING = 0.5
# Messages move by a shrinking part of what they should change, so they settle also where they would swing for ever.
STEP, SHRINK, SETTLED = 0.5, 0.98, 1e-3
BLOCK_WORDS = 50_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs of digits cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_WORD_END = re.compile(r"\s|$")
_LEAD = re.compile(r"[^\w+(]+")
_NUMBERS = re.compile(r"\d+")
_JOINTS = ".-+()/:"

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from their at signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Valid finds as ``(kind, start, end)`` by kind and place, and matches that failed a check."""
    if not _MARK.search(text):
        return [], []
    found, failed = [(0, a, b) for a, b in _emails(text)], []
    for m in _IP.finditer(text):
        valid = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split("."))
        (found if valid else failed).append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19:
            (found if _luhn(digits) else failed).append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append((3, *m.span()))
    return found, failed


def _shape(word: str) -> str:
    """An address, a mix of letters and digits, or the numbers of digits and of their runs with the marks between them."""
    if "@" in word:
        return "address" if re.search(r"\w@\w[\w-]*\.\w", word) else "at"
    if re.search(r"[^\W\d_]", word):
        return "mixed"
    runs = _NUMBERS.findall(word)
    return f"{min(sum(map(len, runs)), 20)} {min(len(runs), 6)} {''.join(c for c in _JOINTS if c in word)}"


def _words(text: str) -> list[tuple[int, int, str]]:
    """Words with a digit or an at sign, without the marks around them: ``start, end, word``."""
    words, mark = [], _MARK.search(text)
    while mark:
        start = mark.start()
        floor = words[-1][1] if words else 0
        while start > floor and not text[start - 1].isspace():
            start -= 1
        end = _WORD_END.search(text, mark.end()).start()
        word = text[start:end]
        lead = m.end() if (m := _LEAD.match(word)) else 0
        core = word[lead:].rstrip("!#$%&*,.:;?\"'|<>/\\]}")
        if core:
            words.append((start + lead, start + lead + len(core), core))
        mark = _MARK.search(text, end)
    return words


class Graph:
    """The words of many documents with their edges ``kind, word, word, document``; kinds are 0 neighbours, 1 repeated, 2 alike."""

    def __init__(self) -> None:
        self.words: list[tuple[int, int, str]] = []
        self.shapes: list[str] = []
        self.edges: list[tuple[int, int, int, int]] = []

    def add(self, text: str) -> range:
        begin, first = len(self.words), {}
        for start, end, word in _words(text):
            node, shape = len(self.words), _shape(word)
            if node > begin and not text[self.words[-1][1]:start].strip():
                self.edges.append((0, node - 1, node, begin))
            same = first.setdefault((1, "".join(filter(str.isalnum, word)).lower()), node)
            alike = first.setdefault((2, shape), node)
            if same != node:
                self.edges.append((1, same, node, begin))
            if alike not in (same, node):
                self.edges.append((2, alike, node, begin))
            self.words.append((start, end, word))
            self.shapes.append(shape)
        return range(begin, len(self.words))


def _labels(words: list[tuple[int, int, str]], spans: list[Span]) -> list[int]:
    """For each word the kind of the span that overlaps it, from 1; 0 for none."""
    labels, spans, at = [], sorted(spans, key=lambda s: s[1]), 0
    for start, end, _ in words:
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        labels.append(next((kind + 1 for kind, a, b in spans[at:at + len(KINDS)] if a < end and b > start), 0))
    return labels


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            graph = Graph()
            if not graph.add(text):
                continue
            found, failed = base_spans(text)
            labels, unknown = _labels(graph.words, found), _labels(graph.words, failed)
            known = [y if y or not u else -1 for y, u in zip(labels, unknown)]
            counts.update(("shape", shape, y, 0) for shape, y in zip(graph.shapes, known) if y >= 0)
            counts.update((str(kind), "", known[a], known[b]) for kind, a, b, _ in graph.edges if known[a] >= 0 and known[b] >= 0)
    yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["kind", "shape", "y", "z", "n"])


class Field:
    """Learned potentials: a row of label scores for each shape, and a label by label table for each edge kind."""

    def __init__(self, counts: list[tuple[str, str, int, int, int]]):
        size = len(KINDS) + 1
        seen, self.pairs = {}, np.full((3, size, size), SMOOTHING)
        for kind, shape, y, z, n in counts:
            if kind == "shape":
                seen.setdefault(shape, np.full(size, SMOOTHING / size))[y] += n
            else:
                self.pairs[int(kind), y, z] += n
        self.shapes = {shape: np.log(n / n.sum()) for shape, n in seen.items()}
        self.unseen = np.log(np.array([0.9] + [0.1 / len(KINDS)] * len(KINDS)))
        total = self.pairs.sum(axis=(1, 2), keepdims=True)
        self.pairs = np.log(self.pairs * total / self.pairs.sum(axis=2, keepdims=True) / self.pairs.sum(axis=1, keepdims=True))

    def infer(self, graph: Graph) -> np.ndarray:
        """The most likely label of each word."""
        own = np.array([self.shapes.get(shape, self.unseen) for shape in graph.shapes])
        if not graph.edges:
            return own.argmax(axis=1)
        kind, a, b, document = np.array(graph.edges).T
        # Each edge carries a message both ways: from the words of `source`, to those of `target`.
        source, target = np.stack((a, b), axis=1), np.stack((b, a), axis=1)
        tables = np.stack((self.pairs, self.pairs.transpose(0, 2, 1)), axis=1)
        messages, moving, step = np.zeros((*source.shape, own.shape[1])), np.arange(len(a)), STEP
        while len(moving):
            belief, now = own.copy(), messages[moving]
            np.add.at(belief, target[moving], now)
            sent = np.logaddexp.reduce((belief[source[moving]] - now[:, ::-1])[..., None] + tables[kind[moving]], axis=2)
            change = step * (sent - np.logaddexp.reduce(sent, axis=2, keepdims=True) - now)
            messages[moving] += change
            step *= SHRINK
            unsettled = document[moving[np.abs(change).max(axis=(1, 2)) > SETTLED]]
            moving = moving[np.isin(document[moving], unsettled)]
        belief = own.copy()
        np.add.at(belief, target, messages)
        return belief.argmax(axis=1)


def fit_field(docs: DataFrame, text_col: str = "text") -> Field:
    """Learn the potentials from all documents."""
    counts = docs.select(text_of(text_col).alias("text")).mapInPandas(_count, "kind string, shape string, y int, z int, n long")
    return Field([tuple(r) for r in counts.groupBy("kind", "shape", "y", "z").agg(F.sum("n")).collect()])


def _added(words: list[tuple[int, int, str]], text: str, labels: np.ndarray, found: list[Span]) -> list[Span]:
    """Labelled words outside the patterns' finds; neighbours with one label make one span, e-mails stay apart."""
    taken, spans, last = _labels(words, found), [], -2
    for i, (start, end, _) in enumerate(words):
        if labels[i] and not taken[i]:
            kind = int(labels[i]) - 1
            if last == i - 1 and kind == 3 and spans[-1][0] == kind and not text[spans[-1][2]:start].strip():
                spans[-1] = (kind, spans[-1][1], end)
            else:
                spans.append((kind, start, end))
            last = i
    return spans


def find_personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, spans``, an array of ``kind, start, end, base`` by kind and place.

    ``base`` tells the patterns' finds from those that the random field added.
    """
    def labelled(graph: Graph, parts: list[tuple[str, range, list[Span]]]) -> Iterator[list[dict]]:
        labels = field.infer(graph) if graph.words else np.zeros(0, int)
        for text, nodes, found in parts:
            more = _added(graph.words[nodes.start:nodes.stop], text, labels[nodes.start:nodes.stop], found)
            spans = sorted([(*s, True) for s in found] + [(*s, False) for s in more])
            yield [{"kind": KINDS[k], "start": a, "end": b, "base": base} for k, a, b, base in spans]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            graph, parts, result = Graph(), [], []
            for text in batch["text"]:
                parts.append((text, graph.add(text), base_spans(text)[0]))
                if len(graph.words) >= BLOCK_WORDS:
                    result += labelled(graph, parts)
                    graph, parts = Graph(), []
            result += labelled(graph, parts)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": result})

    return docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).mapInPandas(
        search, f"doc_id {dict(docs.dtypes)[id_col]}, spans array<struct<kind: string, start: long, end: long, base: boolean>>")
