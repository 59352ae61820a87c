"""Personal data in texts: exact patterns, and a skip-chain conditional random field for what they miss.

E-mail addresses, IP addresses, payment cards and phone numbers with a valid form
are found by patterns. The field labels all words with a digit or an at sign.
Neighbours share a potential, and so do equal or similar words anywhere in the
document: a number that is once written in full lends its label to a mention that
lacks a part. Messages pass along both kinds of edges until labels agree.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.llm import words
from citelink.llm.samples import smallest_hashes

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
FEATURES = 1 << 12
SURE = 0.9


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all valid matches, by kind, then start."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            last = match.end()
            found.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    if re.search("[0-9]", text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-3:]) <= 255 for x in m[0].split("."))]
        for match in CARD.finditer(text):
            if 13 <= match.end() - match.start() <= 37:
                digits = re.sub("[^0-9]", "", match[0])
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    found.append((2, *match.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


class Mentions:
    """The words with a digit or an at sign in a stretch of texts, their features and edges."""

    def __init__(self, column: pa.Array):
        data, rows = words.text_bytes(column)
        starts, ends, word_rows = words.word_spans(data, rows)
        marked = np.concatenate([[0], np.cumsum((data == 64) | ((data >= 48) & (data < 58)))])
        at = np.flatnonzero(marked[ends] > marked[starts])
        self.row = np.searchsorted(word_rows, at, side="right") - 1
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        first = characters[rows[self.row]]
        self.start, self.end = characters[starts[at]] - first, characters[ends[at]] - first
        hashed = words.span_hashes(words.LOWER[data], starts, ends) if len(at) else np.zeros(0, np.uint64)
        context = [np.where((at + by >= word_rows[self.row]) & (at + by < word_rows[self.row + 1]), hashed[np.clip(at + by, 0, max(len(hashed) - 1, 0))] + np.uint64(by + 3), 7) for by in (-1, 1)] if len(at) else []
        shapes, same, groups = [], {}, []
        for i, (a, b, row) in enumerate(zip(starts[at].tolist(), ends[at].tolist(), self.row.tolist())):
            word = data[a:min(b, a + 200)].tobytes().decode("utf-8", "replace")
            digits = re.sub("[^0-9]", "", word)
            shapes.append([hash_text("shape " + re.sub("(9+|a+)", lambda m: f"{m[0][0]}{len(m[0]) if m[0][0] == '9' else ''}", re.sub("[A-Za-z]", "a", re.sub("[0-9]", "9", word.strip(".,;:()"))))),
                           hash_text(f"digits {len(digits)} {'@' in word} {'+' in word} {word.count('.')}")])
            plain = word.lower().strip(".,;:()")
            # long numbers are similar if they begin or end alike, with or without a country code; short ones have to be equal
            stems = [plain.split("@")[0]] if "@" in word else [digits[:10], f"*{digits[-7:]}"] if len(digits) >= 7 else [plain]
            for last in sorted({same[row, stem] for stem in stems if (row, stem) in same}):
                groups.append((last, i))  # edges to the last similar words only: chains, not all pairs
            same.update({(row, stem): i for stem in stems if stem})
        self.features = np.concatenate([np.array(shapes, np.int64).reshape(-1, 2), *((x % np.uint64(FEATURES)).astype(np.int64)[:, None] for x in context)], axis=1) if len(at) else np.zeros((0, 4), np.int64)
        near = np.flatnonzero((np.diff(self.row) == 0) & (np.diff(at) <= 2))
        self.near, self.similar = np.stack([near, near + 1], axis=1), np.array(groups, np.int64).reshape(-1, 2)

    def labels(self, spans: list[list[tuple[int, int, int]]]) -> np.ndarray:
        """For each word, 1 + the kind of a pattern span that touches it, or 0."""
        out = np.zeros(len(self.row), np.int64)
        for i, (row, start, end) in enumerate(zip(self.row.tolist(), self.start.tolist(), self.end.tolist())):
            out[i] = next((kind + 1 for kind, a, b in spans[row] if a < end and start < b), 0)
        return out


def hash_text(text: str) -> int:
    value = 0
    for byte in text.encode():
        value = (value * 131 + byte) % 1_000_003
    return value % FEATURES


def learn(mentions: Mentions, labels: np.ndarray, passes: int = 30) -> dict[str, np.ndarray]:
    """Piecewise training: the word potentials by logistic regression, the edge potentials from label pairs.

    An unlabelled word that resembles a labelled one of its document may be what the
    patterns missed. Such words are for the field to decide and teach it nothing.
    """
    size = len(KINDS) + 1
    open_words = np.zeros(len(labels), bool)
    for a, b in ((0, 1), (1, 0)):
        open_words[mentions.similar[:, a][(labels[mentions.similar[:, a]] == 0) & (labels[mentions.similar[:, b]] > 0)]] = True
    taught = np.flatnonzero(~open_words)
    weights, squares = np.zeros((FEATURES, size)), np.full((FEATURES, size), 1e-3)
    wanted = np.eye(size)[labels]
    for _ in range(passes):
        for own in np.array_split(taught, 1 + len(taught) // 512):
            scores = weights[mentions.features[own]].sum(axis=1)
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            slope = np.zeros_like(weights)
            np.add.at(slope, mentions.features[own], (scores / scores.sum(axis=1, keepdims=True) - wanted[own])[:, None])
            squares += slope ** 2
            weights -= 0.3 * slope / np.sqrt(squares)

    def edge(pairs: np.ndarray) -> np.ndarray:
        joint = np.full((size, size), 0.1) + np.eye(size)
        pairs = pairs[~open_words[pairs].any(axis=1)]
        np.add.at(joint, (labels[pairs[:, 0]], labels[pairs[:, 1]]), 1)
        joint = joint + joint.T
        for _ in range(100):  # scaled to even margins, only the interaction is left
            scale = 1 / np.sqrt(joint.sum(axis=1))
            joint = joint * np.outer(scale, scale)
        return np.log(joint)

    return {"words": weights, "near": edge(mentions.near), "similar": edge(mentions.similar)}


def marginals(mentions: Mentions, model: dict[str, np.ndarray], rounds: int = 12) -> np.ndarray:
    """Loopy belief propagation over all documents of a stretch at once."""
    own = model["words"][mentions.features].sum(axis=1)
    pairs = np.concatenate([mentions.near, mentions.similar])
    sender, receiver = np.concatenate([pairs, pairs[:, ::-1]]).T
    potential = np.concatenate([np.repeat(model[k][None], len(x), axis=0) for k, x in (("near", mentions.near), ("similar", mentions.similar))] * 2)
    back = np.roll(np.arange(len(sender)), len(pairs))
    messages = np.zeros((len(sender), own.shape[1]))
    belief = own
    for _ in range(rounds if len(pairs) else 0):
        out = (belief[sender] - messages[back])[:, :, None] + potential
        top = out.max(axis=1, keepdims=True)
        new = np.log(np.exp(out - top).sum(axis=1)) + top[:, 0]
        messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        belief = own + np.stack([np.bincount(receiver, weights=m, minlength=len(own)) for m in messages.T], axis=1)
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", most_documents: int = 4000) -> dict[str, np.ndarray] | None:
    """Learn the field from documents with digits or at signs, labelled by the patterns.

    At most ``most_documents`` are used, picked by a hash of their key. Without any
    there is no model, and the patterns alone decide.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    picked = smallest_hashes(rows.select("key").distinct(), "key", most_documents)

    def fit(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [x for x in parts if x.num_rows]
        if held:
            texts = pa.Table.from_batches(held).sort_by([("key", "ascending"), ("text", "ascending")])["text"].combine_chunks()
            mentions = Mentions(texts)
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(learn(mentions, mentions.labels([pattern_spans(x) for x in texts.to_pylist()])))]})

    found = rows.join(F.broadcast(picked), "key").select("key", "text").repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(found["model"]) if found else None


def find_personal_data(docs: DataFrame, model: dict[str, np.ndarray] | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find all personal data; returns the key and ``spans``, an array of (kind, start, end, exact).

    ``exact`` marks spans of the patterns. Spans are ordered by kind (email, ip,
    card, phone), then start; positions count characters, the end is exclusive.
    The field adds words that no pattern span touches. One row per input row; null
    and empty texts have no spans.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            out = []
            for texts in words.slices(part.column(1)):
                mentions = Mentions(texts)
                spans: list[list] = [[] for _ in range(len(texts))]
                for row in np.unique(mentions.row).tolist():
                    spans[row] = pattern_spans(texts[row].as_py())
                found = [[(kind, a, b, True) for kind, a, b in x] for x in spans]
                if sent.value and len(mentions.row):
                    chance = marginals(mentions, sent.value)
                    best = chance.argmax(axis=1)
                    for i in np.flatnonzero((best > 0) & (chance.max(axis=1) >= SURE) & (mentions.labels(spans) == 0)).tolist():
                        found[mentions.row[i]].append((int(best[i]) - 1, int(mentions.start[i]), int(mentions.end[i]), False))
                out += found
            column = pa.array([[{"kind": KINDS[kind], "start": a, "end": b, "exact": exact} for kind, a, b, exact in sorted(x)] for x in out], _SPANS)
            yield pa.RecordBatch.from_arrays([part.column(0), column], ["key", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(scan, f"key {kind}, spans array<struct<kind: string, start: int, end: int, exact: boolean>>").withColumnRenamed("key", key))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(ordered, begin, lambda done, s: F.struct(
        F.when(s["start"] >= done["at"], F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]")))
        .otherwise(done["out"]).alias("out"), F.greatest(done["at"], -s["back"]).alias("at")),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))
