"""Secrets in text: fixed patterns, and a conditional random field for the rest.

The patterns find assigned credentials, access keys and long hexadecimal runs.
A linear-chain conditional random field then tags every token as the beginning
of a secret, inside one, or outside, from the token's shape, the words around it
and the kind of file. It learns from a bounded sample of the corpus in which the
patterns mark the secrets, with made-up credentials written in further formats.
What it tags outside the patterns' spans is added to them, also if it is only the
rest of a secret that a pattern found in part.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.llm.arrays import hash_runs, run_starts, slices, utf8
from tickdeck.llm.fitting import Adam
from tickdeck.llm.storage import bounded_sample, read_documents, shared

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"
KINDS = ("assign", "access", "hex", "tagged")

SAMPLE_ROWS = 1500
"""Documents the tagger learns from, at most."""

OUTSIDE, BEGIN, INSIDE = range(3)
HASH_BITS = 12


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every pattern match, per kind from the left without overlaps."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _byte_table(groups: dict[str, int], other: int, high: int) -> np.ndarray:
    table = np.full(256, other, np.uint8)
    for characters, value in groups.items():
        table[[ord(c) for c in characters]] = value
    table[128:] = high
    return table


# What a token's characters are, as bits: lower case, upper case, digit, symbol, not ASCII, not hexadecimal.
CHARACTERS = _byte_table({"abcdef": 1, "ghijklmnopqrstuvwxyz": 1 | 32, string.ascii_uppercase: 2 | 32, string.digits: 4,
                          string.whitespace + "\"'`=:,;()[]{}<>|": 0}, 8 | 32, 16 | 32)
# What stands between tokens, as bits: assignment, quote, line end, bracket.
BETWEEN = _byte_table({"=:": 1, "\"'`": 2, "\n": 4, "()[]{}<>|": 8}, 0, 0)
SHAPES = 8 * 64 * 5


@dataclass
class Tokens:
    """Tokens of many texts; a token's shape is one number below ``SHAPES``."""

    start: np.ndarray
    end: np.ndarray
    at: np.ndarray  # each text's first token
    shape: np.ndarray
    gap: np.ndarray
    word: np.ndarray
    file: np.ndarray  # per token: how much of its text are digits and symbols, 0 to 3

    def features(self) -> list[np.ndarray]:
        """Numbers of each token's context features: neighbouring words, what stands before it, the file."""
        starts = self.at[:-1][self.at[:-1] < self.at[1:]]

        def shifted(words: np.ndarray, edges: np.ndarray, step: int) -> np.ndarray:
            out = np.zeros_like(words)
            out[max(0, step) : len(out) + min(0, step)] = words[max(0, -step) : len(words) - max(0, step)]
            out[edges] = 0
            return out

        before = shifted(self.word, starts, 1)
        after = shifted(self.word, self.at[1:][self.at[:-1] < self.at[1:]] - 1, -1)
        return [before, shifted(before, starts, 1), after, (before * 31 + self.gap * 7 + 1) % (1 << HASH_BITS),
                self.gap, self.file * 16 + self.gap % 16]


CONTEXT = 6


def tokenize(texts: pa.Array) -> Tokens:
    """Cut texts at white space, quotes, brackets, commas, colons and equals signs."""
    data, at = utf8(texts)
    kinds = CHARACTERS[data]
    inside = kinds != 0
    starts = run_starts(inside, at)
    gaps = np.append(np.flatnonzero(~inside), len(data))
    first = np.searchsorted(starts, at)
    if not len(starts):
        none = np.zeros(0, np.int32)
        return Tokens(none, none, first, none, none, none, none)
    ends = np.minimum(gaps[np.searchsorted(gaps, starts)], np.append(starts[1:], len(data)))
    classes = kinds & 31
    changes = np.zeros(len(data), np.int32)
    changes[1:] = (classes[1:] != classes[:-1]) & inside[1:] & inside[:-1]
    changes = np.searchsorted([1, 2, 4, 8], np.add.reduceat(changes, starts), side="right")
    length = np.searchsorted([4, 8, 12, 16, 24, 40, 64], ends - starts, side="right")
    shape = (length * 64 + np.bitwise_or.reduceat(kinds, starts)) * 5 + changes
    after = np.bitwise_or.reduceat(BETWEEN[data], starts).astype(np.int32)
    gap = np.concatenate([after[:1], after[:-1]])
    gap[first[:-1][first[:-1] < first[1:]]] = 4
    odd = np.concatenate([[0], np.cumsum((kinds & 12) != 0, dtype=np.int32)])[at]
    share = np.searchsorted([0.03, 0.1, 0.3], np.diff(odd) / np.maximum(1, np.diff(at)), side="right")
    word = (hash_runs(data, starts) >> np.uint64(64 - HASH_BITS)).astype(np.int32)
    return Tokens(starts, ends, first, shape, gap, word, np.repeat(share.astype(np.int32), np.diff(first)))


@dataclass
class Tagger:
    shapes: np.ndarray  # score of each shape by tag
    context: np.ndarray  # per context feature: score of each number by tag
    moves: np.ndarray  # score of a tag after another

    def __post_init__(self):
        """The most that each shape and each feature can say for a secret."""
        self.shape_odds = (self.shapes[:, 1:].max(axis=1) - self.shapes[:, 0]).astype(np.float32)
        self.context_odds = (self.context[:, :, 1:].max(axis=2) - self.context[:, :, 0]).astype(np.float32)

    def tags(self, tokens: Tokens) -> np.ndarray:
        """The best tag sequence of each text (Viterbi).

        A token whose odds no neighbouring tags could outweigh is outside in
        every best sequence. Such tokens cut a text into short chains, which
        are decoded side by side; this changes no tag.
        """
        tags = np.zeros(len(tokens.start), np.int8)
        features = tokens.features()
        odds = self.shape_odds[tokens.shape]
        for table, numbers in zip(self.context_odds, features):
            odds += table[numbers]
        which = np.flatnonzero(odds + 2 * np.ptp(self.moves) >= 0)
        if not len(which):
            return tags
        scores = self.shapes[tokens.shape[which]] + sum(
            table[numbers[which]] for table, numbers in zip(self.context, features))
        text = np.searchsorted(tokens.at, which, side="right")
        new = np.append(True, (np.diff(which) > 1) | (np.diff(text) > 0))
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(which)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        back = np.zeros((len(which), 3), np.int8)
        best = scores[starts] + self.moves[OUTSIDE]
        final = np.zeros(len(starts), np.int64)
        for step in range(1, int(lengths[0]) + 1):
            alive = int(np.searchsorted(-lengths, -step, side="right"))  # chains with a token at this step - 1
            longer = int(np.searchsorted(-lengths, -step, side="left"))
            final[longer:alive] = np.argmax(best[longer:alive] + self.moves[:, OUTSIDE], axis=1)
            if longer:
                ways = best[:longer, :, None] + self.moves
                place = starts[:longer] + step
                back[place] = np.argmax(ways, axis=1)
                best = ways.max(axis=1) + scores[place]
        tag = final
        for step in range(int(lengths[0]) - 1, -1, -1):
            alive = int(np.searchsorted(-lengths, -step, side="left"))
            place = starts[:alive] + step
            tags[which[place]] = tag[:alive]
            if step:
                tag[:alive] = back[place, tag[:alive]]
        return tags

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """Byte spans of the tagged secrets of each text."""
        tokens = tokenize(texts)
        tags = self.tags(tokens)
        begins = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))])
        found: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        last = -2
        for k in np.flatnonzero(tags):
            text = int(np.searchsorted(tokens.at, k, side="right")) - 1
            start, end = int(tokens.start[k] - begins[text]), int(tokens.end[k] - begins[text])
            if tags[k] == INSIDE and last == k - 1 and found[text]:
                start = found[text].pop()[0]
            found[text].append((start, end))
            last = k
        return found


# How issued tokens start, and how people hand over a password in a sentence.
TOKEN_STARTS = ["ghp_", "github_pat_", "glpat-", "sk_live_", "xoxb-", "AIza", "eyJ"]
PHRASES = ["the password is ", "password: ", "my password was ", "login with ", "the key is ", "das Passwort ist ",
           "la contraseña es ", "le mot de passe est "]


def made_up_line(rng: random.Random) -> tuple[str, int, int]:
    """An invented credential as it stands in a setting, a sentence or alone, and where its value stands.

    These are random characters, not real secrets.
    """
    letters = string.ascii_letters + string.digits

    def characters(alphabet: str, least: int, most: int) -> str:
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(least, most)))

    form = rng.choice(["setting", "setting", "sentence", "alone"])
    if form == "alone":
        value = rng.choice(TOKEN_STARTS) + characters(rng.choice([letters, letters + "-_"]), 20, 44)
        if value.startswith("eyJ"):
            value += "." + characters(letters, 20, 90) + "." + characters(letters + "-_", 43, 43)
        return value, 0, len(value)
    if form == "sentence":
        before, value = rng.choice(PHRASES), characters(letters + rng.choice(["", "!@#$%^&*", "!@#$%^&*" * 2]), 12, 24)
        return before + value, len(before), len(before) + len(value)
    alphabet = rng.choice([letters, letters + "+/", letters + "!@#$%^&*_-", "0123456789abcdef", "0123456789ABCDEF"])
    value = rng.choice(["", "", "", *TOKEN_STARTS[:2]]) + characters(alphabet, 14, 44)
    name = rng.choice(["password", "passwd", "pwd", "secret", "client_secret", "token", "auth_token", "api_key", "apikey",
                       "aws_secret_access_key", "private_key", "credential", "bearer", "authorization"])
    quote, sign = rng.choice(["", '"', "'"]), rng.choice(["=", " = ", ": ", ":", " "])
    before = rng.choice([name, name.upper(), f"export {name.upper()}"]) + sign + quote
    return before + value + quote, len(before), len(before) + len(value)


def secret_values(text: str) -> list[tuple[int, int]]:
    """Where the secret values of all pattern matches stand."""
    return [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12] + [
        (a, b) for kind, a, b in pattern_spans(text) if kind != "assign"]


def _labelled(texts: list[str]) -> tuple[list[str], list[list[tuple[int, int]]]]:
    """Each text as it is, and once more with a made-up credential on a line of its own or within a line."""
    rng, out, spans = random.Random(11), [], []
    for text in texts:
        out.append(text)
        spans.append(secret_values(text))
        line, a, b = made_up_line(rng)
        place = max(0, text.find(" ", rng.randrange(len(text) + 1)))
        out.append(text[:place] + rng.choice([" ", "\n"]) + line + " " + text[place:])
        shift = place + 1
        near = [(x, y) for x, y in secret_values(out[-1]) if y <= a + shift or x >= b + shift]
        spans.append([(a + shift, b + shift), *near])
    return out, spans


def fit(texts: list[str], steps: int = 60, width: int = 24, most: int = 4000) -> Tagger:
    """Maximum likelihood on chains of ``width`` tokens: all with a secret and about ``most`` others.

    The penalty on single words and what surrounds them is the larger one, so a
    token's shape decides unless the context is clear.
    """
    texts, spans = _labelled(texts)
    chains = {name: [] for name in ("shape", "context", "tag", "real")}
    rng = np.random.default_rng(5)
    for k in range(0, len(texts), 200):
        part = texts[k : k + 200]
        tokens = tokenize(pa.array(part, pa.string()))
        tags = np.zeros(len(tokens.start), np.int64)
        origin = np.concatenate([[0], np.cumsum([len(t.encode()) for t in part])])
        for j, text in enumerate(part):
            for a, b in spans[k + j]:
                low, high = origin[j] + len(text[:a].encode()), origin[j] + len(text[:b].encode())
                own = np.arange(np.searchsorted(tokens.end, low, side="right"), np.searchsorted(tokens.start, high))
                tags[own] = INSIDE
                tags[own[:1]] = BEGIN
        begins = np.concatenate([np.arange(a, b, width) for a, b in zip(tokens.at[:-1], tokens.at[1:]) if a < b] or [np.zeros(0, int)]).astype(np.int64)
        if not len(begins):
            continue
        last = tokens.at[np.searchsorted(tokens.at, begins, side="right")]
        place = begins[:, None] + np.arange(width)
        real = place < last[:, None]
        place = np.where(real, place, begins[:, None])
        keep = (tags[place] * real).any(axis=1) | (rng.random(len(begins)) < most * 200 / max(1, len(texts)) / len(begins))
        place, real = place[keep], real[keep]
        features = tokens.features()
        chains["shape"].append(tokens.shape[place])
        chains["context"].append(np.stack([f[place] for f in features]))
        chains["tag"].append(np.where(real, tags[place], 0))
        chains["real"].append(real)
    tagger = [np.zeros((SHAPES, 3)), np.zeros((CONTEXT, 1 << HASH_BITS, 3)), np.zeros((3, 3))]
    if chains["tag"]:
        context = np.concatenate(chains.pop("context"), axis=1)
        shape, tag, real = (np.concatenate(c) for c in chains.values())
        adam = Adam(tagger, 0.15)
        for _ in range(steps):
            adam.update(_likelihood_gradients(tagger, shape, context, tag, real))
    return Tagger(*tagger)


def _likelihood_gradients(tagger, shape, context, tag, real) -> list[np.ndarray]:
    """Expected minus observed counts of every feature, per chain, by the forward-backward pass."""
    shapes, words, moves = tagger
    n, width = tag.shape
    scores = (shapes[shape] + sum(w[c] for w, c in zip(words, context))) * real[:, :, None]
    scores[~real] = [0, -30, -30]  # behind a text's end there are only outside tokens
    power, step = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves)
    forward, backward = np.empty((width, n, 3)), np.ones((width, n, 3))
    forward[0] = power[:, 0]
    for t in range(1, width):
        forward[t - 1] /= forward[t - 1].sum(axis=1, keepdims=True)
        forward[t] = forward[t - 1] @ step * power[:, t]
    forward[-1] /= forward[-1].sum(axis=1, keepdims=True)
    for t in range(width - 2, -1, -1):
        backward[t] = (backward[t + 1] * power[:, t + 1]) @ step.T
        backward[t] /= backward[t].sum(axis=1, keepdims=True)
    chance = forward * backward
    chance /= chance.sum(axis=2, keepdims=True)
    error = (chance.transpose(1, 0, 2) - np.eye(3)[tag]) * real[:, :, None] / n
    d_moves = np.zeros((3, 3))
    for t in range(1, width):
        both = forward[t - 1][:, :, None] * step * (power[:, t] * backward[t])[:, None, :]
        both /= both.sum(axis=(1, 2), keepdims=True)
        own = real[:, t]
        d_moves += both[own].sum(axis=0) / n
        np.add.at(d_moves, (tag[own, t - 1], tag[own, t]), -1 / n)
    flat = error.reshape(-1, 3)
    count = lambda at, rows, size: np.stack([np.bincount(at, rows[:, c], size) for c in range(3)], axis=1)
    d_context = np.stack([count(c.ravel(), flat, 1 << HASH_BITS) for c in context])
    return [count(shape.ravel(), flat, SHAPES) + 1e-5 * shapes, d_context + 1e-2 * words, d_moves + 1e-5 * moves]


def uncovered(start: int, end: int, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts from ``start`` to ``end`` that lie in none of the sorted spans."""
    parts = []
    for a, b in spans:
        if start < min(a, end):
            parts.append((start, min(a, end)))
        start = max(start, b)
    return parts + [(start, end)] * (start < end)


def all_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """``kind, start, end`` in code points of the secrets of each text, by start, then kind."""
    texts = pc.fill_null(texts, "")
    hints = pc.match_substring_regex(texts, HINT).to_pylist()
    spans = []
    for k, (hint, tagged) in enumerate(zip(hints, tagger.spans(texts))):
        found = []
        if hint or tagged:
            text = texts[k].as_py()
            raw = text.encode() if tagged else b""
            found = pattern_spans(text)
            patterns = sorted((a, b) for _, a, b in found)
            for a, b in tagged:
                found += [("tagged", *rest) for rest in uncovered(len(raw[:a].decode()), len(raw[:b].decode()), patterns)]
            found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
        spans.append(found)
    return spans


def find_secrets(docs: DataFrame, tagger: Tagger, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans``: every secret's kind, start and end in code points, by start, then kind.

    Every document has a row; one without secrets, or with null text, has an
    empty list. Other columns are ignored.
    """
    received = shared(docs.sparkSession, tagger)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = received()
        for part in slices(batches):
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in all_spans(part.column("text"), tagger)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return own.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def mask(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """The text with every secret value replaced; the name before an assigned one stays. Touching values share a mark."""
    out, last = [], 0
    for a, b in sorted((b - len(ASSIGN.match(text, a)[2]) if kind == "assign" else a, b) for kind, a, b in spans):
        if a > last or not out:
            out += [text[last:a], mark]
        last = max(last, b)
    return "".join([*out, text[last:]])


def without_secrets(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars`` counted anew; no row is dropped."""
    received = shared(docs.sparkSession, tagger)

    @F.arrow_udf("string")
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = received()
        for texts in parts:
            masked = []
            for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
                own = part.column("text")
                masked.append(pa.array([mask(t, s) if s else t for t, s in zip(own.to_pylist(), all_spans(own, tagger))], pa.string()))
            yield pa.concat_arrays(masked) if masked else texts

    masked = docs.withColumn("text", run("text"))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def fitted_tagger(docs: DataFrame) -> Tagger:
    """A tagger that knows the corpus: learned from at most ``SAMPLE_ROWS`` of its documents."""
    rows = bounded_sample(docs.select("doc_id", "text").filter("length(text) > 0"), SAMPLE_ROWS).collect()
    return fit([r["text"] for r in rows])


def span_text(spans, kinds: tuple[str, ...] = KINDS):
    """Spans of some kinds as ``kind:start:end``, joined by commas."""
    own = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = read_documents(spark, tables_dir)
    spans = F.col("spans")

    def count(kind: str):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs, fitted_tagger(docs)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_text(spans, KINDS[:3]), 256).alias("base_sha256"), span_text(spans).alias("spans"))
