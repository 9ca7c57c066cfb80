"""Secrets in texts: fixed patterns, and formats learned from the secrets they find.

The values that the patterns find are labelled credentials. Their character
classes form a prefix tree with counts, whose statistically compatible states
are merged into a probabilistic automaton for each kind. Every other token of
``SHORTEST`` characters or more is then scored by its likelihood under the
automata, its length included, compared with that under a model of the
ordinary tokens of all texts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.words import blocks
from epiwatch.session import ensure_checkpoint_dir

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
HINT = re.compile(r"""[dtny]["']?\x20*[:=]""", re.I | re.A)  # how a keyword and its sign meet
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 8
TOKEN = re.compile(f"[A-Za-z0-9+/_=.@-]{{{SHORTEST},}}")
MAIL = re.compile(r"[A-Za-z0-9._+=/-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
HOST = re.compile(r"(?:[a-z0-9-]+\.)+[a-z]{2,}(?=/|\Z)")
#: Least bits by which a token must be likelier as a credential, as credentials are rare.
EVIDENCE = 10

#: Character classes of the automata, and how many characters each holds.
CLASSES = {"0-9": 10, "a-f": 6, "g-z": 20, "A-F": 6, "G-Z": 20, "other": 6}
#: Stands for the place before the first character and after the last.
EDGE = len(CLASSES)
_CODES = np.full(256, 5, np.uint8)
for _code, _letters in enumerate((b"0123456789", b"abcdef", b"ghijklmnopqrstuvwxyz", b"ABCDEF", b"GHIJKLMNOPQRSTUVWXYZ")):
    _CODES[list(_letters)] = _code
#: Digits, small letters and capitals; other characters belong to none.
_CASES = np.array([0, 1, 1, 2, 2, 3], np.uint8)


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and value of every secret that the fixed patterns find."""
    found = []
    if ("=" in text or ":" in text) and HINT.search(text):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def candidate_spans(text: str, taken: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Tokens of at least ``SHORTEST`` characters outside the spans taken.

    A dotted token is one candidate, without a full stop that ends it. Mail
    addresses and host names are none; what follows a host name may be one.
    """
    found, starts, reach = [], [], []
    for start, _, end, _ in taken:  # ascending; reach is the furthest end so far
        starts.append(start)
        reach.append(max(end, reach[-1]) if reach else end)
    for m in TOKEN.finditer(text):
        token, at = m[0], m.start()
        if "@" not in token and "." not in token:
            parts = [(at, token)]
        elif MAIL.fullmatch(token.strip(".")):
            continue
        else:
            parts = []
            for part in re.finditer("[^@]+", token):
                value = part[0].lstrip(".")
                first = at + part.end() - len(value)
                value = value.rstrip(".")
                if host := HOST.match(value):
                    first, value = first + host.end(), value[host.end() :]
                parts.append((first, value))
        for first, value in parts:
            end = first + len(value)
            before = bisect_right(starts, end - 1) - 1 if starts else -1
            if len(value) >= SHORTEST and (before < 0 or reach[before] <= first):
                found.append((first, 3, end, value))
    return found


def char_classes(value: str) -> list[int]:
    """The class of each character, by its place in ``CLASSES``."""
    return [0 if "0" <= c <= "9" else 1 if "a" <= c <= "f" else 2 if "g" <= c <= "z" else 3 if "A" <= c <= "F" else 4 if "G" <= c <= "Z" else 5 for c in value]


class Automaton:
    """A probabilistic automaton over character classes, inferred from examples.

    States of the examples' prefix tree are merged, nearest to the root first,
    if the frequencies of their ends and next classes agree within the
    Hoeffding bound at level ``alpha``, and so on for their successors.
    """

    def __init__(self, examples: list[str], alpha: float = 0.01):
        self.next: list[dict[int, int]] = [{}]
        self.passed, self.ended, self.taken = [0], [0], [{}]
        for value in examples:
            state = 0
            for c in char_classes(value):
                self.passed[state] += 1
                self.taken[state][c] = self.taken[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.passed.append(0)
                    self.ended.append(0)
                    self.taken.append({})
                state = self.next[state][c]
            self.passed[state] += 1
            self.ended[state] += 1
        sizes, size = list(CLASSES.values()), sum(CLASSES.values())
        seen = [sum(t.get(c, 0) for t in self.taken) for c in range(len(sizes))]
        #: Share of each class over all places; where examples are few, it stands in for a state's own counts.
        self.share = [(n + w / size) / (sum(seen) + 1) for n, w in zip(seen, sizes, strict=True)]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge()

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.bound * (n**-0.5 + m**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.passed[a], self.passed[b]
            if self._differ(self.ended[a], n, self.ended[b], m):
                return False
            for c in self.taken[a].keys() | self.taken[b].keys():
                if self._differ(self.taken[a].get(c, 0), n, self.taken[b].get(c, 0), m):
                    return False
                if c in self.next[a] and c in self.next[b]:
                    pairs.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the state ``into`` and its successors."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for c, n in self.taken[b].items():
                self.taken[a][c] = self.taken[a].get(c, 0) + n
                if c in self.next[a]:
                    pairs.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _merge(self) -> None:
        settled = [0]
        edge = [(0, c) for c in sorted(self.next[0])]
        while edge:
            parent, c = edge.pop(0)
            state = self.next[parent][c]
            if state in settled:
                continue
            for known in settled:
                if self._compatible(known, state):
                    self.next[parent][c] = known
                    self._fold(known, state)
                    break
            else:
                settled.append(state)
            edge = [(s, c) for s in settled for c in sorted(self.next[s]) if self.next[s][c] not in settled]

    def likelihood(self, value: str) -> float:
        """Mean log2 probability per character against tokens of arbitrary characters."""
        state, total, size = 0, 0.0, sum(CLASSES.values())
        widths = list(CLASSES.values())
        for c in char_classes(value):
            seen = self.taken[state].get(c, 0) if state >= 0 else 0
            passed = self.passed[state] if state >= 0 else 0
            total += math.log2((seen + 2 * self.share[c]) / (passed + 2) * size / widths[c])
            state = self.next[state].get(c, -1) if state >= 0 else -1
        return total / max(len(value), 1)


@dataclass
class Tokens:
    """Many tokens as one array of character classes."""

    codes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(values: list[str]) -> Tokens:
        data = np.frombuffer("".join(values).encode("ascii"), np.uint8)
        return Tokens(_CODES[data], np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int64))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Each token's neighbouring classes as ``before * (EDGE + 1) + after``, its edges included, and the tokens' bounds in them."""
        ends = self.bounds + np.arange(len(self.bounds))
        padded = np.full(len(self.codes) + len(ends), EDGE, np.int64)  # an edge before each token and after the last
        inside = np.ones(len(padded), bool)
        inside[ends] = False
        padded[inside] = self.codes
        return padded[:-1] * (EDGE + 1) + padded[1:], ends

    def ordinary_pairs(self) -> np.ndarray:
        """How often each pair of classes occurs in tokens that look ordinary.

        Tokens that change between digits, capitals and small letters at more
        than a fourth of their places are left out: they may be credentials.
        """
        case = _CASES[self.codes]
        change = np.zeros(len(case) + 1, np.int64)
        change[1:-1] = (case[1:] != case[:-1]) & (case[1:] < 3) & (case[:-1] < 3)
        change[self.bounds] = 0
        total = np.concatenate([[0], np.cumsum(change)])
        calm = 4 * (total[self.bounds[1:]] - total[self.bounds[:-1]]) <= np.diff(self.bounds)
        pairs, ends = self.pairs()
        return np.bincount(pairs[np.repeat(calm, np.diff(ends))], minlength=(EDGE + 1) ** 2)


@dataclass
class Format:
    """Credentials of one kind against the ordinary tokens of the corpus."""

    following: np.ndarray  # state by state and class; the last state is that of unknown beginnings
    bits: np.ndarray  # log2 of each class's probability by state, the end included
    ordinary: np.ndarray  # log2 of the probability of each pair of classes
    evidence: float = EVIDENCE
    least: float = 0.0

    @staticmethod
    def learned(examples: list[str], pairs: np.ndarray, evidence: float) -> Format:
        automaton = Automaton(examples)
        lost, share = len(automaton.next), np.array([*automaton.share, 1 / 20])
        following, bits = np.full((lost + 1, EDGE), lost), np.tile(np.log2(share), (lost + 1, 1))
        for state in range(lost):
            seen = np.array([*(automaton.taken[state].get(c, 0) for c in range(EDGE)), automaton.ended[state]])
            bits[state] = np.log2((seen + 2 * share) / (automaton.passed[state] + 2))
            for c, after in automaton.next[state].items():
                following[state, c] = after
        counts = pairs.reshape(EDGE + 1, EDGE + 1) + 0.5
        return Format(following, bits, np.log2(counts / counts.sum(1, keepdims=True)).ravel(), evidence)

    def scores(self, tokens: Tokens) -> np.ndarray:
        """Bits by which each token is likelier as a credential."""
        pairs, ends = tokens.pairs()
        total = np.concatenate([[0], np.cumsum(self.ordinary[pairs])])
        sizes = np.diff(tokens.bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = tokens.bounds[:-1][order], sizes[order]
        state, score = np.zeros(len(order), np.int64), np.zeros(len(order))
        left = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), "left")
        for k, n in enumerate(left.tolist()):  # the n longest tokens have a character at k
            c = tokens.codes[starts[:n] + k]
            score[:n] += self.bits[state[:n], c]
            state[:n] = self.following[state[:n], c]
        out = np.empty(len(order))
        out[order] = score + self.bits[state, EDGE]
        return out - (total[ends[1:]] - total[ends[:-1]])

    def accepts(self, tokens: Tokens) -> np.ndarray:
        scores = self.scores(tokens)
        return (scores >= self.evidence) & (scores >= self.least * np.diff(tokens.bounds))


def secret_spans(texts: list[str], formats: list[Format]) -> list[list[tuple[int, int, int]]]:
    """Start, kind and end of all secrets in each text, in ascending order."""
    found = [pattern_spans(t) for t in texts]
    spans = [[x[:3] for x in row] for row in found]
    if formats:
        more = [(i, x) for i, (t, f) in enumerate(zip(texts, found, strict=True)) for x in candidate_spans(t, f)]
        tokens = Tokens.of([x[3] for _, x in more])
        for k in np.flatnonzero(np.any([f.accepts(tokens) for f in formats], 0)).tolist():
            spans[more[k][0]].append(more[k][1][:3])
    return [sorted(row) for row in spans]


def learn_formats(docs: DataFrame, sample: int = 300) -> list[Format]:
    """What tells each kind of secret, learned from one scan of all whole texts.

    The scan gives the values that the patterns find and counts neighbouring
    character classes in all other tokens. About ``sample`` distinct values of a
    kind, chosen by their hash, train its automaton; every fourth is held out.
    A token must be likelier as a credential by the odds against one in this
    corpus, and by half of what nearly all held-out values reach a character.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = [t or "" for t in block["text"].to_pylist()]
            found = [pattern_spans(t) for t in texts]
            tokens = Tokens.of([x[3] for t, f in zip(texts, found, strict=True) for x in candidate_spans(t, f)])
            values = [(k, v) for f in found for _, k, _, v in f if len(v) >= SHORTEST]
            counts = tokens.ordinary_pairs()
            pairs = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k for k, _ in values] + [-1] * len(pairs), pa.int32()),
                    pa.array([v for _, v in values] + [str(p) for p in pairs]),
                    pa.array([1] * len(values) + counts[pairs].tolist(), pa.int64()),
                ],
                ["kind", "value", "n"],
            )

    seen = docs.select("text").mapInArrow(run, "kind int, value string, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    seen = seen.checkpoint()
    sizes = {r.kind: r for r in seen.groupBy("kind").agg(F.count("*").alias("values"), F.sum("n").alias("n")).collect()}
    pairs, formats = np.zeros((EDGE + 1) ** 2, np.int64), []
    for r in seen.where("kind = -1").collect():  # at most one row for each pair of classes
        pairs[int(r.value)] = r.n
    labelled = sum(r.n for kind, r in sizes.items() if kind >= 0)
    tokens = int(pairs.reshape(EDGE + 1, -1)[EDGE].sum())
    evidence = max(EVIDENCE, math.log2((tokens + 1) / (labelled + 1)))
    for kind in sorted(k for k in sizes if k >= 0):
        chosen = seen.where(F.col("kind") == kind)
        if sizes[kind].values > sample:
            chosen = chosen.where(F.pmod(F.xxhash64("value"), F.lit(sizes[kind].values)) < sample)
        examples = sorted(r.value for r in chosen.select("value").collect())
        if examples:
            training = [x for i, x in enumerate(examples) if i % 4 != 3]
            learned = Format.learned(training, pairs, evidence)
            held_out = Tokens.of(examples[3::4] or examples)
            each = np.sort(learned.scores(held_out) / np.diff(held_out.bounds))
            learned.least = each[len(each) // 20] / 2
            formats.append(learned)
    return formats


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end) of the secrets in every whole text.

    Positions count code points; kinds are places in ``KINDS``, the last for
    tokens that some learned format accepts. A NULL or empty text has no spans;
    repeated rows are kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    formats = learn_formats(docs)
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = secret_spans([t or "" for t in block["text"].to_pylist()], formats)
            packed = pa.array([[{"start": s, "kind": k, "end": e} for s, k, e in row] for row in rows], span)
            yield pa.RecordBatch.from_arrays([block["doc_id"], packed], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<start: long, kind: int, end: long>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """All rows of ``docs`` with every secret in ``text`` replaced by ``mark``.

    Secrets are those of ``scan_secrets``; ``n_chars``, where there is such a
    column, follows the new text. Texts without secrets, NULLs included, and
    all other columns stay as they are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    formats = learn_formats(docs)

    def clean(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
        out, at = [], 0
        for start, _, end in spans:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join(out) + text[at:] if spans else text

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = block["text"].to_pylist()
            texts = [clean(t, spans) for t, spans in zip(texts, secret_spans([t or "" for t in texts], formats), strict=True)]
            at = block.schema.get_field_index("text")
            yield block.set_column(at, block.schema.field(at), pa.array(texts, block.schema.field(at).type))

    clean_docs = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        size = F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
        clean_docs = clean_docs.withColumn("n_chars", size)
    return clean_docs


def _joined(spans):
    """kind:start:end of each span, joined by commas."""
    parts = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"]))
    return F.concat_ws(",", parts)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
    )
