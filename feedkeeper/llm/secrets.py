"""Secrets in text: exact formats, and a small character network for the rest.

Assignments to secret names, access keys and long hex strings are found by their
format. Every other long token with a digit is a candidate too. A convolutional
network reads its characters and those around it and gives the probability that
it is a secret; a threshold that keeps the recall asked for decides.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import blocks, stored, texts
from feedkeeper.llm.calibration import logistic_curve, recall_threshold
from feedkeeper.llm.spans import Cover, Span, apart, digest, redacted, written
from feedkeeper.tables import read_table

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = ("passw", "secret", "token", "apikey", "api_key")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{6,}+(?![0-9+/_=-])")
SIGNS = re.compile(r"[+/_=-]+")
PART = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,}")
PLAIN = re.compile(r"[0-9]*|(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}")

KINDS = ("assign", "access", "hex")
LEARNED = "learned"

# Characters of context before and of the token (with what follows it) that the network reads.
BEFORE, AFTER = 24, 56
# Windows over a longer token start this far apart; the last one reads at least so much of what follows the token.
STEP, FOLLOWING = AFTER // 2, 16
WIDTH, FILTERS, EMBEDDED = 5, 24, 8

# Findings that one task trains on, about, and how many it reads in all its passes.
PART_FINDINGS = 30_000
TRAINED_ON = 120_000
# How much more than usual a finding of a rare label may count.
MOST_WEIGHT = 16.0
# Scores are counted in steps of 1 / GRID up to GRID_END on both sides.
GRID, GRID_END = 256, 30


def known_secrets(text: str) -> list[Span]:
    """Secrets with a known format, by start and then kind. Each kind's findings don't overlap."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every long token that holds a digit."""
    if not DIGIT.search(text):
        return []
    return [m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(m[0])]


def plain(token: str) -> bool:
    """Whether a token is only words and numbers with signs between them, as in names, paths and dates."""
    return all(map(PLAIN.fullmatch, SIGNS.split(token)))


def _window(text: str, start: int, end: int) -> tuple[str, int]:
    """The characters the network reads, and how many of them belong to the token."""
    before = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0")
    return before + text[start : start + AFTER].ljust(AFTER, "\0"), min(end - start, AFTER)


def _windows(text: str, start: int, end: int) -> list[tuple[str, int]]:
    """Overlapping windows that together show the network the whole token and what follows it.

    In a token longer than a window, each long part between signs, such as a key at a
    path's end, is also read alone, without what stands before it.
    """
    last = max(start + 1, end + FOLLOWING - AFTER + STEP)
    found = [_window(text, at, end) for at in range(start, last, STEP)]
    if end - start > AFTER:
        parts = (_window(text, *m.span()) for m in PART.finditer(text, start, end))
        found += [("\0" * BEFORE + window[BEFORE:], n) for window, n in parts]
    return found


def _inputs(windows: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes (0 for any outside ASCII) and which of them are the token's."""
    codes = np.frombuffer("".join(w for w, _ in windows).encode("utf-32-le"), dtype=np.uint32)
    codes = np.where(codes < 128, codes, 0).astype(np.int64).reshape(len(windows), BEFORE + AFTER)
    place = np.arange(BEFORE + AFTER)
    length = np.array([n for _, n in windows])[:, None]
    return codes, ((place >= BEFORE) & (place < BEFORE + length)).astype(np.float32)


@dataclass
class SecretNetwork:
    """Embedding, convolution with a maximum over all places, one output; then its calibration."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 1.0

    def _pooled(self, codes: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        read = np.concatenate((self.embedding[codes], own[:, :, None]), axis=2)
        seen = np.lib.stride_tricks.sliding_window_view(read, WIDTH, axis=1)
        seen = seen.reshape(len(codes), codes.shape[1] - WIDTH + 1, -1)
        answers = seen @ self.filters + self.bias
        best = answers.argmax(axis=1)
        return np.maximum(np.take_along_axis(answers, best[:, None], axis=1)[:, 0], 0), best, seen

    def raw(self, windows: list[tuple[str, int]]) -> np.ndarray:
        scores = [np.zeros(0)]
        for k in range(0, len(windows), 512):
            pooled, _, _ = self._pooled(*_inputs(windows[k : k + 512]))
            scores.append(pooled @ self.output[:-1] + self.output[-1])
        return np.concatenate(scores)

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.output]

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -30, 30)))

    def chance(self, windows: list[tuple[str, int]]) -> np.ndarray:
        return self.calibrated(self.raw(windows))

    def step(self, codes: np.ndarray, own: np.ndarray, y: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """Gradients of the log loss, one for each of the four weight arrays; ``counts`` weighs the findings."""
        pooled, best, seen = self._pooled(codes, own)
        chance = 1 / (1 + np.exp(-np.clip(pooled @ self.output[:-1] + self.output[-1], -30, 30)))
        error = counts * (chance - y) / len(y)
        back = error[:, None] * self.output[:-1] * (pooled > 0)
        rows = np.arange(len(y))[:, None]
        picked = seen[rows, best]  # what each filter saw where it answered most
        to_read = (back[:, :, None] * self.filters.T).reshape(len(y), FILTERS, EMBEDDED + 1, WIDTH)[:, :, :-1]
        embedding = np.zeros_like(self.embedding)
        for k in range(WIDTH):
            np.add.at(embedding, codes[rows, best + k], to_read[..., k])
        return [
            embedding,
            np.einsum("nf,nfd->df", back, picked),
            back.sum(axis=0),
            np.append(error @ pooled, error.sum()),
        ]


def untrained() -> SecretNetwork:
    """A network with its first, random weights, which flags nothing."""
    draw = np.random.default_rng(11)
    return SecretNetwork(
        draw.normal(0, 0.3, (128, EMBEDDED)).astype(np.float32),
        draw.normal(0, 0.2, ((EMBEDDED + 1) * WIDTH, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, dtype=np.float32),
        draw.normal(0, 0.2, FILTERS + 1).astype(np.float32),
    )


def train(network: SecretNetwork, findings: list[tuple[str, int, int]], weight: dict[int, float], passes: int) -> None:
    """Improve the network on labelled findings: window text, characters of the token, and 1 for a secret.

    ``weight`` says how much a finding of each label counts.
    """
    codes, own = _inputs([(w, n) for w, n, _ in findings])
    y = np.array([label for _, _, label in findings], dtype=np.float32)
    counts = np.array([weight[label] for _, _, label in findings], dtype=np.float32)
    weights = network.weights()
    speed = [np.zeros_like(w) for w in weights]
    size = [np.zeros_like(w) for w in weights]
    draw, count = np.random.default_rng(11), 0
    for _ in range(passes):
        for rows in np.array_split(draw.permutation(len(y)), max(1, len(y) // 64)):
            count += 1
            for w, g, m, v in zip(weights, network.step(codes[rows], own[rows], y[rows], counts[rows]), speed, size):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9**count)) / (np.sqrt(v / (1 - 0.999**count)) + 1e-8)


def _labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        out: list[tuple[str, int, int]] = []
        for text in texts(batch):
            secrets = known_secrets(text)
            values = []
            for s in secrets:
                m = ASSIGN.match(text, s.start) if s.kind == "assign" else None
                values.append(m.span(2) if m else (s.start, s.end))
            for start, end in values:
                if end - start >= 16 and DIGIT.search(text, start, end):
                    for window, n in _windows(text, start, end):
                        # Half of the secrets hide their context, so the network also learns the token itself.
                        hidden = "\0" * BEFORE + window[BEFORE:]
                        out.append((hidden if len(out) % 2 else window, n, 1))
            cover = Cover(len(text), secrets)
            for start, end in candidates(text):
                if plain(text[start:end]) and cover.free(start, end):
                    out += [(window, n, 0) for window, n in _windows(text, start, end)]
            word = WORD.search(text)
            if word:
                out.append((*_window(text, *word.span()), 0))
        window, n, label = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(window, pa.string()), pa.array(n, pa.int32()), pa.array(label, pa.int32())],
            names=["window", "n", "label"],
        )


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Findings to train on (``window``, ``n``, ``label``), from all texts.

    Tokens in a known format are secrets; ordinary words, numbers and plain
    identifiers are not. Other tokens may be either, so none is learned from.
    """
    return docs.select("text").mapInArrow(_labelled, "window string, n int, label int")


def _trained(findings: DataFrame, parts: int, network: SecretNetwork, weight: dict[int, float], passes: int) -> SecretNetwork:
    """The mean of the networks that tasks train from ``network``, each on its part of the findings."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [f for batch in batches for f in zip(*(batch.column(c).to_pylist() for c in ("window", "n", "label")))]
        if own:
            learner = pickle.loads(pickle.dumps(network))
            train(learner, own, weight, passes)
            yield pa.RecordBatch.from_arrays([pa.array([len(own)]), pa.array([pickle.dumps(learner.weights())])], names=["n", "weights"])

    # A part's order is fixed, so the same findings give the same network.
    spread = findings.repartition(parts, "draw").sortWithinPartitions("draw", "window", "n", "label")
    learned = [(r["n"], pickle.loads(r["weights"])) for r in spread.mapInArrow(run, "n long, weights binary").collect()]
    total = sum(n for n, _ in learned)
    return SecretNetwork(*(sum(w * np.float32(n / total) for (n, _), w in zip(learned, same)) for same in zip(*(w for _, w in learned))))


def _scored(findings: DataFrame, network: SecretNetwork) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Raw scores, rounded down to a fine grid, with their label and how many findings have both."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = network.raw(list(zip(batch.column("window").to_pylist(), batch.column("n").to_pylist())))
            grid = np.floor(np.clip(raw, -GRID_END, GRID_END) * GRID).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(grid), batch.column("label")], names=["grid", "label"])

    rows = findings.mapInArrow(run, "grid long, label int").groupBy("grid", "label").count().collect()
    grid, label, times = np.array(sorted(map(tuple, rows)), dtype=np.int64).T
    return grid / GRID, label, times


def fit(findings: DataFrame, recall: float = 0.95) -> SecretNetwork:
    """A network trained on all different findings.

    Tasks train on a part each and their weights are averaged after every pass. Every fourth finding is
    kept back, to fit the probabilities and to choose the highest threshold that finds ``recall`` of the secrets.
    Without findings of both labels the network flags nothing.
    """
    columns = ["window", "n", "label"]
    every = stored(findings.select(*columns).distinct().withColumn("draw", F.xxhash64(*columns)), "findings")
    back = F.pmod("draw", F.lit(4)) == 3
    sizes = {r["label"]: (r["n"], r["held"]) for r in every.groupBy("label").agg(F.count("*").alias("n"), F.count_if(back).alias("held")).collect()}
    if len(sizes) < 2:
        return untrained()
    apart = all(0 < held < n for n, held in sizes.values())
    learn, held = (every.where(~back), every.where(back)) if apart else (every, every)
    counts = {label: n - held if apart else n for label, (n, held) in sizes.items()}
    total = sum(counts.values())
    # Secrets are rare: both labels count alike, as far as that doesn't hang on a few findings.
    weight = {label: min(MOST_WEIGHT, total / (2 * n)) for label, n in counts.items()}
    parts = -(-total // PART_FINDINGS)
    passes = min(15, -(-TRAINED_ON * parts // total))
    network = untrained()
    for _ in range(passes if parts > 1 else 1):
        network = _trained(learn, parts, network, weight, 1 if parts > 1 else passes)
    raw, label, times = _scored(held, network)
    network.slope, network.offset = logistic_curve(raw, label, times)
    chance = network.calibrated(raw)
    network.threshold = recall_threshold(chance, label, recall, times)
    return network


def find(text: str, network: SecretNetwork) -> tuple[list[Span], list[Span]]:
    """Secrets of known format, and those the network adds."""
    known = known_secrets(text)
    places = candidates(text)
    if not places:
        return known, []
    windows = [_windows(text, *p) for p in places]
    first = np.cumsum([0, *map(len, windows[:-1])])
    chance = np.maximum.reduceat(network.chance([w for own in windows for w in own]), first)
    learned = [Span(LEARNED, *p) for p, c in zip(places, chance.tolist()) if c >= network.threshold]
    return known, apart(learned, known)


def scan(docs: DataFrame, network: SecretNetwork) -> DataFrame:
    """Findings in each whole text, and the text with them replaced.

    Rows: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (digest of the known formats' spans), ``spans`` (all, the network's too) and
    ``clean_text``. Null counts as empty text, but ``clean_text`` stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = [(t or "", t, *find(t or "", shared.value)) for t in batch.column("text").to_pylist()]
            counts = [[sum(s.kind == kind for s in known) for _, _, known, _ in rows] for kind in KINDS]
            both = [sorted(known + more, key=lambda s: (s.start, (*KINDS, LEARNED).index(s.kind))) for _, _, known, more in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(c, pa.int64()) for c in counts),
                    pa.array([digest(known) for _, _, known, _ in rows], pa.string()),
                    pa.array([written(b) for b in both], pa.string()),
                    pa.array([redacted(t, b) if b else own for (t, own, _, _), b in zip(rows, both)], pa.string()),
                ],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "clean_text"],
            )

    rows = docs.select("doc_id", "text")
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(run, f"doc_id {kind}, {counts}, base_sha256 string, spans string, clean_text string")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with a network trained on findings from all of them."""
    docs = read_table(spark, root, "documents")
    return scan(docs, fit(labelled_findings(docs))).drop("clean_text")
