"""Sampled segmentation of text into SentencePiece pieces, and lossless decoding.

All ways to cut a word into pieces form a lattice. A forward pass sums the
probability of every prefix over all its segmentations; a backward pass then
draws one segmentation, piece by piece from the end, with exactly its
probability. The draws depend on the row's key and the place in the text only,
so a rerun, on any number of tasks, gives the same pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import POWERS, blocks, mix, texts
from feedkeeper.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"

# Longer runs without a space are cut here, which bounds the lattice and its probabilities.
LONGEST_RUN = 64

BLOCK_BYTES = 2 << 20

# Probability of a character that only byte pieces can write.
BYTES_CHANCE = 1e-7


@dataclass
class Pieces:
    """A vocabulary as a trie over character classes (a double array), with piece probabilities."""

    classes: np.ndarray  # by code point; 0: in no piece
    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray  # by trie node; -1: no piece ends here
    chance: np.ndarray  # by piece; the entry after the last is for byte pieces, the one after it 0
    text: list[bytes]
    first_byte: int
    longest: int = field(default=1)


def load_pieces(path: str, sharpness: float = 1.0) -> Pieces:
    """The vocabulary in a SentencePiece model file.

    Merge-based vocabularies rank their pieces and give no probabilities. A piece of
    rank r gets 1 / (r + 10), Zipf's law, to the power ``sharpness``: higher
    values draw the likeliest segmentation more often.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = len(model)
    first_byte = next(i for i in range(size) if model.is_byte(i))
    names = [model.id_to_piece(i) for i in range(size)]
    text = [names[i].replace(SPACE, " ").encode() for i in range(size)]
    for i in range(256):
        text[first_byte + i] = bytes([i])
    usable = {
        names[i].replace(SPACE, " "): i
        for i in range(size)
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or SPACE in names[i][1:])
    }
    letters = sorted({c for name in usable for c in name})
    classes = np.zeros(0x110000, dtype=np.int32)
    classes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)

    tree: dict = {}
    for name, i in usable.items():
        node = tree
        for c in name:
            node = node.setdefault(int(classes[ord(c)]), {})
        node[0] = i
    room = 1 << 20
    base, parent, piece = np.zeros(room, np.int32), np.full(room, -1, np.int32), np.full(room, -1, np.int32)
    free, lowest = np.ones(room, dtype=bool), 1
    waiting = [(0, tree)]
    while waiting:
        at, node = waiting.pop()
        piece[at] = node.get(0, -1)
        below = sorted(c for c in node if c)
        if not below:
            continue
        # The first place where all classes that may follow find a free slot.
        lowest += int(free[lowest:].argmax())
        start, fits = max(1, lowest - below[0]), np.zeros(0, dtype=bool)
        while not fits.any():
            start += len(fits)
            fits = np.logical_and.reduce([free[start + c : start + c + 4096] for c in below])
        start += int(fits.argmax())
        base[at] = start
        for c in below:
            free[start + c] = False
            parent[start + c] = at
            waiting.append((start + c, node[c]))
    rank = np.array([max(0.0, -model.get_score(i)) for i in range(size)])
    chance = np.concatenate(((1 / (rank + 10)) ** sharpness, [BYTES_CHANCE**sharpness, 0.0]))
    return Pieces(classes, base, parent, piece, chance, text, first_byte, max(map(len, usable)))


def _draws(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number in (0, 1] for each key and place."""
    return ((mix(keys + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) + np.uint64(1)) / 2**53


def _byte_ids(points: np.ndarray, sizes: np.ndarray, first_byte: int) -> np.ndarray:
    """Byte pieces of each code point, one after the other, by the rules of UTF-8."""
    of = np.repeat(np.arange(len(points)), sizes)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    bits = points[of].astype(np.int64) >> (6 * (sizes[of] - 1 - nth))
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[sizes[of]]
    return first_byte + np.where(nth == 0, lead | bits, 0x80 | (bits & 0x3F))


def _distinct(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of characters, the number of its kind; and for each kind, a run that has it."""
    up, down = POWERS.upto(len(points))
    codes = mix(points.astype(np.uint64) + np.uint64(1))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(codes * up[: len(points)], dtype=np.uint64)))
    kinds, known = pd.factorize((sums[ends] - sums[starts]) * down[starts])
    first = np.empty(len(known), dtype=np.int64)
    first[kinds[::-1]] = np.arange(len(kinds))[::-1]
    return kinds, first


def encode(pieces: Pieces, rows: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all rows in turn, and where each row starts among them (plus the end)."""
    marked = [" " + t if t else "" for t in rows]
    points = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32)
    n, bounds = len(points), np.concatenate(([0], np.cumsum([len(t) for t in marked], dtype=np.int64)))
    if not n:
        return np.zeros(0, dtype=np.int32), bounds

    # Runs: from a space, or the row's start, up to the next one.
    start = points == 32
    start[bounds[:-1][np.diff(bounds) > 0]] = True
    run_starts = np.flatnonzero(start)
    long = np.arange(n) - np.repeat(run_starts, np.diff(np.append(run_starts, n)))
    run_starts = np.flatnonzero(long % LONGEST_RUN == 0)
    run_ends = np.append(run_starts[1:], n)

    # Each different run has its lattice built once. offset: characters of the run before this one.
    same, first = _distinct(points, run_starts, run_ends)
    sizes = (run_ends - run_starts)[first]
    ends = np.cumsum(sizes)
    offset = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    left = np.repeat(sizes, sizes) - offset
    classes = pieces.classes[points[np.repeat(run_starts[first], sizes) + offset]]

    # ending[i, k - 1]: the piece of k characters that ends with character i.
    by_bytes, none = len(pieces.text), len(pieces.text) + 1
    ending = np.full((len(offset), pieces.longest), none, dtype=np.uint16 if none < 1 << 16 else np.int32)
    at, node = np.arange(len(offset)), np.zeros(len(offset), dtype=np.int32)
    for k in range(pieces.longest):
        after = pieces.base[node] + classes[at + k]
        down = (pieces.parent[after] == node) & (classes[at + k] > 0)
        at, node = at[down], after[down]
        found = pieces.piece[node]
        known = found >= 0
        ending[at[known] + k, k] = found[known]
        more = left[at] > k + 1
        at, node = at[more], node[more]
        if not len(at):
            break
    ending[ending[:, 0] == none, 0] = by_bytes

    # total[i + 1]: summed probability of all segmentations up to character i, within its run.
    total = np.zeros(len(offset) + 1)
    by_offset = np.argsort(offset.astype(np.uint8), kind="stable")
    steps = np.searchsorted(offset[by_offset], np.arange(LONGEST_RUN + 1))
    for step in range(LONGEST_RUN):
        here = by_offset[steps[step] : steps[step + 1]]
        if not len(here):
            break
        value = np.zeros(len(here))
        for k in range(min(step + 1, pieces.longest)):
            before = total[here - k] if k < step else 1.0
            value += before * pieces.chance[ending[here, k]]
        total[here + 1] = value

    # The pieces that can end at each character, with their summed share of its probability.
    ending = ending.ravel()
    found = np.flatnonzero(ending != none)
    end, size = np.divmod(found, pieces.longest)
    ids = ending[found].astype(np.int32)
    share = np.where(offset[end] == size, 1.0, total[end - size]) * pieces.chance[ids] / total[end + 1]
    from_piece = np.searchsorted(end, np.arange(len(offset) + 1))
    upto = np.cumsum(share) - end
    upto[from_piece[1:] - 1] = 2.0

    # now: the last character without a piece, of each run's lattice; place: the same character in the texts.
    chosen = np.full(n, none, dtype=np.int32)
    now, place = ends[same] - 1, run_ends - 1
    row = np.searchsorted(bounds, run_starts, side="right") - 1
    key, begin = keys[row], bounds[row]
    while len(now):
        draw, piece = _draws(key, place - begin), from_piece[now]
        later = np.flatnonzero(draw > upto[piece])
        while len(later):
            piece[later] += 1
            later = later[draw[later] > upto[piece[later]]]
        chosen[place] = ids[piece]
        step = size[piece] + 1
        more = np.flatnonzero(offset[now] >= step)
        step = step[more]
        now, place, key, begin = now[more] - step, place[more] - step, key[more], begin[more]

    last = np.flatnonzero(chosen != none)
    ids, spelled = chosen[last], chosen[last] == by_bytes
    counts = np.ones(len(ids), dtype=np.int64)
    odd = points[last[spelled]]
    counts[spelled] = 1 + (odd > 0x7F).astype(np.int64) + (odd > 0x7FF) + (odd > 0xFFFF)
    out = np.repeat(ids, counts)
    out[np.repeat(spelled, counts)] = _byte_ids(odd, counts[spelled], pieces.first_byte)
    places = np.concatenate(([0], np.cumsum(counts)))
    return out.astype(np.int32), places[np.searchsorted(last, bounds)]


def decode(pieces: Pieces, ids: Iterable[int]) -> str:
    """The text that was encoded to ``ids``."""
    return b"".join(map(pieces.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _restored(pieces: Pieces, rows: list[str], ids: list[int], bounds: list[int]) -> list[bool]:
    """Whether each row's ids decode to it; rows are only told apart when their whole block doesn't."""
    if b"".join(map(pieces.text.__getitem__, ids)) == "".join(" " + t if t else "" for t in rows).encode():
        return [True] * len(rows)
    return [decode(pieces, ids[a:b]) == t for t, a, b in zip(rows, bounds, bounds[1:])]


def encode_documents(docs: DataFrame, pieces: Pieces, seed: int = 0) -> DataFrame:
    """``doc_id``, the sampled piece ``ids``, their number and whether they decode to the whole text.

    Draws are seeded by ``doc_id`` and ``seed``. Null and empty texts have no
    pieces. Rows equal in id and text get the same pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=BLOCK_BYTES):
            rows = texts(batch)
            ids, places = encode(shared.value, rows, batch.column("key").to_numpy().view(np.uint64))
            same = _restored(shared.value, rows, ids.tolist(), places.tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(ids)),
                    pa.array(np.diff(places), pa.int64()),
                    pa.array(same),
                ],
                names=["doc_id", "ids", "n_ids", "lossless"],
            )

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, n_ids long, lossless boolean")


def public_pieces(folder: str | None = None) -> Pieces:
    """The piece vocabulary in ``folder``, by default the one the environment names in TOKENIZER_DIR."""
    return load_pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """A sampled, reversible segmentation of every document."""
    return encode_documents(read_table(spark, root, "documents"), public_pieces())
