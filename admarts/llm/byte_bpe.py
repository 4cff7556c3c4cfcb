"""Byte-level BPE encoding and decoding with a public rank file.

A piece of text starts as single bytes.  BPE joins, again and again, the
leftmost of the neighbouring pairs with the lowest rank.  A segment tree over
the byte positions keeps that pair at its root: a join changes one live token
and its two neighbours, so three leaves, and only their ancestors are
recomputed.  The trees of many short pieces stand side by side in one array
and are worked on together; a long piece gets a tree of its own.
"""

from __future__ import annotations

import base64
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts.llm.arrow import add_columns, gather

# Contractions, words, numbers and other signs with a leading space, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_DOUBLE_SPACE = regex.compile(r"\p{White_Space}\p{White_Space}")
_NONE = np.int64(1) << 60
_WIDEST_SHARED = 256
_SHARED_LEAVES = 1 << 17
_KEPT_CHUNKS = 400_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: per line a base64 token and its id."""
    with open(path, "rb") as f:
        return f.read()


def vocabulary(ranks: bytes) -> dict[bytes, int]:
    """The id of every token of a rank file."""
    return {base64.b64decode(token): int(i) for token, i in (line.split() for line in ranks.splitlines() if line)}


class Decoder:
    """Turns ids back into the bytes they stand for."""

    def __init__(self, ids: dict[bytes, int]):
        names = sorted(ids, key=ids.get)
        self.sizes = np.zeros(max(ids.values()) + 1, np.int64)
        self.sizes[[ids[n] for n in names]] = [len(n) for n in names]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(names), np.uint8)

    def decode(self, tokens: np.ndarray, counts: np.ndarray) -> pa.Array:
        """One binary value for each run of ``counts`` ids."""
        sizes = self.sizes[tokens]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        data = gather(self.data, self.starts[tokens], sizes)
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


class Encoder:
    """Encodes texts; remembers the ids of the words it has met (a bounded number of them)."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ids = vocabulary(ranks)
        pairs = {}
        for token, i in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.pairs = pairs
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.split = regex.compile(pattern)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens = np.zeros(0, np.int32)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each pair's union, which is also its rank; a high number where it is no token."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pair_keys[at] == keys), self.pair_ids[at], _NONE >> 20)

    def merge_short(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces of at most ``width`` bytes (a power of two), all at once: their ids and each piece's number of ids."""
        n, rows = len(pieces), np.arange(len(pieces))
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        sizes = np.array([len(p) for p in pieces])
        place = np.arange(width)
        # One spare column stands for "no neighbour" on either side.
        token = np.full((n, width + 1), -1, np.int64)
        token[:, :width] = np.where(place < sizes[:, None], self.single[data], -1)
        after = np.tile(np.append(place + 1, width), (n, 1))
        before = np.tile(np.append(place - 1, width), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), _NONE)
        rank = self.joined(token[:, :-1], token[:, 1:])
        tree[:, width:] = np.where(rank < _NONE >> 20, rank * width + place, _NONE)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        while True:
            rows = rows[tree[rows, 1] < _NONE]
            if not len(rows):
                break
            best = tree[rows, 1]
            at, union = best % width, best // width
            gone = after[rows, at]
            behind = after[rows, gone]
            token[rows, at], token[rows, gone] = union, -1
            after[rows, at] = behind
            inner = behind < width
            before[rows[inner], behind[inner]] = at[inner]
            ahead = before[rows, at]
            self.set_leaf(tree, rows, gone, np.full(len(rows), _NONE), width)
            rank = self.joined(union, token[rows, behind])
            self.set_leaf(tree, rows, at, np.where(rank < _NONE >> 20, rank * width + at, _NONE), width)
            inner = ahead < width
            left, up = ahead[inner], rows[inner]
            rank = self.joined(token[up, left], union[inner])
            self.set_leaf(tree, up, left, np.where(rank < _NONE >> 20, rank * width + left, _NONE), width)
        live = token[:, :width] >= 0
        return token[:, :width][live], live.sum(axis=1)

    @staticmethod
    def set_leaf(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray, width: int) -> None:
        node = at + width
        tree[rows, node] = value
        while width > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width >>= 1

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Encode one piece of any length in n log n steps."""
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        token = [*self.single[np.frombuffer(piece, np.uint8)].tolist(), -1]
        after, before = [*range(1, n + 1), n], [n, *range(n - 1), n]
        none, pairs = int(_NONE), self.pairs

        def leaf(at: int, right: int) -> int:
            union = pairs.get(token[at] << 32 | token[right]) if right < n else None
            return none if union is None else union * width + at

        tree = [none] * (2 * width)
        tree[width : width + n] = [leaf(i, i + 1) for i in range(n)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            union, at = divmod(tree[1], width)
            gone = after[at]
            behind = after[gone]
            token[at], token[gone], after[at] = union, -1, behind
            if behind < n:
                before[behind] = at
            changed = [(gone, none), (at, leaf(at, behind))]
            if before[at] < n:
                changed.append((before[at], leaf(before[at], at)))
            for place, value in changed:
                node = place + width
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([t for t in token if t >= 0], np.int64)

    def store(self, tokens: np.ndarray, counts: np.ndarray) -> range:
        """Keep runs of ids; returns their numbers."""
        start = len(self.first)
        self.first = np.append(self.first, len(self.tokens) + np.cumsum(counts) - counts)
        self.count = np.append(self.count, counts)
        self.tokens = np.append(self.tokens, tokens.astype(np.int32))
        return range(start, len(self.first))

    def learn_pieces(self, pieces: list[str]) -> None:
        """Encode pieces not met before, grouped by the width of their trees."""
        groups: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            width = 1 if data in self.ids else max(8, 1 << (len(data) - 1).bit_length())
            names, group = groups.setdefault(width, ([], []))
            names.append(piece)
            group.append(data)
        for width, (names, group) in groups.items():
            if width == 1:
                coded = [(np.array([self.ids[p] for p in group]), np.ones(len(group), np.int64))]
            elif width <= _WIDEST_SHARED:
                step = _SHARED_LEAVES // width
                coded = [self.merge_short(group[i : i + step], width) for i in range(0, len(group), step)]
            else:
                coded = [(ids, np.array([len(ids)])) for ids in map(self.merge_long, group)]
            self.known.update(zip(map(self.chunk, names), self.store(*map(np.concatenate, zip(*coded)))))

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks not met before.  A chunk stands for a space and itself, or, after a space, for itself alone."""
        split = [[" " + c] if c.isalpha() else self.split.findall(c[1:] if c[:1] == " " else " " + c) for c in chunks]
        self.learn_pieces([p for p in {p for pieces in split for p in pieces} if self.chunk(p) not in self.known])
        rest = [(c, [self.known[self.chunk(x)] for x in p]) for c, p in zip(chunks, split) if len(p) != 1]
        if rest:
            which = np.array([i for _, p in rest for i in p], np.int64)
            sizes = np.append(0, np.cumsum(self.count[which]))[np.append(0, np.cumsum([len(p) for _, p in rest]))]
            tokens = gather(self.tokens, self.first[which], self.count[which])
            self.known.update(zip((c for c, _ in rest), self.store(tokens, np.diff(sizes))))

    @staticmethod
    def chunk(piece: str) -> str:
        """The chunk that stands for one piece of the split pattern."""
        return piece[1:] if piece[0] == " " and " " not in piece[1:] else " " + piece

    def chunks(self, text: str) -> list[str]:
        """Cut a text where no piece of the split pattern crosses; between single spaces that is every space."""
        if _DOUBLE_SPACE.search(text):
            return list(map(self.chunk, self.split.findall(text)))
        words = text.split(" ")
        words[0] = " " + words[0]
        return words

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        if len(self.known) > _KEPT_CHUNKS:
            self.forget()
        chunks: list[str] = []
        ends = []
        for text in texts:
            chunks += self.chunks(text)
            ends.append(len(chunks))
        new = set(chunks).difference(self.known)
        if new:
            self.learn(list(new))
        which = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        counts = self.count[which]
        totals = np.concatenate([[0], np.cumsum(counts)])[ends]
        return gather(self.tokens, self.first[which], counts), np.diff(totals, prepend=0)


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> Encoder:
    return Encoder(ranks, pattern)


def task_encoder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> Encoder:
    """An encoder with a memory of its own, which ends with the task; only the tables stay in the process."""
    encoder = copy(_encoder(ranks, pattern))
    encoder.forget()
    return encoder


@lru_cache(maxsize=2)
def _decoder(ranks: bytes) -> Decoder:
    return Decoder(vocabulary(ranks))


def encode_documents(
    df: DataFrame,
    ranks_path: str,
    text: str = "text",
    ids: str = "ids",
    pattern: str = SPLIT_PATTERN,
    decoded: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the token ids of every whole text; a NULL or empty text has none.

    ``decoded`` names a column for the bytes that the new ids stand for, so that
    a round trip needs one pass.  ``keep`` lists the columns carried along
    (default: all).  The rank file is read where the job starts and sent
    along; its size is fixed.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def prepare():
        encoder, decoder = task_encoder(ranks.value, pattern), _decoder(ranks.value)

        def encode(texts: pa.Array) -> list:
            tokens, counts = encoder.encode([t or "" for t in texts.to_pylist()])
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), tokens)
            return [lists] if decoded is None else [lists, decoder.decode(tokens, counts)]

        return encode

    fields = f"`{ids}` array<int>" + ("" if decoded is None else f", `{decoded}` binary")
    return add_columns(df, text, prepare, fields, keep)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for; NULL ids give no bytes."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(lists: pa.Array) -> pa.Array:
        lists = pa.array(lists.fill_null([])) if lists.null_count else lists
        counts = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)
        return _decoder(ranks.value).decode(lists.flatten().to_numpy(), counts)

    return df.withColumn(decoded, F.arrow_udf(decode, "binary")(F.col(ids)))
