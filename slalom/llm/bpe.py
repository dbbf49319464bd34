"""Byte-level BPE encoding and decoding with padded numpy matrices.

The distinct pieces of a block of texts are sorted into length buckets.  A bucket is a matrix with one piece
per row.  Each round, every row merges its leftmost pair of lowest rank, found through a hashed pair table;
each row then has one token less, so the matrix loses a column, and rows without a pair left drop out.

Encoded texts are little-endian unsigned 32-bit ids.  A null text is an empty text and has no ids.  Blocks hold a
bounded number of pieces, so one very long text is encoded in parts that end between pieces.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same pattern for texts of ASCII characters only, where the standard module is much faster.
ASCII_SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                         r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
BLOCK_PIECES = 1 << 17
MATRIX_CELLS = 1 << 18
# A row costs its length squared; above this length a heap is faster and gives the same merges.
LONGEST_ROW = 1024
NO_PAIR = np.iinfo(np.int32).max
# Distinct pieces whose ids a worker remembers from block to block.
REMEMBERED = 100_000
# Texts whose ids and bytes are held at once before they are handed on.
HANDED_ON = 1_000


class PairTable:
    """Rank of each mergeable pair of ids, in an open-addressing hash table that numpy searches."""

    def __init__(self, pairs: dict[int, int]):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        keys, ranks = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        at = self._slot(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            put = self.keys[at] == keys
            self.ranks[at[put]] = ranks[put]
            keys, ranks, at = keys[~put], ranks[~put], (at[~put] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; an id below 0 pairs with nothing."""
        keys = (left.astype(np.int64) << 32) | right
        at = self._slot(keys)
        there = self.keys[at]
        found = np.where(there == keys, self.ranks[at], NO_PAIR)
        again = np.flatnonzero((there != keys) & (there >= 0))
        while len(again):
            at.flat[again] = (at.flat[again] + 1) & ((1 << self.bits) - 1)
            there = self.keys[at.flat[again]]
            hit = there == keys.flat[again]
            found.flat[again[hit]] = self.ranks[at.flat[again[hit]]]
            again = again[~hit & (there >= 0)]
        found[(left < 0) | (right < 0)] = NO_PAIR
        return found


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length`` of all rows, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Codec:
    """Encoder and decoder of one rank file (lines of a base64 token and its rank)."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._forget()
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[token[:k]] << 32) | ranks[token[k:]]: rank for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        self.pairs = PairTable(pairs)
        self.pair_ranks = pairs
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids, self.known_starts, self.known_lengths = (np.zeros(0, kind) for kind in (np.int32, np.int64, np.int64))

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge a padded matrix; yields finished row numbers with their padded ids."""
        rows = np.arange(len(ids))
        ranks = self.pairs(ids[:, :-1], ids[:, 1:])
        while len(rows):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            open_ = lowest != NO_PAIR
            if not open_.all():
                yield rows[~open_], ids[~open_]
                rows, ids, ranks, best, lowest = (x[open_] for x in (rows, ids, ranks, best, lowest))
                if not len(rows):
                    return
            row, columns = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > best[:, None]), axis=1)
            ids[row, best] = lowest
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= best[:, None]), axis=1)
            for at, ok in ((best - 1, best > 0), (best, best < ids.shape[1] - 1)):
                r, c = row[ok], at[ok]
                ranks[r, c] = self.pairs(ids[r, c], ids[r, c + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece: a heap of pairs by rank, then place, over a linked list."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(rank, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1)
                if (rank := self.pair_ranks.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (rank := self.pair_ranks.get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(heap, (rank, a, ids[a], ids[b]))
        return np.array([x for x in ids if x >= 0], np.int32)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``ids, starts, lengths``: the ids of piece k are ``ids[starts[k]:starts[k] + lengths[k]]``."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data, begin = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes
        starts, lengths, parts, total = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64), [], 0

        def put(which: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
            nonlocal total
            starts[which], lengths[which] = total + np.cumsum(counts) - counts, counts
            parts.append(ids)
            total += len(ids)

        for k in np.flatnonzero(sizes > LONGEST_ROW):
            ids = self._merge_long(pieces[k])
            put(np.array([k]), np.array([len(ids)]), ids)
        width = 2
        while width <= LONGEST_ROW:
            bucket = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 2 else 0)))
            for at in range(0, len(bucket), max(1, MATRIX_CELLS // width)):
                which = bucket[at:at + max(1, MATRIX_CELLS // width)]
                inside = np.arange(width) < sizes[which][:, None]
                ids = np.full(inside.shape, -1, np.int32)
                ids[inside] = self.byte_ids[data[_spread(begin[which], sizes[which])]]
                for rows, done in self._merge_rows(ids):
                    put(which[rows], (done >= 0).sum(axis=1), done[done >= 0])
            width *= 2
        return np.concatenate(parts) if parts else np.zeros(0, np.int32), starts, lengths

    def _encode_block(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and each piece's number of ids."""
        codes, distinct = pd.factorize(np.array(pieces, dtype=object))
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [piece for piece in distinct if piece not in self.known]
        if new:
            ids, starts, lengths = self._encode_pieces([piece.encode() for piece in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.known_starts = np.concatenate((self.known_starts, starts + len(self.known_ids)))
            self.known_lengths = np.concatenate((self.known_lengths, lengths))
            self.known_ids = np.concatenate((self.known_ids, ids))
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[codes]
        return self.known_ids[_spread(self.known_starts[place], self.known_lengths[place])], self.known_lengths[place]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        waiting, counts = [], []

        def flush() -> Iterator[bytes]:
            if counts:
                ids, lengths = self._encode_block(waiting)
                ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
                data = ids.astype("<u4")
                yield from (data[a:b].tobytes() for a, b in zip(ends, ends[1:]))
                waiting.clear()
                counts.clear()

        for text in texts:
            text = text if isinstance(text, str) else ""
            split = ASCII_SPLIT if text.isascii() else SPLIT
            if len(text) > BLOCK_PIECES:
                yield from flush()
                pieces = (m.group() for m in split.finditer(text))
                yield b"".join(self._encode_block(block)[0].astype("<u4").tobytes()
                               for block in iter(lambda: list(islice(pieces, BLOCK_PIECES)), []))
                continue
            found = split.findall(text)
            waiting += found
            counts.append(len(found))
            if len(waiting) > BLOCK_PIECES:
                yield from flush()
        yield from flush()

    def decode(self, encoded: bytes) -> bytes:
        """The bytes of the ids; an id that the vocabulary lacks raises an IndexError."""
        ids = np.frombuffer(encoded, "<u4")
        return self.bytes[_spread(self.starts[ids], self.lengths[ids])].tobytes()


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """One codec for each worker process and rank file."""
    return Codec(rank_file)


def encode(text: Column, rank_file: bytes) -> Column:
    """Column of the ids of each text; ``rank_file`` holds the rank file's content."""
    @F.pandas_udf("binary")
    def encode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(codec(rank_file).encode(texts)), dtype=object)

    return encode_batches(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """Column of the bytes that the ids stand for; null for null."""
    @F.pandas_udf("binary")
    def decode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for encoded in batches:
            yield pd.Series([None if x is None else codec(rank_file).decode(x) for x in encoded], dtype=object)

    return decode_batches(ids)


def round_trip(text: Column, rank_file: bytes) -> Column:
    """Struct column ``ids, decoded``: the ids of each text and the bytes that these ids stand for.

    A column made by ``encode`` and then read by ``decode`` takes two Python processes for each task, with the codec's
    tables in both; here one process does both.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def code_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            encoded = codec(rank_file).encode(texts)
            while ids := list(islice(encoded, HANDED_ON)):
                yield pd.DataFrame({"ids": ids, "decoded": list(map(codec(rank_file).decode, ids))}, dtype=object)

    return code_batches(text)
