"""Remove every byte that belongs to a 100-byte string found earlier in the corpus, by suffix arrays.

One suffix array of a whole corpus fits nowhere, so strings that may be equal are brought together first.  Each
100-byte string is known by its anchor, the 16 bytes in it with the lowest hash; neighbouring strings mostly share one and
travel as one stretch of text.  Only stretches whose anchor stands in two or more places are cut out, and those of one
anchor meet in one task.  There a suffix array of the stretches puts equal strings side by side:

* places whose byte run is smaller than the run after it are sorted directly;
* all others follow by scanning the buckets of first bytes in order, as each stands where the place after it stood;
* neighbours with 100 or more bytes in common are equal, and the earliest of them stays.

Anchors with very many strings, as in a passage that a third of all texts share, would be too much for one task.  Their strings
are grouped by a 128-bit hash instead, and each task sends one row for each distinct string.

The order is that of ids, then of places in the text.  A null text is empty; a null id comes last.  Texts that share an id are
kept apart by a hash; rows that repeat both id and text count as one document and are cut alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import saved, text_of
from .runs import lowest, mixed, run_hashes

LENGTH, ANCHOR = 100, 16
CROWD = 1_000_000
BLOCK_BYTES = 1 << 21
_PLACE = np.uint64((1 << 23) - 1)
_BYTE = np.random.default_rng(23).integers(1, 2 ** 64, 256, np.uint64)


@dataclass
class Block:
    """Parts of texts laid end to end, with the row and the place in its text of each."""

    data: np.ndarray
    begins: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray
    inside: np.ndarray

    def owners(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and place in the text of each position."""
        part = np.searchsorted(self.begins, at, "right") - 1
        return self.rows[part], self.offsets[part] + at - self.begins[part]


def _block(parts: Sequence[tuple[int, int, bytes]]) -> Block:
    """Lay parts ``(row, place, bytes)`` end to end; ``inside`` marks the strings that lie in one part."""
    rows, offsets, texts = zip(*parts)
    sizes = np.array([len(t) for t in texts])
    begins, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(texts), np.uint8)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[begins] = 1
    edges[begins + sizes - LENGTH + 1] -= 1
    return Block(data, begins, np.array(rows), np.array(offsets), np.cumsum(edges, dtype=np.int8)[:len(data) - LENGTH + 1] > 0)


def _blocks(parts: Iterable[tuple[int, int, bytes]]) -> Iterator[Block]:
    """Blocks of at most 4 MB."""
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part[2])
        if size >= BLOCK_BYTES:
            yield _block(waiting)
            waiting, size = [], 0
    if waiting:
        yield _block(waiting)


def _whole_texts(texts: Iterable[str]) -> Iterator[tuple[int, int, bytes]]:
    for row, text in enumerate(texts):
        data = text.encode()
        for start in range(0, len(data) - LENGTH + 1, BLOCK_BYTES):
            yield row, start, data[start:start + BLOCK_BYTES + LENGTH - 1]


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring strings with one anchor: its hash, the text's key, where the first starts, and how many there are."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        for block in _blocks(_whole_texts(batch["text"])):
            runs = run_hashes(_BYTE[block.data], ANCHOR)
            # The place in the lower bits makes the first of equal runs the anchor.
            ranked = (runs & ~_PLACE) | np.arange(1, len(runs) + 1, dtype=np.uint64)
            anchor = np.where(block.inside, lowest(ranked, LENGTH - ANCHOR + 1) & _PLACE, 0).astype(np.int64)
            first = np.flatnonzero(np.diff(anchor, prepend=-1))
            n = np.diff(first, append=len(anchor))
            first, n = first[anchor[first] > 0], n[anchor[first] > 0]
            row, place = block.owners(first)
            yield pd.DataFrame({"anchor": runs[anchor[first] - 1].view(np.int64), "key": keys[row], "start": place, "n": n})


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the stretches that are not crowded."""
    def frame() -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["anchor", "no_id", "id", "key", "start", "bytes"])

    rows = []
    for batch in batches:
        for no_id, id_, key, text, found in batch[["no_id", "id", "key", "text", "found"]].itertuples(index=False, name=None):
            data = text.encode()
            rows += [(s["anchor"], no_id, id_, key, s["start"], data[s["start"]:s["start"] + s["n"] + LENGTH - 1])
                     for s in found if not s["crowded"]]
            if len(rows) >= 10_000:
                yield frame()
                rows = []
    if rows:
        yield frame()


def _crowded_parts(texts: Iterable[str], found: Iterable) -> Iterator[tuple[int, int, bytes]]:
    for row, (text, stretches) in enumerate(zip(texts, found)):
        data = text.encode()
        for s in sorted((s for s in stretches if s["crowded"]), key=lambda s: s["start"]):
            yield row, s["start"], data[s["start"]:s["start"] + s["n"] + LENGTH - 1]


def _crowded_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Two hashes of each string of a crowded anchor; of equal ones in a block only the first, as the texts come in order."""
    for batch in batches:
        for block in _blocks(_crowded_parts(batch["text"], batch["found"])):
            at, codes = np.flatnonzero(block.inside), _BYTE[block.data]
            hashes, first = np.unique(run_hashes(codes, LENGTH)[at], return_index=True)
            row, place = block.owners(at[first])
            yield pd.DataFrame({"hash": hashes.view(np.int64), "check": run_hashes(mixed(codes + np.uint64(1)), LENGTH)[at[first]].view(np.int64),
                                **{c: batch[c].to_numpy()[row] for c in ("no_id", "id", "key")}, "start": place})


def suffix_order(data: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The places marked in ``wanted``, sorted by the bytes that follow each; the first 100 bytes count at least.

    Two stages: places smaller than their successor are sorted directly, the others are induced from their successors.
    """
    text = np.concatenate((data, np.array([0, 255], np.uint8), np.zeros(LENGTH, np.uint8)))
    need = np.zeros(len(text), bool)
    need[:len(wanted)] = wanted
    # Of equal bytes in a row, the first different one decides.
    changes = np.flatnonzero(text[1:] != text[:-1])
    decides = changes[np.minimum(np.searchsorted(changes, np.arange(len(text))), len(changes) - 1)]
    direct = text[decides] < text[decides + 1]
    # What is induced needs its successors, up to one that is sorted directly.
    chain = np.flatnonzero(need & ~direct)
    while len(chain):
        chain = chain + 1
        chain = chain[~need[chain]]
        need[chain] = True
        chain = chain[~direct[chain]]

    at = np.flatnonzero(need & direct)
    runs = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[at]
    at = at[np.argsort(np.ascontiguousarray(runs).view(f"S{LENGTH}").ravel())]
    ends = np.searchsorted(text[at], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    need &= ~direct
    order = []
    for byte in range(256):
        bucket, last = [], np.concatenate([at[:0], *induced[byte]])
        while len(last):
            bucket.append(last)
            last = last[need[last - 1] & (text[last - 1] == byte)] - 1
        bucket = np.concatenate([at[:0], *bucket, at[ends[byte]:ends[byte + 1]]])
        order.append(bucket)
        before = bucket[need[bucket - 1] & (text[bucket - 1] > byte)] - 1
        before = before[np.argsort(text[before], kind="stable")]
        heads, first = np.unique(text[before], return_index=True)
        for head, places in zip(heads, np.split(before, first[1:])):
            induced[head].append(places)
    order = np.concatenate(order)
    return order[order < len(wanted)][wanted[order[order < len(wanted)]]]


def _like_the_one_before(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each place but the first has 100 or more bytes in common with its neighbour in the order."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    eight = np.ascontiguousarray(eight).view(np.uint64).ravel()
    same = np.arange(1, len(order))
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        same = same[eight[order[same] + offset] == eight[order[same - 1] + offset]]
    found = np.zeros(len(order), bool)
    found[same] = True
    return found


def first_places(block: Block) -> np.ndarray:
    """Of each distinct string in a block, the first place."""
    order = suffix_order(block.data, block.inside)
    return np.minimum.reduceat(order, np.flatnonzero(~_like_the_one_before(block.data, order)))


def _first_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches ``key, start, n`` of strings that are the first of their kind; rows come sorted by anchor, then in order."""
    def found(rows: pd.DataFrame) -> pd.DataFrame:
        # Of equal stretches only the first can hold a first string.
        rows = rows.drop_duplicates("bytes")
        block = _block(list(zip(range(len(rows)), rows["start"], rows["bytes"])))
        at = np.sort(first_places(block))
        row, place = block.owners(at)
        begin = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
        return pd.DataFrame({"key": rows["key"].to_numpy()[row[begin]], "start": place[begin], "n": np.diff(begin, append=len(at))})

    held = []
    for batch in batches:
        new = int(np.searchsorted(batch["anchor"].to_numpy(), batch["anchor"].iloc[-1]))
        if held and (new or held[-1]["anchor"].iloc[-1] != batch["anchor"].iloc[-1]):
            yield found(pd.concat([*held, batch[:new]]))
            held = []
        elif new:
            yield found(batch[:new])
        held.append(batch[new:])
    if held:
        yield found(pd.concat(held))


def _marked(size: int, starts: np.ndarray | None, n: np.ndarray | None) -> np.ndarray:
    edges = np.zeros(size + 1, np.int32)
    if starts is not None:
        np.add.at(edges, starts, 1)
        np.add.at(edges, np.add(starts, n), -1)
    return np.cumsum(edges)[:size] > 0


def _cut(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """Cut the strings of found stretches, except those that are the first of their kind."""
    for batch in columns:
        rows = []
        for text, starts, n, first_starts, first_n in zip(*batch):
            data = np.frombuffer(text.encode(), np.uint8)
            size, n_removed, n_spans = len(data), 0, 0
            if starts is not None:
                again = np.cumsum(_marked(size, starts, n) & ~_marked(size, first_starts, first_n))
                again[LENGTH:] -= again[:-LENGTH].copy()
                gone = again > 0
                n_removed, n_spans = gone.sum(), (np.diff(gone.astype(np.int8), prepend=0) == 1).sum()
                data = data[~gone]
            rows.append((size, n_removed, n_spans, data.tobytes()))
        yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_earlier_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the bytes left).

    Bytes may be cut in the middle of a character.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    kind = texts.schema["doc_id"].dataType
    stretches = texts.select("key", "text").mapInPandas(_stretches, "anchor long, key long, start int, n int")
    repeated = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("places"), F.sum("n").alias("strings")) \
        .filter("places > 1").select("anchor", (F.col("strings") > CROWD).alias("crowded"))
    found = saved(stretches.join(repeated, "anchor").groupBy("key")
                  .agg(F.collect_set(F.struct("anchor", "start", "n", "crowded")).alias("found")), "earlier-stretches")
    held = texts.join(found, "key").select(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0).cast(kind)).alias("id"), "key", "text", "found")
    order = ["no_id", "id", "key", "start"]
    columns = f"no_id boolean, id {kind.simpleString()}, key long, start int"
    first = held.mapInPandas(_cut_out, f"anchor long, {columns}, bytes binary") \
        .repartition("anchor").sortWithinPartitions("anchor", *order).select("anchor", "key", "start", "bytes") \
        .mapInPandas(_first_strings, "key long, start int, n int")
    crowded = held.filter(F.exists("found", lambda s: s["crowded"])).sortWithinPartitions(*order[:3]) \
        .mapInPandas(_crowded_strings, f"hash long, check long, {columns}") \
        .groupBy("hash", "check").agg(F.min(F.struct(*order)).alias("first")).select("first.key", "first.start", F.lit(1).alias("n"))
    firsts = first.union(crowded).groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("first"))
    cut = F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    return texts.join(found, "key", "left").join(firsts, "key", "left") \
        .withColumn("cut", cut("text", "found.start", "found.n", "first.start", "first.n")).select("doc_id", "cut.*")
