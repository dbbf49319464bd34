"""Document fingerprints by one-permutation MinHash.

Every run of five words is hashed once.  The high bits of a hash name one of 128 bins, and each bin keeps its
smallest hash.  An empty bin borrows from a filled one, chosen by hashing the empty bin's number with each try
(optimal densification), so two texts borrow alike.  A fingerprint stores the low eight bits of every bin; the
chance that two different values agree in those bits is taken out of the likeness.

A text of one to four words is one run.  A text without words has the empty fingerprint, which is like another
empty one (1) and unlike all others (0).  A null text is empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import WHITE, let

BINS_LOG2, BITS, RUN = 7, 8, 5
BINS, PER_LONG = 1 << BINS_LOG2, 64 // BITS
TRIES = 12
_LOW = 64 - BINS_LOG2
_MARK = (1 << _LOW) - 1


def _runs(words: Column) -> Column:
    """The hashes of all runs of five words."""
    def run(hashes: Column) -> Column:
        ahead = F.transform(hashes, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, RUN)]))
        return F.slice(ahead, F.lit(1), F.greatest(F.size(hashes) - RUN + 1, F.lit(1)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), run)


def _smallest(runs: Column) -> Column:
    """The smallest hash of each bin, in the order of signed numbers; null for an empty bin."""
    # One marker, larger than all hashes of its bin, stands in each bin, so no bin is missing after the sort.
    markers = F.array(*[F.lit((b - BINS // 2) * (1 << _LOW) + _MARK) for b in range(BINS)])
    first = let(F.sort_array(F.concat(runs, markers)), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (F.shiftrightunsigned(x.bitwiseXOR(F.get(s, i - 1)), _LOW) != 0)))
    return F.transform(first, lambda x: F.when(x.bitwiseAND(F.lit(_MARK)) != _MARK, x))


def _densified(bins: Column) -> Column:
    def borrowed(b: Column) -> Column:
        tries = [F.get(bins, F.shiftrightunsigned(F.xxhash64(b, F.lit(t)), _LOW).cast("int")) for t in range(TRIES)]
        # After so many misses few bins are filled; take the one whose number hashes lowest with this bin's.
        last = F.array_min(F.transform(bins, lambda x, i: F.when(
            x.isNotNull(), F.struct(F.xxhash64(b, i), x.alias("x")))))["x"]
        return F.coalesce(*tries, last)

    return F.transform(bins, lambda x, b: F.coalesce(x, borrowed(b)))


def _packed(bins: Column) -> Column:
    def eight(j: Column) -> Column:
        low = [F.shiftleft(F.get(bins, j * PER_LONG + k).bitwiseAND(F.lit((1 << BITS) - 1)), BITS * k)
               for k in range(PER_LONG)]
        return reduce(Column.bitwiseOR, low)

    return F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), eight)


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text: an array of longs, empty for a text without words."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    made = let(trimmed, lambda t: F.when(t != "", let(
        let(_runs(F.split(t, WHITE)), _smallest), lambda bins: let(_densified(bins), _packed))))
    return F.coalesce(made, F.array().cast("array<bigint>"))


def fingerprint_hex(packed: Column) -> Column:
    """A packed fingerprint as lower-case hexadecimal text."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _folded(x: Column, bits: int) -> Column:
    """After folding by 4, 2 and 1, the lowest bit of a byte tells whether any of its bits was set."""
    return x.bitwiseOR(F.shiftrightunsigned(x, bits))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common word runs (Jaccard similarity) of two packed fingerprints, 0 to 1."""
    def equal_bytes(x: Column, y: Column) -> Column:
        return let(x.bitwiseXOR(y), lambda differ: let(_folded(_folded(differ, 4), 2), lambda some: F.lit(
            PER_LONG) - F.bit_count(_folded(some, 1).bitwiseAND(F.lit(0x0101010101010101)))))

    same = F.aggregate(F.zip_with(a, b, equal_bytes), F.lit(0), lambda total, n: total + n) / F.lit(float(BINS))
    chance = 1 / (1 << BITS)
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")) \
        .otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))
