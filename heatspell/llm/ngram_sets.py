"""Sets of word n-grams as sorted 64-bit hashes, and what a similarity join needs of them."""

from __future__ import annotations

import numpy as np

_U = np.uint64


def _constants(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=_U)


_BYTE_VALUES = _constants(1, 256)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = 32


class _Powers:
    """Powers of a number modulo 2**64, as many as the longest text so far needs."""

    def __init__(self, base: int) -> None:
        self._base, self._values = _U(base), np.ones(1, _U)

    def upto(self, count: int) -> np.ndarray:
        if len(self._values) < count:
            factors = np.full(max(count, 1 << 16), self._base, _U)
            factors[0] = 1
            self._values = np.multiply.accumulate(factors)
        return self._values[:count]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_BASE_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers under which near values become unrelated."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class RollingHash:
    """Hashes of any part of a text, as differences of one running polynomial over its bytes."""

    def __init__(self, text: bytes) -> None:
        data = np.frombuffer(text, np.uint8)
        self._running = np.zeros(len(data) + 1, _U)
        np.cumsum(_BYTE_VALUES[data] * _POWERS.upto(len(data)), out=self._running[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start up to its end."""
        return mix((self._running[ends] - self._running[starts]) * _INVERSES.upto(len(self._running))[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all substrings of a length, by start."""
        n = max(0, len(self._running) - length)
        return mix((self._running[length:] - self._running[:n]) * _INVERSES.upto(n))


def ngram_set(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word n-grams of a text.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    with fewer words has one n-gram, all of its words; one without words has
    none.  All n-grams are hashed at once, as differences of one running
    polynomial over the text with single spaces.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return np.empty(0, _U)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == _SPACE)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
    n = max(1, len(starts) - width + 1)
    return np.unique(RollingHash(joined).between(starts[:n], ends[-n:]))


#: Bits of a sketch: bit i is the parity of the number of elements in bucket i.
SKETCH_BITS = 1024


def odd_sketch(elements: np.ndarray) -> bytes:
    """A sketch whose differing bits never outnumber the elements in which two sets differ."""
    return np.packbits(np.bincount((elements & _U(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


#: Partitions per band; each gives three signatures.
PARTS = 20
_CELLS = 3
#: Elements that a partition holds at the top of its size band.
_PART_ELEMENTS = 5.25
#: A signature of fewer elements would bring together all texts that share one common phrase.
_LEAST_ELEMENTS = 2
_ROUND_KEYS = _constants(2, PARTS)
_PLACE_KEYS = _constants(3, PARTS * _CELLS)
_FACTORS = _constants(4, 2) | _U(1)


def _band_signatures(elements: np.ndarray, band: int) -> np.ndarray:
    parts = max(1, round(2.0 ** (band + 1) / _PART_ELEMENTS))
    if parts >= PARTS:
        # Elements are sorted, so the first partitions of the domain are a prefix.
        last = np.searchsorted(elements, _U(min(2**64 - 1, PARTS * 2**64 // parts)))
        found, offset = elements[:last], 0
        cell = ((found >> _U(32)) * _U(parts * _CELLS)) >> _U(32)
    else:
        rounds = -(-PARTS // parts)
        found = mix(elements[None, :] + _ROUND_KEYS[:rounds, None])
        offset = np.arange(rounds, dtype=_U)[:, None] * _U(parts * _CELLS)
        cell = ((((found >> _U(32)) * _U(parts * _CELLS)) >> _U(32)) + offset).ravel()
        found = found.ravel()
    inside = cell < PARTS * _CELLS
    cell, found = cell[inside].astype(np.int64), found[inside]
    sums, counts = np.zeros(PARTS * _CELLS, _U), np.bincount(cell, minlength=PARTS * _CELLS)
    np.add.at(sums, cell, mix(found + _FACTORS[0]))
    sums, counts = sums.reshape(PARTS, _CELLS), counts.reshape(PARTS, _CELLS)
    # Each pair of a partition's three cells: one differing cell leaves one pair intact.
    pairs = sums * _FACTORS[0] + np.roll(sums, 1, axis=1) * _FACTORS[1]
    signatures = mix(pairs + _PLACE_KEYS.reshape(PARTS, _CELLS) + _U(band))
    return signatures[(counts + np.roll(counts, 1, axis=1)) >= _LEAST_ELEMENTS]


def part_enum_signatures(elements: np.ndarray, threshold: float) -> np.ndarray:
    """Signatures of which sets with a Jaccard similarity of ``threshold`` or more share at least one.

    Sizes fall into bands, each twice as wide as the one before; a set that
    could match one in the next band signs for both.  The domain of elements
    is cut into partitions of three cells, and each two cells of a partition
    give a signature of the elements in them.  Which elements fall together is
    random, so the chance that no signature survives the differences shrinks
    with every partition: below one in a million at a similarity of 0.75, and
    far less above it.
    """
    n = len(elements)
    if not n:
        return elements
    band = n.bit_length() - 1
    own = _band_signatures(elements, band)
    if n >= threshold * 2 ** (band + 1):
        return np.concatenate([own, _band_signatures(elements, band + 1)])
    return own
