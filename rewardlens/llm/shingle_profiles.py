"""Word-shingle sets of documents: exact sets, MinHash samples, band keys and odd sketches."""

from __future__ import annotations

import numpy as np

from rewardlens.llm.arrow_text import LOWER, mix, shingle_hashes, span_hashes, word_spans

SHINGLE_WORDS = 5
ROWS = 6
#: The largest share of pairs at the threshold that may have no band in common.
MISSED = 1e-4
SKETCH_WORDS = 8


def bands_for(similarity: float) -> int:
    """How many bands let all but ``MISSED`` of the pairs of this similarity share one."""
    if similarity >= 1:
        return 1
    return int(np.ceil(np.log(MISSED) / np.log1p(-similarity ** ROWS)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every document of a block."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    runs = shingle_hashes(words, SHINGLE_WORDS)
    sets = []
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= SHINGLE_WORDS:
            own = np.sort(runs[begin:end - SHINGLE_WORDS + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            sets.append(shingle_hashes(words[begin:end], SHINGLE_WORDS))
    return sets


def min_hashes(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """MinHash samples of non-empty sets for so many bands, one row for each set."""
    random = np.random.default_rng(11)
    factors = random.integers(1, 1 << 31, bands * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = random.integers(0, 1 << 32, bands * ROWS, dtype=np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    samples = np.empty((len(sets), len(factors)), np.uint32)
    for k, (factor, offset) in enumerate(zip(factors, offsets)):
        hashes = shingles * factor + offset
        hashes ^= hashes >> np.uint32(15)  # without this, samples of small sets depend on each other
        hashes *= np.uint32(0x2C1B3C6D)
        samples[:, k] = np.minimum.reduceat(hashes, starts)
    return samples


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A hash for each band of samples; sets that agree on a whole band share its key."""
    parts = samples.reshape(len(samples), -1, ROWS).astype(np.uint64)
    keys = np.tile(np.arange(parts.shape[1], dtype=np.uint64), (len(samples), 1))
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each set's samples into a bitmap whose bits are the parity of the samples hashed to them."""
    place = mix(samples.astype(np.uint64) + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32)))
    bit = place % np.uint64(64 * SKETCH_WORDS)
    sketches = np.zeros((len(samples), SKETCH_WORDS), np.uint64)
    rows = np.arange(len(samples))
    for k in range(samples.shape[1]):
        sketches[rows, bit[:, k] // np.uint64(64)] ^= np.uint64(1) << (bit[:, k] % np.uint64(64))
    return sketches


def most_odd_bits(similarity: float, bands: int) -> int:
    """How many bits the sketches of sets of this similarity differ in, on average."""
    size, differing = 64 * SKETCH_WORDS, 2 * bands * ROWS * (1 - similarity)
    return int(np.ceil(size / 2 * (1 - np.exp(-2 * differing / size))))
