"""Fuzzy hash keys based on the binary Golay code. 64-bit values within Hamming distance 2 share at least one key.

The code is perfect: every 23-bit word is within distance 3 of exactly one of 4096 codewords, indexed by its
12 data bits. A word at exactly distance 3 has five more codewords at distance 4. Together these are the
word's *nearby* codewords, and any word at distance 1 from it decodes to one of them.

Each value is split into three segments. By the pigeonhole principle, two values at distance 2 agree on at
least one segment. Their midpoint is at distance 1 from each, so its other two segments decode to codewords
near both. A key therefore consists of one exact segment plus the indices of nearby codewords for the
other two, at least one of which is the nearest.
"""

import json
from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.columns import let

MAX_DISTANCE = 2
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator polynomial of the (23, 12) code.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _DATA_BITS, _CHECK_BITS = 23, 12, 11
# The bit offset and width of each segment.
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]


def _syndrome(word: int) -> int:
    for bit in reversed(range(_DATA_BITS)):
        if word >> (bit + _CHECK_BITS):
            word ^= _GENERATOR_POLYNOMIAL << bit
    return word


@cache
def _build_syndrome_table() -> str:
    """Build a JSON lookup from each syndrome to the data bits of its error patterns, by ascending weight up to 4."""
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(_WORD_BITS), weight):
            error = sum(1 << bit for bit in bits)
            table[_syndrome(error)].append(error >> _CHECK_BITS)
    return json.dumps(table, separators=(",", ":"))


def nearby_indices(word: Column) -> Column:
    """Return the indices of the one or six codewords near a 23-bit word, nearest first."""
    parity_masks = [
        sum((_syndrome(1 << bit) >> row & 1) << bit for bit in range(_WORD_BITS))
        for row in range(_CHECK_BITS)
    ]
    syndrome = sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << row)
        for row, mask in enumerate(parity_masks)
    )
    corrections = F.get(
        F.from_json(F.lit(_build_syndrome_table()), "array<array<int>>"), syndrome
    )
    return F.transform(
        corrections,
        lambda correction: F.shiftright(word, _CHECK_BITS).bitwiseXOR(correction),
    )


def fuzzy_keys(value: Column) -> Column:
    """Return the 3 to 33 distinct fuzzy hash keys of a bigint."""
    segments = [
        F.shiftright(value, offset).bitwiseAND((1 << width) - 1)
        for offset, width in _SEGMENTS
    ]
    num_segments = len(segments)

    def build_keys(exact_segment: int, indices: Column) -> Column:
        upper = indices[(exact_segment + 1) % num_segments]
        lower = indices[(exact_segment + 2) % num_segments]
        prefix = F.shiftleft(
            segments[exact_segment] * num_segments + exact_segment, _DATA_BITS
        )
        upper_keys = F.transform(
            upper, lambda index: F.shiftleft(prefix + index, _DATA_BITS) + lower[0]
        )
        lower_keys = F.transform(
            lower, lambda index: F.shiftleft(prefix + upper[0], _DATA_BITS) + index
        )
        return F.array_union(upper_keys, lower_keys)

    decoded = F.transform(F.array(*segments), nearby_indices)
    return let(
        decoded,
        lambda indices: F.concat(
            *(build_keys(segment, indices) for segment in range(num_segments))
        ),
    )
