"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", 2001).

A *bitmap* has one bit per row, packed into 64-bit words. A column of two's complement integers is stored as
one bitmap per bit position, called a *slice*, least significant first. The last two axes of the arrays are
the slice and the word, so a single machine instruction processes 64 or more rows.
"""

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_ALL_ONES = ~np.uint64(0)
# Number of sums accumulated per pass, small enough to fit in the CPU cache.
_SUMS_PER_PASS = 16


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view(_WORD_DTYPE)


def _to_flags(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def bit_slice_columns(matrix: np.ndarray) -> np.ndarray:
    """Bit-slice each column of an integer matrix, using the smallest bit width that fits all values."""
    width = int(np.maximum(matrix, ~matrix).max(initial=0)).bit_length() + 1
    return np.stack(
        [to_bitmaps((matrix.T >> bit) & 1 == 1) for bit in range(width)], axis=1
    )


def _carry_save_add(total: np.ndarray, carry: np.ndarray, addend: np.ndarray) -> None:
    """Add ``addend`` to the accumulator ``total + carry`` in place, across all slices. Overwrites ``addend``."""
    majority = total & carry
    total ^= carry
    np.bitwise_and(total, addend, out=carry)
    total ^= addend
    np.bitwise_or(majority, carry, out=addend)
    carry[:, 1:], carry[:, 0] = addend[:, :-1], 0


def _ripple_carry_add(total: np.ndarray, carry: np.ndarray) -> np.ndarray:
    """Add ``carry`` to ``total`` in place, one slice at a time."""
    carry_in = np.zeros_like(total[:, 0])
    for bit in range(total.shape[1]):
        propagate = total[:, bit] ^ carry[:, bit]
        generate = total[:, bit] & carry[:, bit]
        total[:, bit], carry_in = propagate ^ carry_in, generate | (
            propagate & carry_in
        )
    return total


def _multiply_by_factors(
    column: np.ndarray, factors: np.ndarray, width: int
) -> np.ndarray:
    """Multiply a bit-sliced column by each factor using shift-and-add."""
    sign_extended = column[np.minimum(np.arange(width), len(column) - 1)]
    one = np.zeros_like(sign_extended[None])
    one[:, 0] = _ALL_ONES
    multiplicands = np.concatenate(
        [sign_extended[None], _ripple_carry_add(~sign_extended[None], one)]
    )[(factors < 0).astype(int)]
    total = np.zeros_like(multiplicands)
    carry = np.zeros_like(multiplicands)
    magnitudes = np.abs(factors).view(np.uint64)
    for bit in range(min(int(magnitudes.max()).bit_length(), width)):
        addend = np.zeros_like(multiplicands)
        addend[:, bit:] = (
            multiplicands[:, : width - bit]
            & (((magnitudes >> bit) & 1) * _ALL_ONES)[:, None, None]
        )
        _carry_save_add(total, carry, addend)
    return _ripple_carry_add(total, carry)


def weighted_sums(columns: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
    """Compute a ``width``-bit weighted sum of the bit-sliced ``columns`` for each row of ``weights``."""
    total, carry = np.zeros((2, len(weights), width, columns.shape[-1]), _WORD_DTYPE)
    for column, column_weights in zip(columns, weights.T):
        factors, factor_indices = np.unique(column_weights, return_inverse=True)
        multiples = _multiply_by_factors(column, factors, width)
        for start in range(0, len(weights), _SUMS_PER_PASS):
            chunk = slice(start, start + _SUMS_PER_PASS)
            _carry_save_add(
                total[chunk], carry[chunk], multiples[factor_indices[chunk]]
            )
    return _ripple_carry_add(total, carry)


def top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ``eligible`` rows for each of the ``sums``, as sum indices and row indices.

    Starting at the most significant slice, tied rows are partitioned by their bit. If the higher-ranked
    group fits in the top ``k``, it is selected; otherwise the lower-ranked group is discarded. Rows still
    tied after the last slice have equal values and fill the remaining slots in row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bit in reversed(range(sums.shape[1])):
        higher = tied & (~sums[:, bit] if bit == sums.shape[1] - 1 else sums[:, bit])
        fits_top_k = np.bitwise_count(selected | higher).sum(axis=1, keepdims=True) <= k
        selected = np.where(fits_top_k, selected | higher, selected)
        tied = np.where(fits_top_k, tied ^ higher, higher)
    remaining_slots = k - np.bitwise_count(selected).sum(
        axis=1, keepdims=True, dtype=np.int64
    )
    tie_mask = _to_flags(tied)
    return np.nonzero(
        _to_flags(selected)
        | (tie_mask & (tie_mask.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )


def read_values(
    sums: np.ndarray, sum_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Decode the signed integers at the given sum and row indices."""
    bits = (
        sums[sum_indices, :, row_indices // 64].view(np.int64)
        >> (row_indices % 64)[:, None]
    ) & 1
    unused_bits = 64 - sums.shape[1]
    return (bits << np.arange(unused_bits, 64)).sum(axis=1) >> unused_bits
