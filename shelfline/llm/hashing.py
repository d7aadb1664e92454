"""Vectorized hashing for numpy arrays."""

import numpy as np

# 2^64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values. The high bits of the result depend on all input bits."""
    values = values * MULTIPLIER
    return (values ^ (values >> np.uint64(29))) * MULTIPLIER
