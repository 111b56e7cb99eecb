"""Minimum support thresholds for frequent pattern mining."""

from __future__ import annotations

import math
from fractions import Fraction


def to_exact_fraction(value: float) -> Fraction:
    """Convert a float via its decimal representation, so 0.05 becomes exactly 1/20 rather than the nearest double."""
    return Fraction(str(value))


def min_support_count(total: int, min_support: float, min_count: int) -> int:
    """Return the smallest positive count that meets both ``min_count`` and ``min_support * total``."""
    return max(min_count, math.ceil(to_exact_fraction(min_support) * total), 1)
