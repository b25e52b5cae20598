"""Alignment of two token sequences over a byte range, modelled as a monoid.

A cut is a byte offset where both sequences have a token boundary, and the tokens between consecutive cuts form a
group. Each token belongs to the range in which it ends. A range therefore has an open prefix before its first cut,
closed groups, and an open suffix after its last cut. Adding adjacent fragments merges the group that spans them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_EMPTY_INT_ARRAY = np.zeros(0, np.int32)


class TokenGroups(NamedTuple):
    """Token ids of both sequences, with each sequence's token count per group."""

    a_ids: np.ndarray = _EMPTY_INT_ARRAY
    b_ids: np.ndarray = _EMPTY_INT_ARRAY
    a_sizes: np.ndarray = _EMPTY_INT_ARRAY
    b_sizes: np.ndarray = _EMPTY_INT_ARRAY


@dataclass(frozen=True, eq=False)
class Fragment:
    """Partial alignment for one byte range. If the range has no cut, all tokens are in the prefix.

    The default fragment is the identity element, and an invalid fragment makes any sum invalid.
    """

    prefix: TokenGroups = TokenGroups()
    closed: TokenGroups = TokenGroups()
    suffix: TokenGroups = TokenGroups()
    has_cut: bool = False
    is_spoilt: bool = False

    def __add__(self, other: "Fragment") -> "Fragment":
        if self.is_spoilt or other.is_spoilt:
            return INVALID_FRAGMENT
        if not self.has_cut:
            return Fragment(
                _merge_into_group(self.prefix, other.prefix),
                other.closed,
                other.suffix,
                other.has_cut,
            )
        boundary_group = _merge_into_group(self.suffix, other.prefix)
        if not other.has_cut:
            return Fragment(self.prefix, self.closed, boundary_group, True)
        return Fragment(
            self.prefix,
            _concat_groups(self.closed, boundary_group, other.closed),
            other.suffix,
            True,
        )

    def whole(self) -> TokenGroups:
        """Return all groups of a fragment that covers an entire text, treating its start and end as cuts."""
        return _concat_groups(self.prefix, self.closed, self.suffix)


# Marks a range where a tokenizer's output does not reproduce the original text.
INVALID_FRAGMENT = Fragment(is_spoilt=True)


def build_fragment(
    a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray
) -> Fragment:
    """Build a fragment from the ids and ascending end offsets of the tokens that end in one range."""
    intersection = np.intersect1d(
        a_ends, b_ends, assume_unique=True, return_indices=True
    )
    a_cuts, b_cuts = (indices.astype(np.int32) + 1 for indices in intersection[1:])
    if not len(a_cuts):
        return Fragment(_single_group(a_ids, b_ids))
    return Fragment(
        _single_group(a_ids[: a_cuts[0]], b_ids[: b_cuts[0]]),
        TokenGroups(
            a_ids[a_cuts[0] : a_cuts[-1]],
            b_ids[b_cuts[0] : b_cuts[-1]],
            np.diff(a_cuts),
            np.diff(b_cuts),
        ),
        _single_group(a_ids[a_cuts[-1] :], b_ids[b_cuts[-1] :]),
        has_cut=True,
    )


def _single_group(a_ids: np.ndarray, b_ids: np.ndarray) -> TokenGroups:
    if not len(a_ids) + len(b_ids):
        return TokenGroups()
    return TokenGroups(
        a_ids, b_ids, np.array([len(a_ids)], np.int32), np.array([len(b_ids)], np.int32)
    )


def _concat_groups(*parts: TokenGroups) -> TokenGroups:
    return TokenGroups(*map(np.concatenate, zip(*parts)))


def _merge_into_group(left: TokenGroups, right: TokenGroups) -> TokenGroups:
    combined = _concat_groups(left, right)
    return _single_group(combined.a_ids, combined.b_ids)
