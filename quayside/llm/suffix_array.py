"""Suffix arrays over sequences of integer tokens."""

import numpy as np


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, using prefix doubling (Manber and Myers, 1990)."""
    rank = np.unique(tokens, return_inverse=True)[1]
    prefix_len = 1
    while rank.max(initial=0) < len(tokens) - 1:
        next_rank = np.zeros_like(rank)
        next_rank[:-prefix_len] = rank[prefix_len:] + 1
        rank = np.unique(rank * (len(tokens) + 1) + next_rank, return_inverse=True)[1]
        prefix_len = 2 * prefix_len
    return np.argsort(rank)


def common_prefix_lengths(tokens: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length of each suffix in `order` and its predecessor (Kasai et al., 2001)."""
    values = [*tokens.tolist(), None]
    starts = order.tolist()
    lcp, match_len = [0] * len(starts), 0
    for start, rank in enumerate(np.argsort(order).tolist()):
        if rank:
            while values[start + match_len] == values[starts[rank - 1] + match_len]:
                match_len += 1
            lcp[rank] = match_len
        match_len = max(lcp[rank] - 1, 0)
    return np.array(lcp, int)
