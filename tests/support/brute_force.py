"""Brute-force reference implementations of the search algorithms, and a ROC AUC metric."""

from itertools import combinations

import pandas as pd


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def min_subset_size(amounts, total):
    sizes = (
        size for size in (1, 2, 3) if total in map(sum, combinations(amounts, size))
    )
    return next(sizes, None)


def greedy_offset_pairs(amounts):
    candidates = sorted(
        (abs(positive_amount + negative_amount), positive_key, negative_key)
        for positive_key, positive_amount in amounts.items()
        for negative_key, negative_amount in amounts.items()
        if negative_amount < 0 < positive_amount
        and abs(positive_amount + negative_amount) <= 1
    )
    matched_keys = set()
    for _, *pair in candidates:
        if matched_keys.isdisjoint(pair):
            matched_keys.update(pair)
            yield tuple(pair)


def area_under_roc(labels, scores):
    labels = pd.Series(labels).astype(bool)
    ranks = pd.Series(scores).rank()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
