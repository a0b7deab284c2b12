"""Brute-force reference implementations for results that are hard to express in SQL."""

import math
import re
from collections import defaultdict
from datetime import date, timedelta

import numpy as np


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def event_day(text):
    match = re.match(r"(\d{4})-(\d\d?)-(\d\d?)(?:[ T]|\Z)", text, re.ASCII)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def components(edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def nearest_sets(sets, k):
    rows = []
    for key, items in sets.items():
        candidates = [
            (
                -len(items & other_items) / len(items | other_items),
                other_key,
                len(items & other_items),
            )
            for other_key, other_items in sets.items()
            if other_key != key and items & other_items
        ]
        for position, (neg_jaccard, other_key, overlap) in enumerate(
            sorted(candidates)[:k], start=1
        ):
            rows.append((key, other_key, overlap, -neg_jaccard, position))
    return rows


def compute_stable_rankings(counts, depth=20):
    """Rank (date, advertiser, product, views) rows, boosting products ranked the previous day."""
    rows, ranked_keys = [], set()
    groups = group_by_key(
        ((day, advertiser), rest) for day, advertiser, *rest in counts
    )
    for (day, advertiser), products in sorted(groups.items()):
        entries = []
        for product, views in products:
            is_incumbent = (day - timedelta(days=1), advertiser, product) in ranked_keys
            entries.append(
                (
                    -views * (1.5 if is_incumbent else 1),
                    not is_incumbent,
                    product,
                    views,
                )
            )
        for position, (_, is_new, product, views) in enumerate(
            sorted(entries)[:depth], start=1
        ):
            ranked_keys.add((day, advertiser, product))
            rows.append((day, advertiser, product, views, not is_new, position))
    return rows


def consensus_weights(entries):
    """Solve for stationary random-walk weights from (advertiser, list, product, score) rows."""
    rows = []
    for advertiser, group in group_by_key(
        (entry[0], entry[1:]) for entry in entries
    ).items():
        products = sorted({product for _, product, _ in group})
        transitions = np.zeros((len(products), len(products)))
        ranked = [
            (list_id, (products.index(product), _score_sort_key(score)))
            for list_id, product, score in group
        ]
        for members in group_by_key(ranked).values():
            for src, src_score in members:
                for dst, dst_score in members:
                    transitions[src, dst] += dst_score > src_score
        transitions += np.diag(transitions.sum(axis=1) == 0)
        transitions /= transitions.sum(axis=1, keepdims=True)
        teleport = np.full(len(products), 0.15 / len(products))
        weights = np.linalg.solve(
            np.eye(len(products)) - 0.85 * transitions.T, teleport
        )
        for product, weight in zip(products, weights):
            rows.append(
                (
                    advertiser,
                    product,
                    sum(e[1] == product for e in group),
                    float(weight),
                )
            )
    return rows


def beta_binomial_log_likelihood(counts, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    return sum(
        log_beta(c + alpha, n - c + beta) - log_beta(alpha, beta) for n, c in counts
    )


def _score_sort_key(score):
    return (1, 0) if math.isnan(score) else (0, score)
