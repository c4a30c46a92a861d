"""Brute-force reference implementations of the algorithms, using Python lists."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from hashlib import md5
from itertools import pairwise


def draw(key, seed):
    return int(md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def is_finite(value):
    return value is not None and math.isfinite(value)


def is_trainable(row, features):
    return row[features.label] in (0, 1) and all(
        is_finite(row[name]) for name in features.numeric
    )


def cuts(values, n_buckets):
    sorted_values = sorted(values)
    return sorted(
        {
            sorted_values[-(-j * len(sorted_values) // n_buckets) - 1]
            for j in range(1, n_buckets)
        }
    )


def compute_rank_error(sorted_values, value, rank):
    """Return the distance from ``rank`` to the nearest rank of ``value`` in an ascending list."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} does not occur"
    return max(min_rank - rank, rank - max_rank, 0)


def entropy(labels):
    probabilities = [labels.count(label) / len(labels) for label in set(labels)]
    return -sum(p * math.log2(p) for p in probabilities)


def gain(label_groups):
    """Return the information gain of splitting labels into the given groups."""
    labels = [label for group in label_groups for label in group]
    return round(
        entropy(labels) - sum(len(g) * entropy(g) for g in label_groups) / len(labels),
        9,
    )


def branches(rows, feature, cut_points=None):
    """Group rows in branch order: by bucket if ``cut_points`` are given, otherwise by category."""
    groups = defaultdict(list)
    for row in rows:
        value = row[feature]
        groups[
            bisect_right(cut_points, value) if cut_points else (value is None, value)
        ].append(row)
    return [groups[key] for key in sorted(groups)]


def get_group_labels(groups):
    return [[row["isfraud"] for row in rows] for rows in groups]


def best_threshold(pairs):
    """Return the best (threshold, gain) for (value, label) pairs, or None if all values are equal."""
    candidates = [
        (
            a / 2 + b / 2,
            gain([[y for x, y in pairs if x <= a], [y for x, y in pairs if x > a]]),
        )
        for a, b in pairwise(sorted({x for x, _ in pairs}))
    ]
    return max(candidates, key=lambda candidate: candidate[1], default=None)


def roc_area(pairs):
    """Compute the ROC AUC for (score, label) pairs."""
    positives = [s for s, y in pairs if y]
    negatives = sorted(s for s, y in pairs if not y)
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def multiway_tree(rows, features, settings):
    """Grow a tree breadth-first and map each node name to (split feature, row count, fraud count)."""
    nodes = {}
    queue = deque([("r", rows, features.names)])
    n_nodes = 1
    while queue:
        name, node_rows, unused_features = queue.popleft()
        n_frauds, best_feature = sum(row["isfraud"] for row in node_rows), None
        within_limits = (
            name.count(".") < settings.max_depth and n_nodes <= settings.max_nodes
        )
        if 0 < n_frauds < len(node_rows) and unused_features and within_limits:
            cut_points = {
                f: cuts([r[f] for r in node_rows], settings.buckets)
                for f in features.numeric
            }
            splits = {
                f: branches(node_rows, f, cut_points.get(f)) for f in unused_features
            }
            best_feature = max(splits, key=lambda f: gain(get_group_labels(splits[f])))
            remaining = [f for f in unused_features if f != best_feature]
            queue.extend(
                (f"{name}.{i:04d}", group, remaining)
                for i, group in enumerate(splits[best_feature])
            )
            n_nodes += len(splits[best_feature])
        nodes[name] = (best_feature, len(node_rows), n_frauds)
    return nodes
