"""Naive single-machine reference implementations of the library's Spark algorithms."""

from collections import Counter, defaultdict

import numpy as np


def nulls_last(row):
    return [(value is None, value) for value in row]


def components_by_search(edges):
    """Map each node that has a neighbour to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    component = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component:
                component[node] = start
                stack += neighbours[node]
    return component


def rank_error(weighted_values, estimate, quantile):
    """Return the rank distance from the nearest occurrence of ``estimate`` to the true quantile."""
    weight_below = sum(weight for value, weight in weighted_values if value < estimate)
    weight_equal = sum(weight for value, weight in weighted_values if value == estimate)
    assert weight_equal, "the estimate is not one of the values"
    target_rank = quantile * sum(weight for _, weight in weighted_values)
    return max(
        weight_below + 1 - target_rank, target_rank - weight_below - weight_equal, 0
    )


def removal_probabilities(visits):
    """Return (channel, conversion probability, probability with the channel removed) tuples.

    ``visits`` holds sorted (user, channel, converted) tuples. Solves a linear system per channel.
    """
    start = ("start",)
    conversion = ("paid",)
    drop_off = ("lost",)
    transitions, last_state = Counter(), {}
    for user, channel, converted in visits:
        transitions[last_state.pop(user, start), channel] += 1
        if converted:
            transitions[channel, conversion] += 1
        else:
            last_state[user] = channel
    transitions.update((channel, drop_off) for channel in last_state.values())
    out_counts = Counter()
    for (src, _), count in transitions.items():
        out_counts[src] += count

    def conversion_probability(removed_channel):
        states = [src for src in out_counts if src != removed_channel]
        transition_matrix = np.array(
            [
                [transitions[src, dst] / out_counts[src] for dst in states]
                for src in states
            ]
        )
        conversion_probs = np.array(
            [transitions[src, conversion] / out_counts[src] for src in states]
        )
        return float(
            np.linalg.solve(np.eye(len(states)) - transition_matrix, conversion_probs)[
                states.index(start)
            ]
        )

    return [
        (channel, conversion_probability(None), conversion_probability(channel))
        for channel in out_counts
        if channel != start
    ]


def area_under_curve(labels, scores):
    """Return ROC AUC: the probability that a positive outranks a negative, ties counting half."""
    labels, scores = np.array(labels), np.array(scores)
    negative_scores = np.sort(scores[~labels])
    rank_sums = sum(
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(negative_scores)


def log_loss(labels, probabilities):
    probabilities = np.array(probabilities)
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
