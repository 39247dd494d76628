"""Synthetic text generators for the tests."""

import random


def words(count, seed, vocab_size=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def text(count, seed, vocab_size=100_000):
    return " ".join(words(count, seed, vocab_size))


def apply_random_edits(original, num_edits, seed):
    """Randomly replace, insert and delete words of ``original`` and return the joined text."""
    rng, edited = random.Random(seed), list(original)
    for edit in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = [f"e{seed}x{edit}"] * rng.randrange(2)
    return " ".join(edited)
