"""Maximal scoring segments against brute force; all scores are made up."""

import random
import time

from tidyzone.llm.toxicity import NEUTRAL, segments


def brute_force(scores):
    """The best segment, the shortest of equal ones, then the same on both of its sides."""

    def search(start, end):
        best = max(
            ((sum(scores[a : b + 1]), a - b, -a, a, b) for a in range(start, end) for b in range(a, end)),
            default=(0,),
        )
        if best[0] <= 0:
            return []
        total, _, _, a, b = best
        return [*search(start, a), (a, b, total), *search(b + 1, end)]

    return search(0, len(scores))


def test_segments_equal_brute_force():
    rnd = random.Random(8)
    for _ in range(300):
        # Odd multiples of a small power of two are exact and give no equal sums by chance.
        scores = [rnd.choice([NEUTRAL, NEUTRAL, rnd.randrange(1, 3_000_001, 2) / 2**20]) for _ in range(rnd.randint(1, 18))]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        found = segments([i for i, _ in hits], [s for _, s in hits])
        assert found == brute_force(scores)


def test_many_isolated_hits_take_linear_time():
    n = 200_000
    start = time.perf_counter()
    assert len(segments(list(range(0, 10 * n, 10)), [2.0] * n)) == n
    assert time.perf_counter() - start < 2
