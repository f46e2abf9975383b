"""Reference implementations of the statistics, using textbook formulas on Python lists."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from itertools import permutations

import numpy as np


def mid_ranks(values: Sequence) -> list[float]:
    cumulative_count, rank_by_value = 0, {}
    for value, count in sorted(Counter(values).items()):
        rank_by_value[value] = cumulative_count + (count + 1) / 2
        cumulative_count += count
    return [rank_by_value[value] for value in values]


def student_two_sided(t: float, dof: float) -> float:
    """Return the two-sided p-value by integrating the Student's t density with t = sqrt(dof) tan(angle)."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 400_001)
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return float(scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles))


def chi_square_upper_tail(x: float, dof: int) -> float:
    if dof <= 2:
        return math.erfc(math.sqrt(x / 2)) if dof == 1 else math.exp(-x / 2)
    return chi_square_upper_tail(x, dof - 2) + (x / 2) ** (dof / 2 - 1) * math.exp(
        -x / 2
    ) / math.gamma(dof / 2)


def pearson_test(x: Sequence, y: Sequence) -> tuple[float, float]:
    r = float(np.corrcoef(x, y)[0, 1])
    return r, student_two_sided(r * math.sqrt((len(x) - 2) / (1 - r * r)), len(x) - 2)


def correlation_with_significance(x: Sequence, y: Sequence) -> tuple:
    r, p_value = pearson_test(x, y)
    ci_lower, ci_upper = (
        math.tanh(math.atanh(r) + z / math.sqrt(len(x) - 3)) for z in (-1.96, 1.96)
    )
    return (
        len(x),
        r,
        p_value,
        ci_lower,
        ci_upper,
        *pearson_test(mid_ranks(x), mid_ranks(y)),
    )


def _tie_correction_term(values: Sequence) -> int:
    return sum(count**3 - count for count in Counter(values).values())


def kruskal_wallis(groups: Sequence[Sequence]) -> tuple:
    pooled = [value for group in groups for value in group]
    n = len(pooled)
    rank_by_value = dict(zip(pooled, mid_ranks(pooled)))
    h = 12 / (n * (n + 1)) * sum(
        sum(map(rank_by_value.get, group)) ** 2 / len(group) for group in groups
    ) - 3 * (n + 1)
    h /= 1 - _tie_correction_term(pooled) / (n**3 - n)
    return n, len(groups) - 1, h, chi_square_upper_tail(h, len(groups) - 1)


def welch_t_test(a: Sequence, b: Sequence) -> tuple:
    squared_se_a = np.var(a, ddof=1) / len(a)
    squared_se_b = np.var(b, ddof=1) / len(b)
    t = float((np.mean(a) - np.mean(b)) / math.sqrt(squared_se_a + squared_se_b))
    dof = float(
        (squared_se_a + squared_se_b) ** 2
        / (squared_se_a**2 / (len(a) - 1) + squared_se_b**2 / (len(b) - 1))
    )
    return t, dof, student_two_sided(t, dof)


def mann_whitney(a: Sequence, b: Sequence) -> tuple:
    u = sum((x > y) + (x == y) / 2 for x in a for y in b)
    n = len(a) + len(b)
    sigma = math.sqrt(
        len(a) * len(b) / 12 * (n + 1 - _tie_correction_term([*a, *b]) / (n * (n - 1)))
    )
    return u, min(
        1.0, math.erfc((abs(u - len(a) * len(b) / 2) - 0.5) / sigma / math.sqrt(2))
    )


def ridge_effect_estimates(
    rows: Sequence[tuple[Hashable, Hashable, float]], penalty: float
) -> dict:
    """Return the global mean plus the ridge effect for each member and team, given (member, team, value) rows."""
    entities = list(
        dict.fromkeys(entity for member, team, _ in rows for entity in (member, team))
    )
    design = np.array(
        [[entity in (member, team) for entity in entities] for member, team, _ in rows],
        dtype=float,
    )
    values = np.array([value for *_, value in rows], dtype=float)
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(entities)),
        design.T @ (values - values.mean()),
    )
    return dict(zip(entities, (values.mean() + effects).tolist()))


def bradley_terry_ratings(
    rows: Sequence[tuple[Hashable, int, int]], prior_wins: float
) -> list[tuple]:
    """Return (member, pairwise comparisons, wins, strength) tuples, given (contest, member, position) rows."""
    contests = defaultdict(dict)
    for contest, member, position in rows:
        contests[contest][member] = min(
            position, contests[contest].get(member, position)
        )
    members = sorted({member for _, member, _ in rows})
    wins = np.zeros((len(members), len(members)))
    for positions in contests.values():
        for a, b in permutations(positions, 2):
            wins[members.index(a), members.index(b)] += positions[a] < positions[b]
    comparisons = wins + wins.T
    strength = np.ones(len(members))
    for _ in range(20_000):
        denominator = (comparisons / np.add.outer(strength, strength)).sum(
            axis=1
        ) + 2 * prior_wins / (strength + 1)
        strength = (wins.sum(axis=1) + prior_wins) / denominator
    ratings = zip(members, comparisons.sum(axis=1), wins.sum(axis=1), strength)
    return [
        (member, int(n_comparisons), int(n_wins), float(rating))
        for member, n_comparisons, n_wins, rating in ratings
        if n_comparisons
    ]
