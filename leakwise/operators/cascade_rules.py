"""Cascade rules learned from the runs, and losses followed through whole chains of rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwise.config import DEFAULT_CASCADE_RULES, CascadeRule, LeakageRates

FITTED = "cause string, effect string, runs long, current_coefficient double, fitted_coefficient double"


def nonnegative_fit(causes: np.ndarray, effect: np.ndarray) -> np.ndarray:
    """Coefficients of least squares, none negative, from the covariances of the causes and theirs with the effect.

    The best set is the unbounded fit to some of the causes, so all choices of causes are tried; rules have
    few causes for one effect. Of equally good sets the one with the smallest squares is returned.
    """
    best, gain = np.zeros(len(effect)), 0.0
    tolerance = 1e-9 * max(1.0, float(np.abs(effect).max(initial=0)))
    for size in range(1, len(effect) + 1):
        for chosen in map(list, combinations(range(len(effect)), size)):
            found = np.zeros(len(effect))
            found[chosen] = np.linalg.pinv(causes[np.ix_(chosen, chosen)], rcond=1e-10, hermitian=True) @ effect[chosen]
            explained = 2 * found @ effect - found @ causes @ found
            better = explained > gain + tolerance or (explained > gain - tolerance and found @ found < best @ best * (1 - 1e-9))
            if (found >= 0).all() and better:
                best, gain = found, explained
    return best


def fit_rules(runs: DataFrame, rules: Sequence[CascadeRule] = DEFAULT_CASCADE_RULES) -> list[tuple[CascadeRule, int, float | None]]:
    """Each rule with the number of runs it was fitted to and its fitted coefficient, None without runs.

    All causes of an effect are fitted together with a constant, over the runs that have values for all of
    them. One pass over the runs gathers the covariances of all effects.
    """
    effects = {rule.effect: [r.cause for r in rules if r.effect == rule.effect] for rule in rules}
    sums = []
    for effect, causes in effects.items():
        known = F.lit(True)
        for name in (effect, *causes):
            known = known & F.col(name).isNotNull()
        value = {name: F.when(known, F.col(name).cast("double")) for name in (effect, *causes)}
        sums.append(F.count(value[effect]).alias(f"{effect}:n"))
        for i, cause in enumerate(causes):
            for other in (effect, *causes[i:]):
                sums.append(F.covar_pop(value[cause], value[other]).alias(f"{effect}:{cause}:{other}"))
    row = runs.agg(*sums).first()
    fitted = {}
    for effect, causes in effects.items():
        if row[f"{effect}:n"]:
            covariance = lambda a, b: row[f"{effect}:{causes[min(a, b)]}:{causes[max(a, b)]}"]
            matrix = np.array([[covariance(i, j) for j in range(len(causes))] for i in range(len(causes))])
            found = nonnegative_fit(matrix, np.array([row[f"{effect}:{cause}:{effect}"] for cause in causes]))
            fitted |= {(cause, effect): float(c) for cause, c in zip(causes, found)}
    return [(rule, row[f"{rule.effect}:n"], fitted.get((rule.cause, rule.effect))) for rule in rules]


def recalibrated(fits: Sequence[tuple[CascadeRule, int, float | None]]) -> tuple[CascadeRule, ...]:
    """The rules with their fitted coefficients. A rule without runs to learn from has no loss in any of them either."""
    return tuple(replace(rule, coefficient=fitted or 0.0) for rule, _, fitted in fits)


def chains(rules: Sequence[CascadeRule], start: str) -> list[tuple[CascadeRule, ...]]:
    """All chains of rules from `start`, each rule's cause being the effect before it and no rule occurring twice."""
    found, open_ = [], [(rule,) for rule in rules if rule.cause == start]
    while open_:
        chain = open_.pop()
        found.append(chain)
        open_ += [(*chain, rule) for rule in rules if rule.cause == chain[-1].effect and rule not in chain]
    return found


def multi_step_cascade(
    runs: DataFrame, rules: Sequence[CascadeRule] = DEFAULT_CASCADE_RULES, start: str = "downtime_hrs", hour_price: float = LeakageRates().downtime_per_hour
) -> DataFrame:
    """Per run: the direct loss of its downtime, the losses one rule away, those further along, and their sum.

    A chain of rules counts where all its effects are positive. Its loss is the downtime times all its
    coefficients and the unit cost of its last effect.
    """

    def losses(of: list[tuple[CascadeRule, ...]]) -> Column:
        total = F.lit(0.0)
        for chain in of:
            factor = float(np.prod([rule.coefficient for rule in chain])) * chain[-1].unit_cost
            active = F.lit(True)
            for effect in dict.fromkeys(rule.effect for rule in chain):
                active = active & (F.col(effect) > 0)
            total = total + F.when(active, F.lit(factor)).otherwise(F.lit(0.0))
        return F.col(start) * total

    found = chains(rules, start)
    first, later = losses([c for c in found if len(c) == 1]), losses([c for c in found if len(c) > 1])
    parts = runs.select("run_id", "machine_id", (F.col(start) * hour_price).alias("direct_loss"), first.alias("first_loss"), later.alias("later_loss"))
    return parts.withColumn("total_loss", F.col("direct_loss") + F.col("first_loss") + F.col("later_loss"))
