"""PageRank by iterative joins, run until every score is provably within tolerance.

Up to a common factor, the scores solve ``x = teleport + inflow(x)`` for any constant ``teleport``.
This also covers dangling nodes, whose scores are redistributed uniformly, so an iteration needs no
global sum. Every few iterations the scores are written to shared storage and checked for
convergence.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, try_divide

from daybook.operators.skew import Salting
from daybook.sources.scratch import materialize, release

_STEPS_PER_PASS = 6


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from weighted edges ``(source, target, weight)``.

    The scores sum to 1, and the relative error of each is at most ``tolerance``.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    nodes_df = materialize(nodes_df.select("node"))
    add_inflow = _build_propagation_step(edges_df, damping)
    score = col("score")
    scores_df = nodes_df.withColumn("score", lit(1.0))
    teleport = 1 - damping
    relaxation_factor = 0.75 / (1 - damping)
    previous_residual_norm = math.inf
    stale_dfs: list[DataFrame] = []

    while True:
        teleport_df = nodes_df.withColumn("score", lit(teleport))
        for _ in range(_STEPS_PER_PASS):
            scores_df = add_inflow(teleport_df, scores_df)
        scores_df = materialize(scores_df)
        release(*stale_dfs)

        # Find the teleport term that makes each score exact. Using their mean corrects the scale.
        implied_teleport_df = add_inflow(
            scores_df, scores_df.withColumn("score", -score)
        ).toDF("node", "jump")
        convergence_df = materialize(scores_df.join(implied_teleport_df, "node"))
        teleport, total_score, min_score = convergence_df.agg(
            F.abs(avg("jump")), F.sum(score), F.min(score)
        ).first()
        if total_score is None:
            return scores_df
        residual = teleport - col("jump")
        relative_residual = try_divide(residual, score)
        residual_range, residual_norm = convergence_df.agg(
            F.max(relative_residual) - F.min(relative_residual), F.sum(F.abs(residual))
        ).first()
        if min_score > 0 and residual_range * _compute_error_amplification(
            damping, min_score / total_score
        ) <= 1 - 1 / (1 + tolerance):
            return scores_df.withColumn("score", score / total_score)

        # The remaining error decays slowly, so over-relaxation can halve the iterations. Disable it
        # if it falls behind the rate plain iteration guarantees, as on graphs with closed cycles.
        if residual_norm > previous_residual_norm * damping**_STEPS_PER_PASS:
            relaxation_factor = 1.0
        stale_dfs = [scores_df, convergence_df]
        scores_df = convergence_df.select(
            "node", (score + relaxation_factor * residual).alias("score")
        )
        previous_residual_norm = residual_norm


def _build_propagation_step(
    edges_df: DataFrame, damping: float
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function that adds the inflow from ``scores_df`` to ``base_df``.

    Hot source nodes are salted once, and the result is reused in every iteration.
    """
    salting = Salting.of(edges_df, ["source"])
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("total"))
    transition_weight = (damping * col("weight") / col("total")).alias("share")
    transitions_df = materialize(
        salting.deal(
            salting.join(edges_df, out_weights_df).select(
                "source", "target", transition_weight
            )
        )
    )
    contribution = col("share") * col("score")
    score_sum = F.sum("score").alias("score")

    def add_inflow(base_df: DataFrame, scores_df: DataFrame) -> DataFrame:
        inflow_df = salting.join(
            transitions_df, scores_df.toDF("source", "score")
        ).select("target", contribution)
        return base_df.union(inflow_df).groupBy("node").agg(score_sum)

    return add_inflow


def _compute_error_amplification(damping: float, min_score_share: float) -> float:
    """Return a bound on a score's relative error, as a multiple of the largest relative residual.

    The error is the residual propagated for 0, 1, 2, ... steps. Each term is at most the residual's
    share of the node's score, and at most ``damping ** steps`` times its share of all scores.
    """
    return math.ceil(math.log(min_score_share, damping)) + 1 / (1 - damping)
