"""Compute the expected number of wins that pass through each state of an absorbing Markov chain.

Let N be the fundamental matrix, where N[c, j] is the expected number of visits to j from c. The
wins through c are (visits to c) * (win probability from c) / N[c, c]. Each state therefore needs
only its own row of N, and the rows can be solved independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.frames import union_by_name
from dealtrail.functions.joins import skew_join
from dealtrail.sources.scratch import materialize
from dealtrail.sources.shipping import ship_package

# Initial and absorbing states. Channel ids always contain "__", so they cannot collide with these.
START, WON, LOST = "start", "won", "lost"
# Broadcasting this many distinct transitions uses 32 MB per executor.
MAX_BROADCAST_TRANSITIONS = 2_000_000
TOLERANCE = 1e-13
# Limit on the total number of elements in the search directions stored per solve.
MAX_BASIS_ELEMENTS = 8_000_000


def wins_through(
    transitions: DataFrame, broadcast_threshold: int = MAX_BROADCAST_TRANSITIONS
) -> DataFrame:
    """Return ``wins`` per ``channel_id``, given the count ``taken`` of each transition ``i, j``.

    Chains with up to ``broadcast_threshold`` distinct transitions are broadcast, and each executor
    solves for a subset of the channels. Larger chains are solved with joins, with the same result.
    """
    if transitions.count() > broadcast_threshold:
        return _solve_by_repeated_squaring(transitions)
    spark = transitions.sparkSession
    ship_package(spark)
    matrix_bc = spark.sparkContext.broadcast(
        _ScaledTransitionMatrix(transitions.toArrow())
    )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = pc.index_in(batch["channel_id"], matrix_bc.value.names).to_pylist()
            wins = pa.array(map(matrix_bc.value.wins_through, states), pa.float64())
            yield batch.append_column("wins", wins)

    channels = transitions.selectExpr("i AS channel_id").distinct()
    repartitioned = channels.repartition(
        spark.sparkContext.defaultParallelism, "channel_id"
    )
    return repartitioned.mapInArrow(solve_partition, "channel_id string, wins double")


class _ScaledTransitionMatrix:
    """Transition counts without self-loops, scaled by the square root of both channels' traffic.

    Each channel's inflow equals its outflow, so the identity minus this matrix is positive
    definite. The conjugate residual method therefore converges regardless of journey length.
    """

    def __init__(self, transitions: pa.Table):
        transitions = transitions.filter(pc.field("i") != pc.field("j"))
        transitions = transitions.sort_by([("i", "ascending"), ("j", "ascending")])
        self.names = transitions["i"].unique()
        sources = pc.index_in(transitions["i"], self.names).to_numpy()
        targets = pc.index_in(transitions["j"], self.names).fill_null(-1).to_numpy()
        counts = transitions["taken"].to_numpy()
        is_transient = targets >= 0
        self._scale = np.sqrt(np.bincount(sources, counts))
        self._wins = np.bincount(
            sources, counts * pc.equal(transitions["j"], WON).to_numpy()
        )
        self._sources = sources[is_transient]
        self._targets = targets[is_transient]
        self._weights = (
            counts[is_transient]
            / self._scale[self._sources]
            / self._scale[self._targets]
        )

    def wins_through(self, state: int) -> float:
        visits = self._solve(state) / self._scale
        return float(visits @ self._wins / visits[state])

    def _solve(self, state: int) -> np.ndarray:
        n_states = len(self.names)
        solution, residual = np.zeros((2, n_states))
        residual[state] = 1
        directions, basis = np.empty(
            (2, min(n_states, MAX_BASIS_ELEMENTS // n_states + 1), n_states)
        )
        basis_size = 0
        while np.linalg.norm(residual) > TOLERANCE:
            matvec = np.bincount(
                self._targets, self._weights * residual[self._sources], n_states
            )
            coeffs = basis[:basis_size] @ (residual - matvec)
            basis_vector = residual - matvec - coeffs @ basis[:basis_size]
            norm = np.linalg.norm(basis_vector)
            directions[basis_size] = (
                residual - coeffs @ directions[:basis_size]
            ) / norm
            basis[basis_size] = basis_vector / norm
            step_size = residual @ basis[basis_size]
            solution += step_size * directions[basis_size]
            residual -= step_size * basis[basis_size]
            basis_size = (basis_size + 1) % len(basis)
        return solution


def _solve_by_repeated_squaring(transitions: DataFrame) -> DataFrame:
    """Sum the powers of the transition matrix, doubling the number of terms with each self-join."""
    traffic = transitions.groupBy("i").agg(F.sum("taken").alias("traffic"))
    initial_paths = skew_join(transitions, traffic, "i").selectExpr(
        "i", "j", "taken / traffic AS power", "power AS visits"
    )
    paths = materialize(initial_paths, "paths")
    while not paths.filter(F.col("power") > TOLERANCE).isEmpty():
        prefixes = paths.selectExpr("i", "j AS via", "power AS chance")
        extended_paths = skew_join(
            prefixes, paths.withColumnRenamed("i", "via"), "via", "inner"
        ).selectExpr("i", "j", "chance * power AS power", "chance * visits AS visits")
        sum_exprs = (F.sum(name).alias(name) for name in ("power", "visits"))
        all_paths = union_by_name([extended_paths, paths.drop("power")])
        paths = materialize(all_paths.groupBy("i", "j").agg(*sum_exprs), "paths")
    share_expr = F.expr(
        f"sum(if(j = '{WON}', visits, 0)) / (1 + sum(if(j = i, visits, 0))) AS share"
    )
    shares = paths.groupBy("i").agg(share_expr).join(traffic, "i")
    return shares.selectExpr("i AS channel_id", "traffic * share AS wins")
