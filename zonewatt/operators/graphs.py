"""Propagate values through many directed graphs at once (e.g. one flow network per hour) by node elimination.

The input has one row per `graph` id and `node`, with `inflows` as an array of (`source`, `amount`). Each node's value
is an equation over its sources' values, stored as one row per *term*. The *constant term* has a null source.

Each iteration selects non-adjacent nodes with low in-degree as *pivots*. A join substitutes each pivot's equation
wherever it is referenced, permanently eliminating it as a source. A chain loses a third of its nodes per iteration,
and a cycle shrinks to a self-loop, which cancels out. Every iteration eliminates at least one node per graph, which
guarantees termination. No task ever holds a whole graph or all neighbours of a high-degree node.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.operators.skew import join_lookup
from zonewatt.workspace import materialize, scratch_space

NODE_KEY = ["graph", "node"]
SOURCE_KEY = ["graph", "source"]


class _EliminationRules(NamedTuple):
    """Rules for classifying, substituting and merging one type of equation.

    `judge` flags nodes as `solved` by their constant term or `eligible` as pivots. `through` computes a term's
    values after its source is replaced by a `pivot` term. `merge` aggregates terms with the same source.
    """

    judge: Callable[[DataFrame], DataFrame]
    through: dict[str, Column]
    merge: Callable[[Column], Column]


def compute_hop_counts(nodes: DataFrame, is_origin: Column) -> DataFrame:
    """Compute the minimum number of `hops` from each graph's origin to every reachable node.

    As in breadth-first search, the nearest unsolved nodes have their final distance. Other nodes become pivots
    only if they have one or two sources, which shortens long chains without making a mesh denser.
    """

    def classify_nodes(equations: DataFrame) -> DataFrame:
        min_hops = equations.groupBy("graph").agg(
            F.min(F.when(~F.col("replaced"), F.col("own"))).alias("nearest")
        )
        is_solved = (F.col("n_sources") == 0) | (F.col("own") <= F.col("nearest") + 1)
        flags = {"solved": is_solved, "eligible": F.col("n_sources") <= 2}
        return join_lookup(equations, min_hops, ["graph"]).withColumns(flags)

    terms = _build_equation_terms(
        nodes, amount=(F.when(is_origin, 0.0).otherwise(math.inf), F.lit(1.0))
    )
    distances = _solve_by_elimination(
        terms,
        _EliminationRules(
            classify_nodes, {"amount": F.col("amount") + F.col("pivot.amount")}, F.min
        ),
    )
    return distances.filter(F.col("amount") < math.inf).select(
        *NODE_KEY, F.col("amount").cast("int").alias("hops")
    )


def compute_mix_shares(nodes: DataFrame) -> DataFrame:
    """Compute the `share` of each node's mix that traces back to `marked` supply, assuming proportional sharing.

    Each node mixes its own positive `supply`, of which `marked` is the traced amount, with its inflows. Inflows
    from nodes outside the graph are ignored. The algorithm is subtraction-free, so it stays numerically stable even
    for nearly closed cycles (Grassmann, Taksar and Heyman, 1985).
    """

    def classify_nodes(equations: DataFrame) -> DataFrame:
        # Inflows too small to affect the floating-point total cannot affect the share either.
        return equations.withColumns(
            {"solved": F.col("own") == F.col("total"), "eligible": F.lit(True)}
        )

    weight = F.col("amount") / F.col("pivot.total")
    terms = _build_equation_terms(
        nodes,
        amount=(F.col("supply"), F.col("amount")),
        marked=(F.col("marked"), F.lit(0)),
    )
    substitutions = {
        name: weight * F.col(f"pivot.{name}") for name in ("amount", "marked")
    }
    mixes = _solve_by_elimination(
        terms, _EliminationRules(classify_nodes, substitutions, F.sum)
    )
    return mixes.select(
        *NODE_KEY, F.least(F.col("marked") / F.col("amount"), F.lit(1.0)).alias("share")
    )


def _build_equation_terms(
    nodes: DataFrame, **values: tuple[Column, Column]
) -> DataFrame:
    """Build one row per equation term. `values` maps column names to (constant term, inflow term) expressions."""
    constant_columns, inflow_columns = (
        [pair[i].cast("double").alias(name) for name, pair in values.items()]
        for i in (0, 1)
    )
    inflows = nodes.select(*NODE_KEY, F.inline("inflows")).join(
        nodes.select(NODE_KEY).toDF(*SOURCE_KEY), SOURCE_KEY, "left_semi"
    )
    inflows = inflows.filter(F.col("source") != F.col("node")).select(
        *NODE_KEY, "source", *inflow_columns
    )
    return inflows.unionByName(
        nodes.select(*NODE_KEY, *constant_columns), allowMissingColumns=True
    ).withColumn("replaced", F.lit(False))


def _solve_by_elimination(terms: DataFrame, rules: _EliminationRules) -> DataFrame:
    """Eliminate pivots until all equations are solved, and return each node's final constant term."""
    solutions = []
    with scratch_space(terms.sparkSession, "terms") as scratch:
        terms, n_terms = scratch.save_counted(terms)
        while n_terms or not solutions:
            candidates = scratch.save(
                _find_pivot_candidates(terms, rules, seed=len(solutions))
            )
            pivots = scratch.save(_select_pivot_terms(terms, candidates))
            solutions.append(pivots.filter("solved").select(*NODE_KEY, *rules.through))
            previous_terms, (terms, n_terms) = terms, scratch.save_counted(
                _substitute_pivots(terms, pivots, rules)
            )
            scratch.discard(previous_terms, candidates)
        return materialize(reduce(DataFrame.union, solutions), "solved_nodes")


def _find_pivot_candidates(
    terms: DataFrame, rules: _EliminationRules, seed: int
) -> DataFrame:
    """Return candidate pivots with a `rank`. Between adjacent candidates, the lower rank takes priority."""
    equations = terms.groupBy(*NODE_KEY, "replaced").agg(
        F.count("source").alias("n_sources"),
        F.sum("amount").alias("total"),
        F.max(F.when(F.isnull("source"), F.col("amount"))).alias("own"),
    )
    # Rank solved nodes first: they are removed in this iteration, so downstream pivots must not reintroduce them.
    rank = F.expr(
        f"struct(NOT solved AS open, n_sources, xxhash64({seed}, node) AS draw, node)"
    )
    candidates = rules.judge(equations).filter("solved OR eligible AND NOT replaced")
    return candidates.select(*NODE_KEY, "total", "solved", rank.alias("rank"))


def _select_pivot_terms(terms: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the constant terms of solved nodes, and all terms of other candidates with no lower-ranked neighbour."""
    ranks = candidates.select(*NODE_KEY, "rank")
    conflicts = terms.join(ranks.filter("rank.open"), NODE_KEY).join(
        ranks.toDF(*SOURCE_KEY, "source_rank"), SOURCE_KEY
    )
    excluded = conflicts.select(
        "graph", F.greatest("rank", "source_rank")["node"].alias("node")
    ).distinct()
    pivots = join_lookup(
        terms,
        candidates.drop("rank").join(excluded, NODE_KEY, "left_anti"),
        NODE_KEY,
        "inner",
    )
    return pivots.filter(F.isnull("source") | ~F.col("solved"))


def _substitute_pivots(
    terms: DataFrame, pivots: DataFrame, rules: _EliminationRules
) -> DataFrame:
    """Substitute the pivots into the equations of the unsolved nodes, and return the resulting terms."""
    pivot_flags = pivots.filter(F.isnull("source")).select(*NODE_KEY, "solved")
    pivot_lookup = pivots.select(
        *NODE_KEY, F.struct("source", "total", *rules.through)
    ).toDF(*SOURCE_KEY, "pivot")

    def replace_if_pivot(name: str, value: Column) -> Column:
        return F.when(F.isnull("pivot"), F.col(name)).otherwise(value).alias(name)

    return (
        terms.join(pivot_flags, NODE_KEY, "left")
        .filter("solved IS NOT TRUE")
        .join(pivot_lookup, SOURCE_KEY, "left")
        .select(
            *NODE_KEY,
            (F.col("replaced") | F.isnotnull("solved")).alias("replaced"),
            replace_if_pivot("source", F.col("pivot.source")),
            *(replace_if_pivot(name, value) for name, value in rules.through.items()),
        )
        .filter(~F.equal_null("source", "node"))
        .groupBy(*NODE_KEY, "source", "replaced")
        .agg(*(rules.merge(F.col(name)).alias(name) for name in rules.through))
    )
