"""Allocate exact block quotas to shards using a tree of multivariate hypergeometric draws, entirely in Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from tidewire.functions.binding import bind
from tidewire.llm.frames import deterministic_uniform
from tidewire.workspace import materialize

_QUOTAS_TYPE = "array<struct<pool: long, first: long, blocks: long>>"
_MAX_STD_DEVS = 10
_LEVELS_PER_STEP = 6


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the population's ``successes`` appear in ``draws`` draws without replacement.

    A single pass over the outcomes tracks their unnormalized log probability and selects one with the Gumbel-max
    trick. Outcomes beyond ten standard deviations are skipped, as their probability is negligible in double
    precision. The result is deterministic for a given ``seed``.
    """
    success_rate = successes / greatest(population, lit(1))
    margin = _MAX_STD_DEVS * (sqrt(draws * success_rate * (1 - success_rate)) + 3)
    min_outcome = greatest(
        lit(0), draws - (population - successes), floor(draws * success_rate - margin)
    )
    max_outcome = least(successes, draws, ceil(draws * success_rate + margin))

    def score_outcome(state: Column, outcome: Column) -> Column:
        score = state["log_chance"] - log(-log(deterministic_uniform(seed, outcome)))
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        return _state_struct(
            state["log_chance"] + log(pmf_ratio),
            greatest(state["best"], _choice_struct(score, outcome)),
        )

    initial_state = _state_struct(
        lit(0.0), _choice_struct(lit(float("-inf")), min_outcome)
    )
    return aggregate(
        sequence(min_outcome, max_outcome),
        initial_state,
        score_outcome,
        lambda state: state["best"]["outcome"],
    )


def allocate_quotas(roots: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split the ``quotas`` (pool, first, blocks) of each ``tree`` among shards as a uniform random permutation would.

    Each node covers a range of shards and allocates a proportional share of its blocks to the lower half. The
    per-pool counts come from one multivariate hypergeometric draw. Returns ``tree``, ``shard``, ``pool`` and a range
    of ``blocks`` slots starting at ``first``. A pool's ranges are disjoint and add up to its quota.
    """
    nodes = roots.select(
        "tree",
        lit(0).alias("low"),
        lit(shards).alias("high"),
        col("quotas").cast(_QUOTAS_TYPE),
    )
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STEP == 0:
            nodes = materialize(nodes).repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "tree", "low"
            )
        nodes = nodes.select("tree", inline(_split_node(seed)))
    return nodes.select("tree", col("low").alias("shard"), inline("quotas"))


def _split_node(seed: int) -> Column:
    low = col("low")
    high = col("high")
    quotas = col("quotas")
    middle = shiftright(low + high, 1)
    node_seed = xxhash64(lit(seed), "tree", low, high)
    total_blocks = aggregate(
        quotas["blocks"], lit(0).cast("long"), lambda acc, blocks: acc + blocks
    )
    # Use stochastic rounding so that the leftover block doesn't always go to the same half.
    lower_blocks = floor(
        total_blocks * (middle - low) / (high - low) + deterministic_uniform(node_seed)
    )

    def sample_pool(state: Column, quota: Column) -> Column:
        pool_count = sample_hypergeometric(
            state["population"],
            quota["blocks"],
            state["draws"],
            xxhash64(node_seed, quota["pool"]),
        )
        remaining = state["population"] - quota["blocks"]
        return bind(
            pool_count,
            lambda n: _urn_struct(
                remaining, state["draws"] - n, concat(state["drawn"], array(n))
            ),
        )

    def build_children(lower_counts: Column) -> Column:
        lower = zip_with(
            quotas,
            lower_counts,
            lambda quota, n: _quota_struct(quota, quota["first"], n),
        )
        upper = zip_with(
            quotas,
            lower_counts,
            lambda quota, n: _quota_struct(
                quota, quota["first"] + n, quota["blocks"] - n
            ),
        )
        children = array(
            _node_struct(low, middle, lower), _node_struct(middle, high, upper)
        )
        return F.filter(children, lambda child: size(child["quotas"]) > 0)

    initial_state = _urn_struct(total_blocks, lower_blocks, array().cast("array<long>"))
    return aggregate(
        quotas, initial_state, sample_pool, lambda state: build_children(state["drawn"])
    )


def _state_struct(log_prob: Column, best: Column) -> Column:
    return struct(log_prob.alias("log_chance"), best.alias("best"))


def _choice_struct(score: Column, outcome: Column) -> Column:
    return struct(score.alias("key"), outcome.cast("long").alias("outcome"))


def _urn_struct(population: Column, draws: Column, drawn_counts: Column) -> Column:
    return struct(
        population.alias("population"),
        draws.alias("draws"),
        drawn_counts.alias("drawn"),
    )


def _quota_struct(quota: Column, first_slot: Column, num_blocks: Column) -> Column:
    return struct(
        quota["pool"].alias("pool"),
        first_slot.alias("first"),
        num_blocks.alias("blocks"),
    )


def _node_struct(low: Column, high: Column, quotas: Column) -> Column:
    nonzero_quotas = F.filter(quotas, lambda quota: quota["blocks"] > 0)
    return struct(low.alias("low"), high.alias("high"), nonzero_quotas.alias("quotas"))
