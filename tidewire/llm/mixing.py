"""Mix sources to target weights and shuffle them into shards, using only DataFrame functions.

Each source is sampled in random order, over several epochs if needed, until it reaches its target. That stream is
split into blocks. A hypergeometric splitting tree allocates each source's block count across the shards. Each shard
then takes its quota from a permutation of each source's blocks and shuffles its rows. All planning runs on narrow
rows; the texts are joined back at the end.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tidewire.llm.frames import (
    ceil_div,
    temp_column_name,
    stored,
    deterministic_uniform,
)
from tidewire.llm.hypergeometric import allocate_quotas
from tidewire.operators.sequences import number_rows
from tidewire.workspace import broadcast_if_small, materialize

# Modular multiplication by a prime larger than any block count permutes the blocks.
_LARGE_PRIME = 2870177450012600261


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: the output has ``share`` times the corpus's words, with at most ``max_epochs`` epochs per source.

    A shard has about ``shard_words`` words, in blocks of ``block_rows`` rows. Each splitting tree node is stored in
    one row, so more than ``tree_sources`` sources are spread over several trees, each filling all shards evenly.
    """

    share: float = 1.0
    max_epochs: int = 3
    shard_words: int = 1 << 21
    block_rows: int = 16
    tree_sources: int = 1024
    seed: int = 0


@stored
def cycling_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = number_rows(
        materialize(documents.select("source").distinct()),
        [asc_nulls_last("source")],
        "n",
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        ((col("n") - 1) % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


@stored
def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, ``target`` and assigned ``shards``.

    The word budget is split by ``weights`` (source, weight). Whatever a source cannot supply within its epoch limit
    is redistributed to the others. Documents are sampled whole, to within half a document of the source's target,
    and all of a source's documents are used before any repeats. The result is deterministic for any partitioning.

    A null source is treated as its own source, and sources without a positive weight are not sampled. A null text
    has size 0. Duplicate rows are separate documents, ids may be null or non-unique, and other columns only affect
    the row fingerprint.
    """
    size = (
        coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))
        .cast("long")
        .alias("size")
    )
    row_id = monotonically_increasing_id().alias("row")
    df = materialize(
        documents.select(
            "doc_id",
            _source_join_key(),
            size,
            _row_fingerprint().alias("fingerprint"),
            row_id,
        )
    )
    targets = _compute_targets(df, weights, config)
    df = materialize(
        _sample_to_targets(df.join(broadcast_if_small(targets), "source"), config.seed)
    )

    epoch = explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    samples = df.where(col("copies") > 0).select(
        "row", "pool", "pool_rows", "rank", epoch
    )
    block = floor((col("epoch") * col("pool_rows") + col("rank")) / config.block_rows)
    samples = samples.withColumn("block", block).join(
        _assign_blocks_to_shards(df, config), ["pool", "block"]
    )
    assignments = samples.groupBy("row").agg(
        sort_array(collect_list("shard")).alias("shards")
    )
    shards = coalesce("shards", array().cast("array<int>")).alias("shards")
    return df.join(assignments, "row", "left").select(
        "doc_id", "size", "source_size", "target", shards, "fingerprint"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    shard_column: str = "shard",
) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, one per sampled copy, grouped by shard and shuffled within each.

    Adds or replaces ``shard_column`` with the shard number. All rows of a shard are in the same partition.
    """
    key_col = temp_column_name()
    shard_col = temp_column_name()
    sort_col = temp_column_name()
    samples = plan_mix(documents, weights, config).select(
        "fingerprint", posexplode("shards")
    )
    sort_key = xxhash64(lit(config.seed), "fingerprint", "pos")
    samples = samples.select("fingerprint", "col", sort_key).toDF(
        key_col, shard_col, sort_col
    )
    mixed = (
        documents.withColumn(key_col, _row_fingerprint())
        .dropDuplicates([key_col])
        .join(samples, key_col)
    )
    mixed = (
        mixed.drop(key_col)
        .repartition(shard_col)
        .sortWithinPartitions(shard_col, sort_col)
    )
    return mixed.withColumn(shard_column, col(shard_col)).drop(shard_col, sort_col)


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("source")


def _row_fingerprint() -> Column:
    return unhex(md5(to_json(struct("*"), {"ignoreNullFields": "false"})))


def _compute_targets(df: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``source`` with its numeric id ``pool``, ``pool_rows``, ``source_size`` and ``target`` word count."""
    weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = df.groupBy("source").agg(
        count("*").alias("pool_rows"), F.sum("size").alias("source_size")
    )
    sources = number_rows(
        materialize(sources.join(weights, "source", "left")), [col("source")], "pool"
    )
    weight = greatest("weight", lit(0.0))
    max_words = col("source_size") * float(config.max_epochs)

    # Water-filling: `scale` is words per unit of weight. Each pass redistributes the budget capped sources cannot use.
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        remaining_budget = config.share * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", least(max_words, weight * scale)).drop(
                "weight"
            )
        scale = next_scale


def _sample_to_targets(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's random ``rank`` within its source and the number of ``copies`` needed to reach the target.

    A source of n rows is split into about sqrt(n) buckets, so no window partition holds more than about sqrt(n)
    rows.
    """
    df = df.withColumn("draw", deterministic_uniform(lit(seed), "fingerprint"))
    df = df.withColumn("stretch", floor(col("draw") * ceil(sqrt("pool_rows"))))
    buckets = df.groupBy("pool", "stretch").agg(
        count("*").alias("n"), F.sum("size").alias("words")
    )
    source_window = (
        Window.partitionBy("pool")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = [
        (F.sum(name).over(source_window) - col(name)).alias(f"{name}_before")
        for name in ("n", "words")
    ]
    df = df.join(buckets.select("pool", "stretch", *offsets), ["pool", "stretch"])

    bucket_window = Window.partitionBy("pool", "stretch").orderBy("draw", "fingerprint")
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    # A copy is sampled if its midpoint falls before the target in the concatenation of all epochs.
    midpoint = (
        col("words_before") + F.sum("size").over(running_window) - col("size") / 2
    )
    copies = greatest(ceil(try_divide(col("target") - midpoint, "source_size")), lit(0))
    ranked = df.withColumns(
        {
            "rank": col("n_before") + count("*").over(running_window) - 1,
            "copies": copies,
        }
    )
    return ranked.drop("source", "draw", "stretch", "n_before", "words_before")


def _assign_blocks_to_shards(df: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of every ``pool``."""
    words = F.sum(col("copies") * col("size")).alias("words")
    quotas = df.groupBy("pool").agg(
        ceil_div(F.sum("copies"), config.block_rows).alias("quota"), words
    )
    quotas = materialize(quotas.where(col("quota") > 0))
    n_sources, total_words = quotas.agg(count("*"), zeroifnull(F.sum("words"))).first()
    n_shards = max(-(-total_words // config.shard_words), 1)
    n_trees = max(-(-n_sources // config.tree_sources), 1)

    by_tree = quotas.groupBy(pmod(xxhash64("pool"), lit(n_trees)).alias("tree"))
    roots = by_tree.agg(
        sort_array(collect_list(struct("pool", lit(0), "quota"))).alias("quotas")
    )
    slot = explode(sequence("first", col("first") + col("blocks") - 1)).alias("slot")
    slots = (
        allocate_quotas(roots, n_shards, config.seed)
        .join(broadcast_if_small(quotas), "pool")
        .select("*", slot)
    )
    permuted = col("slot").cast("decimal(18,0)") * _LARGE_PRIME + F.hash(
        lit(config.seed), "pool"
    )
    return slots.select(
        "pool", pmod(permuted, "quota").cast("long").alias("block"), "shard"
    )
