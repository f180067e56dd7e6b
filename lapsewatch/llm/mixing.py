"""Mix sources to target weights by balanced sampling of whole documents.

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. The cube method rounds these probabilities so that the source's word and document
totals both match their expected values. The flight phase runs on blocks of bounded size, regardless
of source size. Each block leaves at most two documents undecided. These are merged across blocks
for further flight phases, until at most two per source remain for the landing phase. Only ids and
sizes are shuffled, and duplicate rows are sampled as one unit.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm import cube
from lapsewatch.llm.arrays import iter_utf8_bytes
from lapsewatch.llm.copies import allocate_copies, replicate_rows
from lapsewatch.llm.frames import document_key, settle
from lapsewatch.operators.skew import salted_join

# A sample is redrawn if it deviates from its target by more than this fraction.
_SIZE_TOLERANCE = 0.005


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weigh`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``; a null
    weight counts as 0. A budget of ``total_share`` times the total word count is allocated to the
    sources by weight, with each capped at ``max_epochs`` times its own size. ``block_rows`` is the
    approximate number of documents per flight phase block.
    """

    weigh: Callable[[DataFrame], DataFrame]
    total_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    block_rows: int = 1000

    def __post_init__(self):
        if (
            self.total_share < 0
            or self.max_epochs < 1
            or self.block_rows < 2 * cube.NUM_CONSTRAINTS
        ):
            raise ValueError(
                "expected total_share >= 0, max_epochs >= 1 and block_rows >= 4"
            )


def cycle_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns ``weights`` to sources round-robin.

    Sources are sorted in code point order, nulls last.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        partitioned = sources.repartitionByRange(order)
        partitioned = settle(partitioned.withColumn("part", F.spark_partition_id()))
        running_count = F.sum("count").over(Window.orderBy("part"))
        offsets = (
            partitioned.groupBy("part")
            .count()
            .withColumn("before", running_count - F.col("count"))
        )
        rank = (
            F.col("before")
            + F.row_number().over(Window.partitionBy("part").orderBy(order))
            - 1
        )
        weight = F.lit([float(value) for value in weights])[
            (rank % len(weights)).cast("int")
        ]
        with_offsets = partitioned.join(F.broadcast(offsets), "part")
        return with_offsets.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan for each row of ``docs`` (``doc_id``, ``text``, ``source``).

    The columns are ``doc_id``, ``size`` (in words), ``source_size``, the source's ``target``,
    ``taken`` (words sampled), ``copies`` and ``source``. A source deviates from its target by at
    most half of one document. A null source is treated as a separate source, a null text has size
    0, and a source with no words is not sampled. Duplicate rows and rows with a null id count as
    regular documents. The result depends only on the rows and the config, not on partitioning.
    """
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    doc_sizes = _compute_document_sizes(docs)
    plan = allocate_copies(
        doc_sizes.select("doc"), _sample_copy_counts(doc_sizes, config)
    )
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from :func:`plan_mix`."""
    copy_counts = _sample_copy_counts(_compute_document_sizes(docs), config).select(
        "doc", "n_rows", "copies"
    )
    return replicate_rows(docs, copy_counts, "source")


def source_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    The excess from capped sources is redistributed to the others by weight until no source exceeds
    its cap. Each iteration runs one aggregation; the table is never collected to the driver.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    @F.arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            (len(text.split()) for text in iter_utf8_bytes(texts)), pa.int64()
        )

    return settle(
        docs.select(document_key("source"), "source", count_words("text").alias("size"))
    )


def _sample_copy_counts(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per ``doc``, with the total ``copies`` across its ``n_rows`` input rows."""
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / config.block_rows).alias("blocks"),
    )
    sources = settle(config.weigh(sources))
    targets = source_targets(sources, config.total_share, config.max_epochs)

    # Wrap the source in a struct to make the join null-safe.
    stratum = F.struct("source").alias("stratum")
    lookup = targets.select(stratum, "source_size", "target", "blocks")
    units = (
        doc_sizes.groupBy(*doc_sizes.columns)
        .agg(F.count("*").alias("n_rows"))
        .select("*", stratum)
    )
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * F.col(
        "n_rows"
    )
    undecided = salted_join(units, lookup, "stratum", spread_by="doc").select(
        *doc_sizes.columns,
        "n_rows",
        "source_size",
        "target",
        "blocks",
        F.floor(expected).alias("certain"),
        (expected - F.floor(expected)).alias("chance"),
        F.xxhash64("doc", F.lit(config.seed)).alias("lot"),
    )
    decided = _round_probabilities(
        undecided, sources.agg(F.max("blocks")).first()[0] or 1, config
    )
    return decided.withColumn(
        "copies", F.col("certain") + F.col("chance").cast("bigint")
    )


def _round_probabilities(
    units: DataFrame, max_blocks: int, config: MixConfig
) -> DataFrame:
    """Round every ``chance`` to 0 or 1. ``blocks`` is the number of blocks in a row's source."""
    blocks = units.withColumn("block", F.pmod("lot", "blocks")).groupBy(
        "source", "block"
    )
    rounded = blocks.applyInArrow(_run_block_flight_phase, units.schema)
    if max_blocks == 1:
        return rounded
    rounded = settle(rounded)
    fan_in = config.block_rows // cube.NUM_CONSTRAINTS
    is_decided = F.col("chance").isin(0.0, 1.0)
    undecided = rounded.filter(~is_decided).withColumn(
        "blocks", F.ceil(F.col("blocks") / fan_in)
    )
    return rounded.filter(is_decided).union(
        _round_probabilities(undecided, -(-max_blocks // fan_in), config)
    )


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block = block.drop_columns("block").sort_by(
        [("lot", "ascending"), ("chance", "ascending")]
    )
    sizes = block["size"].to_numpy()
    num_blocks = block["blocks"][0].as_py()
    rng = np.random.default_rng([block["lot"][0].as_py() % 2**64, num_blocks])
    probs = block["chance"].to_numpy()
    if num_blocks > 1:
        probs = cube.run_flight_phase(probs, sizes, rng)
    else:
        probs = cube.draw_balanced_sample(
            probs, sizes, rng, _SIZE_TOLERANCE * block["target"][0].as_py()
        )
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probs)
    )
