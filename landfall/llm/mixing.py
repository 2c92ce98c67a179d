"""Mix data sources to target weights using weighted fair queueing.

Each source's documents are reshuffled for every epoch. A document's virtual finish time is the source's cumulative
word count up to and including it, divided by the source's target. Sorting all documents by finish time interleaves
the sources proportionally at every point, and the mix is the longest prefix of that order that fits the budget.

Both cumulative sums are computed over range partitions, so a skewed source is spread across as many tasks as needed.
Only ids and sizes are sorted, never texts. The shuffle order is hash-based, so reruns are deterministic.

A document's size is its word count, where a word is a run of characters other than ASCII whitespace. Documents with
null text or no words are never selected. A null source is treated as a separate source. Duplicate rows and rows
with a null ``doc_id`` are treated like any other row.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from landfall.functions.columns import unique_column_name
from landfall.llm.tables import repeat_rows, row_key
from landfall.llm.tasks import map_texts
from landfall.llm.words import Words
from landfall.operators.joins import join_lookup
from landfall.operators.ranking import with_exclusive_cumsum
from landfall.sources.scratch import materialize, materialized

# Non-null join key that sorts sources by code point, nulls last.
_SOURCE_KEY = "coalesce(concat('+', source), '-')"
_QUEUE_ORDER_COLUMNS = ["source_key", "epoch", "draw"]
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix.

    Attributes:
        sizes: One record per input ``row``, with its ``doc_id``, ``source_key`` and ``size``.
        sources: One record per ``source_key``, with its ``source_size`` and ``target``.
        queue: One record per ``row`` and queued ``epoch``, with its ``doc_id``, ``source_key``, ``size``,
            ``draw`` (its shuffle hash for that epoch), ``start`` (its word offset in the mix) and ``is_taken``.
        seed: The seed for the shuffle hashes.
    """

    sizes: DataFrame
    sources: DataFrame
    queue: DataFrame
    seed: int

    @property
    def schedule(self) -> DataFrame:
        """The selected queue entries: ``row``, ``doc_id``, ``epoch``, ``size`` and ``start``."""
        return self.queue.where("is_taken").select(
            "row", "doc_id", "epoch", "size", "start"
        )

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``copies`` per input row."""
        return join_lookup(
            self._with_copies(), self.sources, ["source_key"]
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each document once per selection. ``docs`` must be the input the mix was planned for.

        The mix selects a prefix of each source's queue. A document's shuffle hash determines whether it falls
        before the cutoff, so only one row per source is joined to the texts, regardless of the document count.
        """
        cutoffs = materialize(self._cuts())
        key, epoch, cutoff, tie = temp_cols = [
            unique_column_name(docs, name) for name in (*_QUEUE_ORDER_COLUMNS, "tie")
        ]
        keyed = docs.where(
            col("text").cast("string").rlike(_WORD_CHARACTER)
        ).withColumn(key, expr(_SOURCE_KEY))
        shuffle_hash = _seeded_hash(self.seed, col(epoch), _row_key_with_source())
        is_included = when(col(tie), shuffle_hash < col(cutoff)).otherwise(
            shuffle_hash <= col(cutoff)
        )
        with_cutoffs = join_lookup(keyed, cutoffs.toDF(*temp_cols), [key], "inner")
        mixed = repeat_rows(
            with_cutoffs, col(epoch) - 1 + is_included.cast("int")
        ).drop(*temp_cols)
        tied_cutoffs = cutoffs.where("splits_a_tie")
        if not tied_cutoffs.count():
            return mixed
        # Duplicate rows share a hash. If the cutoff splits them, keep one and repeat it once per selected duplicate.
        tied = join_lookup(
            self.queue.where("is_taken"),
            tied_cutoffs,
            _QUEUE_ORDER_COLUMNS,
            "left_semi",
        )
        with_counts = join_lookup(
            keyed,
            tied.groupBy(*_QUEUE_ORDER_COLUMNS).count().toDF(*temp_cols),
            [key],
            "inner",
        )
        at_cutoff = with_counts.where(shuffle_hash == col(cutoff)).dropDuplicates([key])
        return mixed.union(repeat_rows(at_cutoff, col(tie)).drop(*temp_cols))

    def _cuts(self) -> DataFrame:
        """Return each source's last selected queue position, and whether an unselected row ties with it."""
        position = struct("epoch", "draw")
        is_taken = col("is_taken")
        return (
            self.queue.groupBy("source_key")
            .agg(
                F.max(when(is_taken, position)).alias("taken"),
                F.min(when(~is_taken, position)).alias("waiting"),
            )
            .where("taken IS NOT NULL")
            .selectExpr("source_key", "taken.*", "taken <=> waiting AS splits_a_tie")
        )

    def _with_copies(self) -> DataFrame:
        copy_counts = self.schedule.groupBy("row").agg(count("*").alias("copies"))
        return self.sizes.join(copy_counts, "row", "left").fillna({"copies": 0})


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan which documents to select, how many times and in which order.

    Args:
        docs: Rows with ``doc_id``, ``text`` and ``source``.
        weights: Rows with ``source`` and ``weight``. Sources without a positive weight are excluded.
        share: The word budget, as a multiple of the total word count.
        max_epochs: Maximum copies of a document. A source's shortfall is redistributed to the others by weight.
        seed: Seed for the shuffle order.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    keyed = docs.select(
        expr("bigint(doc_id) AS doc_id"),
        _row_key_with_source().alias("row_key"),
        expr(f"{_SOURCE_KEY} AS source_key"),
        expr("string(text) AS text"),
    )
    word_counts = map_texts(
        keyed, _count_words, "doc_id long, row_key string, source_key string, size long"
    )
    sizes = materialize(word_counts.withColumn("row", monotonically_increasing_id()))
    positive_weights = weights.where("weight > 0").groupBy(
        expr(f"{_SOURCE_KEY} AS source_key")
    )
    source_stats = materialize(
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            positive_weights.agg(F.sum("weight").alias("weight")), "source_key", "left"
        )
        .selectExpr(
            "source_key", "source_size", "coalesce(double(weight), 0) AS weight"
        )
    )
    budget = share * (source_stats.agg(F.sum("source_size")).first()[0] or 0)
    sources = _allocate_budget(source_stats, budget, max_epochs)
    return MixPlan(
        sizes,
        sources,
        _schedule_documents(sizes, sources, budget, max_epochs, seed),
        seed,
    )


def round_robin_weights(docs: DataFrame, weight_cycle: tuple[float, ...]) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.selectExpr("source", f"{_SOURCE_KEY} AS source_key").distinct()
    numbered = with_exclusive_cumsum(sources, ["source_key"], lit(1), "number")
    weight = get(
        lit(list(weight_cycle)), (col("number") % len(weight_cycle)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def _row_key_with_source() -> Column:
    return concat(row_key(), expr(_SOURCE_KEY))


def _seeded_hash(seed: int, epoch: Column, key: Column) -> Column:
    return xxhash64(lit(seed), epoch, key)


def _count_words(batch: pa.RecordBatch) -> list:
    return [*batch.drop_columns("text").columns, Words.split(batch["text"]).counts]


def _allocate_budget(
    source_stats: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until no more sources hit capacity."""
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    level = 0.0
    while True:
        capped = capacity < level * weight
        used, active_weight = source_stats.agg(
            F.sum(when(capped, capacity)), F.sum(when(~capped, weight))
        ).first()
        next_level = (budget - (used or 0)) / active_weight if active_weight else level
        if next_level <= level:
            return source_stats.select(
                "source_key",
                "source_size",
                least(capacity, level * weight).alias("target"),
            )
        level = next_level


@materialized
def _schedule_documents(
    sizes: DataFrame, sources: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    epochs = least(floor(col("target") / col("source_size")) + 1, lit(max_epochs)).cast(
        "int"
    )
    active_sources = sources.where("target > 0").withColumn("epochs", epochs)
    source_offsets = with_exclusive_cumsum(
        active_sources, ["source_key"], expr("epochs * source_size"), "offset"
    )
    queued = (
        join_lookup(sizes.where("size > 0"), source_offsets, ["source_key"], "inner")
        .withColumn("epoch", explode(sequence(lit(1), "epochs")))
        .withColumn("draw", _seeded_hash(seed, col("epoch"), col("row_key")))
        .select(
            "row", "doc_id", "size", "source_key", "target", "offset", "epoch", "draw"
        )
    )
    finish_times = with_exclusive_cumsum(
        queued, [*_QUEUE_ORDER_COLUMNS, "row"], col("size"), "before"
    ).selectExpr(
        "row",
        "doc_id",
        "size",
        *_QUEUE_ORDER_COLUMNS,
        "(before - offset + size) / target AS finish",
    )
    return (
        with_exclusive_cumsum(
            finish_times, ["finish", "draw", "row"], col("size"), "start"
        )
        .withColumn("is_taken", col("start") + col("size") <= budget)
        .drop("finish")
    )
