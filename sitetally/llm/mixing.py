"""Mix sources to target weights by balanced sampling.

Uses the cube method of Deville and Tillé (2004), with the fast flight phase of Chauvet and Tillé (2006).
Each document is sampled ``target / source_size`` times in expectation. The integer part of that rate gives the
guaranteed copies, and the fractional part is the inclusion probability of one more. These probabilities follow a
random walk that preserves the source's word and document counts, until at most two are neither 0 nor 1. Blocks
run the flight phase in parallel, and their undecided documents are merged for the next round.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sitetally import storage
from sitetally.llm import corpus

_BLANK = r"[\x20\x09-\x0D]"
_FILLED = r"[^\x20\x09-\x0D]"
_EPSILON = 1e-9
_BATCH_ROWS = 10_000


def plan_mix(
    docs: DataFrame,
    weight_fn: Callable[[Column], Column],
    total: float = 1.0,
    most_repeats: int = 2,
    tolerance: float = 0.002,
    seed: int = 0,
    block_rows: int = 2_000,
) -> DataFrame:
    """Build a sampling plan that specifies how much of each document to include in the mix.

    A budget of ``total`` times the corpus word count is split across sources by ``weight_fn``, which receives the
    source column of a table with one row per source. Each ``target`` is capped at ``most_repeats`` times its
    ``source_size``, and the excess is redistributed by weight. Sources with a null or non-positive weight are not
    sampled.

    Returns one row per input row with its key, ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target``, number of full ``copies`` and words ``taken``. Documents are sampled whole unless that could miss a
    target by more than the relative ``tolerance``, in which case the last undecided one is truncated to fit.

    A null source forms its own group, and a null or empty text has size 0. Null ids pass through, duplicate rows
    are sampled separately, other columns are ignored, and empty input returns an empty result. The result is
    deterministic for the same rows and seed, regardless of row order or partitioning.
    """
    if total < 0 or most_repeats < 1 or block_rows < 4:
        raise ValueError(
            "total must not be negative, most_repeats at least 1 and block_rows at least 4"
        )
    word_count = F.regexp_count(corpus.sanitize_text(), F.lit(f"{_FILLED}+")).cast(
        "long"
    )
    with corpus.workspace(docs.sparkSession, "mix") as scratch_dir:
        columns = (
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            word_count.alias("size"),
        )
        doc_sizes = storage.stage(corpus.select_with_key(docs, *columns), scratch_dir)
        sources = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("rows")
        )
        sources = sources.withColumn(
            "weight", F.greatest(weight_fn(F.col("source")).cast("double"), F.lit(0.0))
        )
        sources = storage.stage(sources, scratch_dir)
        corpus_words, max_source_rows = sources.agg(
            F.sum("source_size"), F.max("rows")
        ).first()

        cap = F.col("source_size") * float(most_repeats)
        words_per_weight = _solve_words_per_weight(
            sources, cap, total * (corpus_words or 0)
        )
        targets = sources.withColumn(
            "target", F.least(cap, F.col("weight") * words_per_weight)
        )
        units = _build_sampling_units(doc_sizes, targets, seed, block_rows)

        decided, n_blocks = [], -(-(max_source_rows or 0) // block_rows)
        while n_blocks > 1:
            flight_result = storage.stage(
                _sample_blocks(units, _run_flight_phase), scratch_dir
            )
            decided.append(flight_result.where(F.col("chance") == 0))
            merged_block = F.floor(F.col("block") / (block_rows // 2))
            units = flight_result.where(F.col("chance") > 0).withColumn(
                "block", merged_block
            )
            n_blocks = -(-n_blocks // (block_rows // 2))
        decided.append(
            _sample_blocks(units, partial(_run_cube_method, tolerance=tolerance))
        )

        sampled_words = F.col("copies") * F.col("size") + F.round(
            F.col("chance") * F.col("size")
        ).cast("long")
        output_cols = [
            *corpus.DOC_KEY,
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            sampled_words.alias("taken"),
        ]
        return storage.stage(
            reduce(DataFrame.unionByName, decided).select(*output_cols)
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan from :func:`plan_mix`, returning one row per sampled copy with all columns of ``docs``."""
    join_keys = [*corpus.DOC_KEY, "origin"]
    source_hash = F.xxhash64(F.col("source").cast("string")).alias("origin")
    df = corpus.select_with_key(
        docs, source_hash, F.struct("*").alias("row")
    ).dropDuplicates(join_keys)
    remaining_words = (F.col("taken") - F.col("copies") * F.col("size")).alias("rest")
    df = df.join(
        plan.select(*corpus.DOC_KEY, source_hash, "copies", remaining_words), join_keys
    )

    words = F.split("row.text", f"(?<={_FILLED})(?={_BLANK})")
    truncated = corpus.with_text(
        F.col("row"),
        F.array_join(F.slice(words, 1, F.col("rest").cast("int")), ""),
        docs.columns,
    )
    full_copies = F.array_repeat("row", F.col("copies").cast("int"))
    return df.select(
        F.inline(
            F.when(
                F.col("rest") > 0, F.concat(full_copies, F.array(truncated))
            ).otherwise(full_copies)
        )
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the words per unit of weight at which the capped targets sum to the budget or all reach their caps."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_rate = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _build_sampling_units(
    doc_sizes: DataFrame, targets: DataFrame, seed: int, block_rows: int
) -> DataFrame:
    """Assign each document its guaranteed ``copies``, the ``chance`` of one more, and a random block and sort key."""
    joined = doc_sizes.join(
        targets.withColumnRenamed("source", "name"),
        F.col("source").eqNullSafe(F.col("name")),
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    random_key = F.xxhash64(F.lit(seed), "mark", "source")
    block = F.pmod(random_key, F.ceil(F.col("rows") / block_rows))
    sampling_cols = {
        "copies": F.floor(rate),
        "chance": rate - F.floor(rate),
        "draw": random_key,
        "block": block,
    }
    return joined.withColumns(sampling_cols).drop("name", "rows", "weight")


def _sample_blocks(
    units: DataFrame, sampler: Callable[[Iterable[dict], random.Random], Iterator[dict]]
) -> DataFrame:
    """Stream each block of each source through ``sampler``, which buffers at most three documents at a time."""
    schema = to_arrow_schema(units.schema)

    def sample_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, block in groupby(rows, itemgetter("source", "block")):
            first_row = next(block)
            yield from sampler(
                chain([first_row], block), random.Random(first_row["draw"])
            )

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled = sample_rows(batches)
        while rows := list(islice(sampled, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    sorted_units = units.repartition("source", "block").sortWithinPartitions(
        "source", "block", "draw"
    )
    return sorted_units.mapInArrow(sample_partition, units.schema)


def _run_flight_phase(units: Iterable[dict], dice: random.Random) -> Iterator[dict]:
    """Run the cube method's flight phase. At most two units remain undecided, and they are yielded last."""
    undecided: list[dict] = []
    for unit in units:
        undecided.append(_finalise_unit(unit))
        if len(undecided) == 3 and unit["chance"]:
            a, b, c = (u["size"] for u in undecided)
            # The cross product of the two constraints, (a, b, c) and (1, 1, 1), spans their null space.
            _update_probabilities(
                undecided, (1, -1, 0) if a == b == c else (b - c, c - a, a - b), dice
            )
        yield from (u for u in undecided if not u["chance"])
        undecided = [u for u in undecided if u["chance"]]
    yield from undecided


def _run_cube_method(
    units: Iterable[dict], dice: random.Random, tolerance: float
) -> Iterator[dict]:
    """Run the flight phase, then the landing phase.

    Landing drops the document count constraint first, then relaxes the word count constraint within ``tolerance``.
    """
    undecided = []
    for unit in _run_flight_phase(units, dice):
        if unit["chance"]:
            undecided.append(unit)
        else:
            yield unit
    if len(undecided) == 2 and all(unit["size"] for unit in undecided):
        _update_probabilities(
            undecided, (undecided[1]["size"], -undecided[0]["size"]), dice
        )
    for unit in undecided:
        if (
            unit["chance"]
            and max(unit["chance"], 1 - unit["chance"]) * unit["size"]
            <= tolerance * unit["target"]
        ):
            _update_probabilities([unit], (1,), dice)
        yield unit


def _update_probabilities(
    units: list[dict], direction: tuple[int, ...], dice: random.Random
) -> None:
    """Randomly shift probabilities along or against ``direction`` until one is 0 or 1, preserving each expectation."""
    active = [(unit, coeff) for unit, coeff in zip(units, direction) if coeff]
    max_forward = min(((coeff > 0) - unit["chance"]) / coeff for unit, coeff in active)
    max_backward = min((unit["chance"] - (coeff < 0)) / coeff for unit, coeff in active)
    step = (
        max_forward
        if dice.random() * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for unit, coeff in active:
        unit["chance"] += step * coeff
        _finalise_unit(unit)


def _finalise_unit(unit: dict) -> dict:
    """If the inclusion probability has reached 0 or 1, add it to ``copies`` and reset it to 0."""
    if not _EPSILON < unit["chance"] < 1 - _EPSILON:
        unit["copies"] += round(unit["chance"])
        unit["chance"] = 0.0
    return unit
