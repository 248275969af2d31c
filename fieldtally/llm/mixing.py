"""Mixes sources to target weights using full epochs followed by a quality-weighted sample.

A source whose target exceeds its size is first repeated for as many full epochs as fit. The rest of its budget is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential random key
divided by its quality, and documents are selected in key order until their total size reaches the budget.

Only ids and sizes are sorted. Prefix sums run over evenly sized partitions, so a large source never ends up in a single
task. Sources are never collected to the driver, so there is no limit on their number.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.corpus import (
    doc_key,
    repartition_if_small,
    resample,
    materialize,
    valid_text,
)
from fieldtally.operators.joins import join_lookup
from fieldtally.operators.ordering import with_row_number, with_running_total

# Maps a source's name and 1-based rank (ordered by code point, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

MAX_EPOCHS = 3

_MIN_QUALITY = 1e-6
_RANDOM_BITS = 52


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Weight sources by name. Unlisted sources, including the null source, get `default`."""
    entries = [
        F.lit(value)
        for name, weight in weights.items()
        for value in (name, float(weight))
    ]
    return lambda source, _: F.coalesce(
        F.create_map(*entries).cast("map<string,double>")[source], F.lit(default)
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` to sources round-robin, in rank order."""
    weight_array = F.lit([float(weight) for weight in weights])
    return lambda _, rank: F.get(weight_array, ((rank - 1) % len(weights)).cast("int"))


def prose_quality(text: Column | str = "text") -> Column:
    """Return a simple quality weight: the squared fraction of letters and whitespace, low for markup and noise."""
    non_prose_chars = F.length(F.regexp_replace(valid_text(text), r"[\p{L}\s]+", ""))
    return (1 - F.try_divide(non_prose_chars, F.length(valid_text(text)))) ** 2


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    quality: Column,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `key`, `doc_id`, `source`, word count `size`, per-source `source_size` and `target`, and `copies`.

    The budget, `share` times the total word count, is allocated to sources by weight. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed. Documents are never truncated; the last one
    is included if at least half of it fits, so a source misses its target by at most half a document. The plan is
    deterministic for the same rows and seed.

    Null is treated as a regular source. Null or non-positive weights become 0. Null, NaN or non-positive qualities
    become `_MIN_QUALITY`. Null and blank texts have size 0 and are sampled normally. Duplicate rows get the same
    sampling key and are selected consecutively. Columns besides `doc_id`, `text` and `source` only affect `quality`.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 64 - _RANDOM_BITS) + 0.5
    ) / 2**_RANDOM_BITS
    doc_stats = repartition_if_small(docs).select(
        doc_key("source").alias("key"),
        F.regexp_count(valid_text(), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size"),
        F.greatest(
            F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
        ).alias("quality"),
    )
    keyed_docs = materialize(doc_stats).select(
        "key",
        F.struct("key.source").alias("origin"),
        "size",
        (-F.log(uniform) / F.col("quality")).alias("draw"),
    )
    sources = materialize(
        keyed_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    running_totals = with_running_total(keyed_docs, ["origin"], ["draw", "key"], "size")
    joined = join_lookup(
        running_totals, _with_targets(sources, weight_fn, share, max_epochs), ["origin"]
    )

    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = (remainder > 0) & (
        F.col("running_total") - F.col("size") / 2 <= remainder
    )
    copies = (epochs + is_sampled.cast("long")).alias("copies")
    return joined.select(
        "key", "key.doc_id", "key.source", "size", "source_size", "target", copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of `docs`, with all its columns, as many times as the plan from `plan_mix` specifies."""
    counts = plan.groupBy("key").agg(
        F.count("*").alias("present"), F.sum("copies").alias("wanted")
    )
    return resample(docs, doc_key("source"), counts)


def _with_targets(
    sources: DataFrame, weight_fn: WeightFunction, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` by single-pass water-filling.

    Sources saturate in order of their cap-to-weight ratio. Capping a saturated source raises the words per unit weight
    left for the others, while capping an unsaturated one lowers it, so the water level is the maximum of these values.
    """
    source_name = F.col("origin.source")
    ranked = with_row_number(sources, [], [source_name.asc_nulls_last()], "place")
    weight = F.greatest(
        F.nanvl(weight_fn(source_name, F.col("place")).cast("double"), F.lit(0.0)),
        F.lit(0.0),
    )
    cap = F.col("source_size") * max_epochs
    weighted = materialize(ranked.withColumn("weight", weight))
    budget = share * weighted.select(F.zeroifnull(F.sum("source_size"))).first()[0]

    order_by = [cap / F.col("weight"), F.col("place")]
    with_caps = with_running_total(
        weighted.filter(F.col("weight") > 0), [], order_by, cap
    )
    with_caps = with_caps.withColumn(
        "words_left", budget - (F.col("running_total") - cap)
    )
    with_weights = with_running_total(
        with_caps, [], [column.desc() for column in order_by], "weight"
    )
    level = with_weights.select(
        F.zeroifnull(F.max(F.col("words_left") / F.col("running_total")))
    ).first()[0]
    return weighted.select(
        "origin",
        "source_size",
        F.least(cap.cast("double"), F.col("weight") * level).alias("target"),
    )
