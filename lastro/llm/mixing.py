"""Sample a corpus so that its tokens meet target shares by source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of dimension values. Iterative proportional fitting (Deming
and Stephan, 1940) rakes the cells' token weights to each marginal in turn until all are met. Sampling is without
replacement, so a cell's weight is capped at 1 and used as the sampling probability of its documents.
The implementation uses only the DataFrame API.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lastro.functions.columns import ColumnOrName, as_column, eval_once
from lastro.llm.joins import join_lookup
from lastro.llm.words import WORD_PATTERN
from lastro.operators.combine import union_all
from lastro.runtime import materialize, materialize_as_parquet

# Maps dimension -> value -> weight. The `None` key covers null and all unlisted values;
# without it they get a zero share. Weights need not sum to 1.
Targets = Mapping[str, Mapping[str | None, float]]

# Keywords for assigning a coarse topic to unlabelled corpora. The first matching topic is used.
TOPIC_KEYWORDS = {
    "code": (' = "', "();", "#include", "def ", "</"),
    "legal": (
        "License",
        "licensed under",
        "rights reserved",
        "Copyright",
        "terms of use",
    ),
    "contact": ("@", "Phone", "Tel:", "Contact us"),
}
DEFAULT_TOPIC = "general"

SWEEPS_PER_CHECK = 4
# Caps the scaling factor, which would otherwise diverge for a cell that cannot meet its quota.
MAX_FACTOR = 1e12
# Up to this many cells are raked in one task to avoid a shuffle per step. More are distributed, with the same result.
ONE_TASK_CELLS = 50_000


def count_words(text: ColumnOrName = "text") -> Column:
    """Count words, as a proxy for tokens when a corpus has no token counts."""
    return zeroifnull(regexp_count(as_column(text), lit(WORD_PATTERN))).cast("bigint")


def topic_by_cues(
    text: ColumnOrName = "text", cues: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or `DEFAULT_TOPIC` if none matches."""
    matches = [
        when(reduce(or_, map(as_column(text).contains, keywords)), topic)
        for topic, keywords in cues.items()
    ]
    return coalesce(*matches, lit(DEFAULT_TOPIC))


def mix(
    docs: DataFrame,
    dimensions: Mapping[str, ColumnOrName],
    tokens: ColumnOrName,
    targets: Targets | None = None,
    fraction: float = 0.5,
    exponent: float = 0.7,
    seed: int = 0,
) -> DataFrame:
    """Sample about `fraction` of all tokens so that each dimension's values meet their target shares.

    In a dimension without `targets`, each value (including null) is weighted by its token count raised to `exponent`:
    1 preserves the existing shares and 0 makes them uniform. A value with too few tokens for its share is sampled in
    full, and the shortfall is redistributed to the other values. The documents are read twice and are not shuffled,
    unless there are too many cells to broadcast.

    Returns one row per document: its original columns in the struct `doc`, its `cell` as a struct of the dimensions,
    `n_tokens`, its calibrated `probability` and a `kept` flag. Sampling is based on a hash of `seed`, `doc_id` and
    `text`, if present. It is therefore deterministic, duplicate rows are kept or dropped together, and different
    texts with a null or duplicate id are sampled independently. `filter_sampled` need not recount the tokens.

    With `targets`, a null value is grouped with the unlisted values. A null or negative count is treated as 0 tokens;
    such a document is sampled with its cell's probability, which is 0 if the cell has no tokens at all. Empty input
    produces empty output.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1.")
    explicit_targets = targets or {}
    if not dimensions or set(explicit_targets) - set(dimensions):
        raise ValueError(
            f"Targets for {list(explicit_targets)} do not fit the dimensions {list(dimensions)}."
        )
    cell = struct(
        *(
            as_column(value).cast("string").alias(name)
            for name, value in dimensions.items()
        )
    )
    n_tokens = greatest(as_column(tokens).cast("bigint"), lit(0)).alias("n_tokens")
    docs_with_cells = docs.select(
        struct("*").alias("doc"), eval_once(cell).alias("cell"), n_tokens
    )

    totals = materialize(
        docs_with_cells.groupBy("cell").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    keys = _build_dimension_keys(list(dimensions), explicit_targets)
    weighted = join_lookup(
        docs_with_cells.withColumns(keys),
        rake_probabilities(totals, explicit_targets, fraction, exponent),
        list(keys),
        "left",
    )
    hash_columns = (
        ["doc.doc_id", "doc.text"] if "text" in docs.columns else ["doc.doc_id"]
    )
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), *hash_columns), 11) / float(
        1 << 53
    )
    probability = zeroifnull("probability")
    return weighted.select(
        "doc",
        "cell",
        "n_tokens",
        probability.alias("probability"),
        (uniform_draw < probability).alias("kept"),
    )


def filter_sampled(mixed: DataFrame) -> DataFrame:
    """Return the documents sampled by `mix`, with their original columns."""
    return mixed.filter("kept").select("doc.*")


def rake_probabilities(
    totals: DataFrame,
    targets: Targets,
    fraction: float,
    exponent: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 60,
) -> DataFrame:
    """Compute each cell's sampling `probability` from rows of `cell` and `n_tokens`.

    Converges when the total absolute quota error in every dimension is at most `tolerance` times the token budget.
    Conflicting targets cannot all be met; in that case, warns after `max_sweeps` and returns the last fit.
    """
    if any(weight < 0 for weights in targets.values() for weight in weights.values()):
        raise ValueError("A target weight cannot be negative.")
    dimensions = totals.schema["cell"].dataType.names
    keys = _build_dimension_keys(dimensions, targets)
    target_weights = {
        key: _lookup_weight(key, targets[name])
        for key, name in zip(keys, dimensions, strict=True)
        if name in targets
    }
    is_eligible = reduce(
        and_, (weight > 0 for weight in target_weights.values()), lit(True)
    )
    cells = (
        totals.filter("n_tokens > 0")
        .withColumns(keys)
        .groupBy(*keys)
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    cells = materialize(
        cells.withColumn("factor", when(is_eligible, fraction).otherwise(0.0))
    )

    n_cells, n_tokens = cells.agg(count("*"), F.sum("n_tokens")).first()
    budget = fraction * (n_tokens or 0)
    single_partition = n_cells <= ONE_TASK_CELLS
    if single_partition:
        cells = materialize(cells.repartition(1)).coalesce(1)
    quotas = {
        key: _allocate_quotas(
            cells, key, target_weights.get(key, F.pow("size", float(exponent))), budget
        )
        for key in keys
    }
    for key, quota_df in quotas.items():
        cells = join_lookup(cells, quota_df, [key])

    probability = least("factor", lit(1.0))
    expected_tokens = F.sum(probability * col("n_tokens"))
    for _ in range(0, max_sweeps, SWEEPS_PER_CHECK):
        cells = cells.coalesce(1) if single_partition else cells
        for key in [*keys] * SWEEPS_PER_CHECK:
            adjusted = col("factor") * zeroifnull(try_divide(f"{key}_quota", "drawn"))
            cells = _with_marginal_total(
                cells, key, expected_tokens, single_partition
            ).withColumn("factor", least(adjusted, lit(MAX_FACTOR)))
            cells = cells.drop("drawn")
        cells = materialize(cells)
        if _max_quota_error(cells, list(keys), expected_tokens) <= tolerance * budget:
            break
    else:
        warnings.warn(
            f"The target shares were not all met after {max_sweeps} sweeps.",
            stacklevel=2,
        )
    return cells.select(*keys, probability.alias("probability"))


def _build_dimension_keys(
    dimensions: Sequence[str], targets: Targets
) -> dict[str, Column]:
    """Build a join key per dimension: the cell's value or, with targets, its 1-based index in them (0 if unlisted)."""
    keys = {}
    for i, dimension in enumerate(dimensions):
        value = col("cell")[dimension]
        if dimension in targets:
            listed_values = lit(
                [name for name in targets[dimension] if name is not None]
            ).cast("array<string>")
            value = zeroifnull(array_position(listed_values, value)).cast("int")
        keys[f"value_{i}"] = value
    return keys


def _lookup_weight(key: str, weights: Mapping[str | None, float]) -> Column:
    listed_weights = (
        float(weight) for value, weight in weights.items() if value is not None
    )
    return lit([float(weights.get(None, 0)), *listed_weights])[col(key)]


def _allocate_quotas(
    cells: DataFrame, key: str, weight: Column, budget: float
) -> DataFrame:
    """Return each value's quota of the budget, proportional to `weight`, which may reference its `size` in tokens.

    Shortfalls are redistributed by water-filling: the tokens per unit of weight rise until no more values saturate.
    """
    supply = F.sum(when(col("factor") > 0, col("n_tokens")).otherwise(0)).alias(
        "supply"
    )
    sizes = cells.groupBy(key).agg(F.sum("n_tokens").alias("size"), supply)
    values = materialize(sizes.withColumn("weight", weight))
    tokens_per_weight, prev_n_saturated = 0.0, -1
    while True:
        is_saturated = col("supply") <= tokens_per_weight * col("weight")
        n_saturated, saturated_tokens, remaining_weight = values.agg(
            count_if(is_saturated),
            F.sum(when(is_saturated, col("supply"))),
            F.sum(when(~is_saturated, col("weight"))),
        ).first()
        if n_saturated == prev_n_saturated or not remaining_weight:
            return values.select(
                key,
                least("supply", tokens_per_weight * col("weight")).alias(
                    f"{key}_quota"
                ),
            )
        tokens_per_weight = max(
            tokens_per_weight, (budget - (saturated_tokens or 0)) / remaining_weight
        )
        prev_n_saturated = n_saturated


def _with_marginal_total(
    cells: DataFrame, key: str, expected_tokens: Column, single_partition: bool
) -> DataFrame:
    """Add a `drawn` column that aggregates `expected_tokens` over all cells with the same `key` value."""
    if single_partition:
        return cells.withColumn("drawn", expected_tokens.over(Window.partitionBy(key)))
    # Use Parquet because a checkpoint would retain Spark's size estimate, whose digit count doubles on each self-join.
    cells = materialize_as_parquet(cells, "cells")
    return join_lookup(
        cells, cells.groupBy(key).agg(expected_tokens.alias("drawn")), [key]
    )


def _max_quota_error(
    cells: DataFrame, keys: Sequence[str], expected_tokens: Column
) -> float:
    """Return the largest total absolute quota error of any dimension, in tokens."""
    error_dfs = (
        cells.groupBy(key).agg(
            F.abs(expected_tokens - F.max(f"{key}_quota")).alias("miss")
        )
        for key in keys
    )
    return (
        union_all(df.agg(F.sum("miss").alias("miss")) for df in error_dfs)
        .agg(F.max("miss"))
        .first()[0]
        or 0
    )
