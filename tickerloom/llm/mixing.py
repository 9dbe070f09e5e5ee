"""Mix data sources to target weights using a sample balanced on both word and document counts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import cube
from tickerloom.llm.documents import (
    join_results,
    document_key,
    temp_column_name,
    extract_words,
)
from tickerloom.llm.large_groups import assign_salt, compute_salt_counts
from tickerloom.operators.groups import Groups
from tickerloom.runtime.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` maps each source to its weight; unlisted sources get 0. If it is a sequence, the weights are assigned
    round-robin to sources in code-point order, nulls last. The total word budget is ``volume`` times the corpus word
    count. Each source is capped at ``max_epochs`` times its own word count, and the excess is redistributed by weight.

    Each task balances about ``cell_size`` documents at a time, regardless of source size.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0
    cell_size: int = 2000

    def __post_init__(self) -> None:
        if self.cell_size < 2 * cube.MAX_LANDING_UNITS:
            raise ValueError(
                f"A cell needs room for {2 * cube.MAX_LANDING_UNITS} documents, not {self.cell_size}."
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many copies of each document to include in the mix, stratified by ``source``.

    Returns all rows, with ``size`` (word count), the source's ``source_size`` and ``target``, ``copies`` and ``taken``
    (``copies * size``). Each document is included once per full epoch in its source's target, and the remainder is
    sampled with the cube method. The result is deterministic for the same rows and seed.

    Null or empty texts have size 0 and are never selected, and texts are never truncated. Null sources and ids are
    treated like any other value. Rows with the same id, text and source are all counted, but sampled as one unit.
    Empty input produces empty output, and other columns pass through.
    """
    join_keys = {**document_key(), "stratum": F.xxhash64("source")}
    doc_sizes = docs.select(
        *(value.alias(name) for name, value in join_keys.items()),
        "source",
        _word_count().alias("size"),
    )
    units = materialize(
        doc_sizes.groupBy(*join_keys, "source", "size").agg(F.count("*").alias("rows")),
        "units",
    )
    units = units.drop("source").join(
        materialize(_compute_source_targets(units, config), "targets"), "stratum"
    )
    epochs = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    sampled = _draw_balanced_sample(
        units.withColumns(
            {"whole": F.floor(epochs), "chance": epochs - F.floor(epochs)}
        ),
        config,
    )

    def build_result(unit: Column) -> Column:
        copies = unit["whole"] + unit["chance"].cast("long")
        sizes = [unit[name].alias(name) for name in ("size", "source_size", "target")]
        return F.struct(
            *sizes,
            (copies * unit["size"]).alias("taken"),
            copies.cast("int").alias("copies"),
        )

    return join_results(docs, sampled, build_result, join_keys)


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, unchanged, once per copy assigned by :func:`plan_mix`."""
    row_col = temp_column_name()
    plan = plan_mix(
        docs.select("doc_id", "text", "source", F.struct("*").alias(row_col)), config
    )
    return plan.select(F.inline(F.array_repeat(row_col, F.col("copies"))))


def _word_count() -> Column:
    return F.size(extract_words("text")).cast("long")


def _compute_source_targets(units: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weighted water-filling, up to each source's cap. Sources are never collected."""
    sizes = units.groupBy("stratum", "source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    sources = materialize(
        _with_source_weights(materialize(sizes, "sizes"), config.weights), "sources"
    )
    weight = F.col("weight")
    cap = (F.col("source_size") * config.max_epochs).cast("double")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        budget_expr = F.sum("source_size") * config.volume - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped), budget_expr, F.sum(F.when(~is_capped, weight))
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "stratum", "source_size", F.least(weight * scale, cap).alias("target")
            )
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = Groups.measure(sources).with_row_number(
        sources, [F.asc_nulls_last("source")], "rank"
    )
    return ranked.withColumn(
        "weight",
        F.lit([float(weight) for weight in weights])[
            (F.col("rank") - 1) % len(weights)
        ],
    )


def _draw_balanced_sample(units: DataFrame, config: MixConfig) -> DataFrame:
    """Resolve every inclusion probability (``chance``) to 0 or 1 using the cube method.

    Each source is split into cells, and the flight phase leaves a few units undecided in each. These are repeatedly
    regrouped into fewer cells until one remains, which then runs the landing phase. The flight phase preserves the
    source's totals, so only the landing phase can deviate from them.
    """
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided = []
    for iteration in count():
        salt_counts = compute_salt_counts(
            units, ["stratum"], F.lit(1), config.cell_size
        )
        cells = units.join(salt_counts, "stratum").withColumn(
            "cell", assign_salt("doc", "version")
        )
        updated = cells.groupBy("stratum", "cell").applyInArrow(
            _make_flight_function(config.seed, iteration), units.schema
        )
        updated = materialize(updated, "flight")
        decided.append(updated.filter(~is_undecided))
        units = updated.filter(is_undecided)
        if units.isEmpty():
            return reduce(DataFrame.unionByName, decided)


def _make_flight_function(seed: int, iteration: int) -> Callable[[pa.Table], pa.Table]:
    def sample_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("doc", "ascending"), ("version", "ascending")])
        stratum, cell_id, n_cells = (
            cell[name][0].as_py() for name in ("stratum", "cell", "parts")
        )
        rng = np.random.default_rng([seed % 2**64, iteration, stratum % 2**64, cell_id])
        row_counts = cell["rows"].to_numpy().astype(float)
        balancing_vars = np.column_stack(
            (row_counts, row_counts * cell["size"].to_numpy())
        )
        probabilities = cube.run_flight_phase(
            cell["chance"].to_numpy(), balancing_vars, rng
        )
        if n_cells == 1:
            probabilities = cube.run_landing_phase(probabilities, balancing_vars, rng)
        return cell.drop_columns(["cell", "parts", "chance"]).append_column(
            "chance", pa.array(probabilities)
        )

    return sample_cell
