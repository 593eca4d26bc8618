"""What each insured person should be charged, by a linear model of all other columns."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.operators import typed
from quarry.plans.insurance import CLEAN_TABLE, _clean_store

NUMBERS = ["age", "bmi", "children"]
CATEGORIES = ["sex", "smoker", "region"]
TARGET = "charges"
#: Directions in which the scaled columns vary less than this share of the most count as dependent on the others.
LEAST_SPREAD = 1e-10


def cell_sums(rows: DataFrame) -> DataFrame:
    """Per combination of categories: number of rows, sums of the numbers and of their products in pairs.

    All that least squares needs of the data, from one aggregation.
    """
    names = [*NUMBERS, TARGET]
    value = {name: F.col(name).cast("double") for name in names}
    sums = [F.sum(value[a]).alias(a + "_sum") for a in names]
    products = [F.sum(value[a] * value[b]).alias(f"{a}_{b}") for a, b in product(names, names) if a <= b]
    return rows.groupBy(*CATEGORIES).agg(F.count(F.lit(1)).alias("n"), *sums, *products)


def fitted_model(cells: list[Row]) -> tuple[float, dict[str, float], dict[str, dict[str, float]]]:
    """Constant, factor of each number and addition of each category's texts, by ordinary least squares.

    Where columns depend on each other the smallest coefficients are taken; the fitted values are the same for all.
    """
    texts = [(name, text) for name in CATEGORIES for text in sorted({cell[name] for cell in cells})]
    columns = {column: at for at, column in enumerate([*NUMBERS, TARGET, *texts])}
    n_rows = sum(cell.n for cell in cells)
    sums, products = np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
    names = [*NUMBERS, TARGET]
    for cell in cells:
        held = [columns[name, cell[name]] for name in CATEGORIES]
        own = np.array([cell[a + "_sum"] for a in names])
        sums[: len(names)] += own
        sums[held] += cell.n
        products[: len(names), : len(names)] += [[cell[f"{min(a, b)}_{max(a, b)}"] for b in names] for a in names]
        products[: len(names), held] += own[:, None]
        products[np.ix_(held, held)] += cell.n
    products[len(names) :, : len(names)] = products[: len(names), len(names) :].T

    means = sums / n_rows
    spread = products / n_rows - np.outer(means, means)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))
    scale[scale <= 1e-9 * np.maximum(1, np.abs(means))] = np.inf  # a column that never varies explains nothing
    target = columns[TARGET]
    others = [at for at in range(len(columns)) if at != target]
    scaled = spread[np.ix_(others, others)] / np.outer(scale[others], scale[others])
    factors = np.zeros(len(columns))
    factors[others] = np.linalg.lstsq(scaled, spread[others, target] / scale[others], rcond=LEAST_SPREAD)[0] / scale[others]
    constant = means[target] - factors @ means
    additions = {name: {text: float(factors[columns[name, text]]) for n, text in texts if n == name} for name in CATEGORIES}
    return float(constant), {name: float(factors[columns[name]]) for name in NUMBERS}, additions


def expected(constant: float, factors: dict[str, float], additions: dict[str, dict[str, float]]) -> Column:
    """The model's charge for a row."""
    value = F.lit(constant)
    for name, factor in factors.items():
        value = value + F.col(name).cast("double") * factor
    for name, texts in additions.items():
        value = value + F.create_map(*[F.lit(part) for item in texts.items() for part in item])[F.col(name)]
    return value


def expected_charges(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Clean policies without a missing value, each with the charge that the others let one expect."""
    rows = _clean_store(spark, source_dir, root, "expected-charges").read(CLEAN_TABLE).dropna()
    cells = cell_sums(rows).collect()
    value = expected(*fitted_model(cells)) if cells else F.lit(None).cast("double")
    return rows.select(*[name for name, _ in typed.POLICY_COLUMNS], value.alias("expected_charges"))
