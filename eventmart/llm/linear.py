"""Linear support vector machines over sparse rows."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Fitted = TypeVar("Fitted")


class Rows(NamedTuple):
    """Sparse rows end to end: row i has the features at[offsets[i]:offsets[i + 1]] with these values."""

    offsets: np.ndarray
    at: np.ndarray
    values: np.ndarray


def lists_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of a column of lists, without nulls."""
    sizes = pc.list_value_length(column).to_numpy()
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), pc.list_flatten(column).to_numpy()


def fit_in_task(examples: DataFrame, train: Callable[[pa.Table], Fitted], order: str) -> Fitted:
    """What `train` makes of a bounded sample of examples, sorted by `order`.

    One task holds the examples and fits the model, so that only the model reaches the driver.
    """
    names = examples.columns
    schema = examples.limit(0).toArrow().schema

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [pa.RecordBatch.from_arrays(batch.columns, names) for batch in batches]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(pa.Table.from_batches(rows)))], pa.binary())], ["model"])

    found = examples.repartition(1).sortWithinPartitions(order).mapInArrow(learn, "model binary").first()
    return pickle.loads(found["model"]) if found else train(schema.empty_table())


def fit_hinge(rows: Rows, chosen: np.ndarray, positive: np.ndarray, size: int, cost: float = 1.0, passes: int = 20) -> np.ndarray:
    """Weights of a hinge-loss model by dual coordinate descent; the last weight is the intercept.

    The model is fitted on the chosen rows, and `positive` tells the class of each. Each step solves one example's dual
    variable exactly, within 0 and `cost`, and moves the weights by it. Passes end early once
    no step changes anything. Without any example all weights are 0.
    """
    weights = np.zeros(size + 1)
    order = np.random.Generator(np.random.PCG64(1))
    signs = np.where(positive, 1.0, -1.0).tolist()
    spans = [slice(a, b) for a, b in zip(rows.offsets[chosen].tolist(), rows.offsets[chosen + 1].tolist(), strict=True)]
    squares = [1.0 + float(rows.values[own] @ rows.values[own]) for own in spans]
    duals = [0.0] * len(spans)
    for _ in range(passes):
        largest = 0.0
        for k in order.permutation(len(spans)).tolist():
            index, values = rows.at[spans[k]], rows.values[spans[k]]
            slope = signs[k] * (float(weights[index] @ values) + weights[size]) - 1
            new = min(max(duals[k] - slope / squares[k], 0.0), cost)
            if new != duals[k]:
                weights[index] += (new - duals[k]) * signs[k] * values
                weights[size] += (new - duals[k]) * signs[k]
                largest = max(largest, abs(new - duals[k]))
                duals[k] = new
        if largest < 1e-3 * cost:
            break
    return weights


def calibrate(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by logistic regression with Newton steps."""
    slope, offset = 1.0, 0.0
    ones = positive.sum()
    # Targets short of 0 and 1 keep the slope finite when the margins separate the classes.
    target = np.where(positive, (ones + 1) / (ones + 2), 1 / (len(positive) - ones + 2))
    for _ in range(30):
        p = probability(margins, slope, offset)
        curve = p * (1 - p) + 1e-9
        gradient = np.array([((p - target) * margins).sum(), (p - target).sum()])
        hessian = np.array([[(curve * margins**2).sum(), (curve * margins).sum()], [(curve * margins).sum(), curve.sum()]])
        step = np.linalg.solve(hessian + 1e-6 * np.eye(2), gradient)
        step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
        slope, offset = slope - step[0], offset - step[1]
    return float(slope), float(offset)


def probability(margins: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
