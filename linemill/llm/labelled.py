"""Labelled documents for fitting a classifier: folds and a bounded, repeatable sample."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether the checksum of the id's digits falls into the given one of ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, per_class: int) -> pd.DataFrame:
    """``(doc_id, text, label)``: up to ``per_class`` documents of each class outside the
    held-out fold, the same ones on each run. Rows with a null label or text don't count.
    """
    rows = labels.where(~held_out).select("doc_id", F.col(label).cast("int").alias("_label"))
    picked = None
    for value in (0, 1):
        part = rows.where(F.col("_label") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.union(part)
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
    return found.toPandas().rename(columns={"_label": "label"}).sort_values(["doc_id", "text"], ignore_index=True)


class Adam:
    """Adam steps on a dict of arrays, in place."""

    def __init__(self, weights: dict, rate: float):
        import numpy as np

        self.weights, self.rate, self.t = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict, slower: tuple[str, ...] = ()) -> None:
        """Move all weights; the ``slower`` ones by a twentieth."""
        self.t += 1
        size = self.rate * (1 - 0.999 ** self.t) ** 0.5 / (1 - 0.9 ** self.t)
        for k, g in gradients.items():
            m, s = self.mean[k], self.square[k]
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            self.weights[k] -= (size / 20 if k in slower else size) * m / (s ** 0.5 + 1e-8)
