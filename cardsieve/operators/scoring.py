"""Model representation and the scoring logic shared by batch, request and streaming inference."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numeric import double_literal
from cardsieve.kernels.arrays import arrays_to_matrix
from cardsieve.kernels.ensembles import TreeEnsemble, sum_leaf_values
from cardsieve.operators.features import Scaler, with_features
from cardsieve.schema import FEATURE_COLUMNS, SERVICE_THRESHOLD

NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "split_at": pa.float64(),
        "left_no": pa.int32(),
        "right_no": pa.int32(),
        "leaf_value": pa.float64(),
        "cover": pa.float64(),
        "gain": pa.float64(),
    }
)


@dataclass(frozen=True)
class Model:
    """A classifier bundled with the scaler it was trained with, so that the two stay in sync.

    A 'linear' model has ``weights``; 'boosted' and 'averaged' models have ``nodes``. Linear and boosted models
    apply the logistic function to the intercept plus the weighted features or the leaf values, respectively.
    An averaged model's probability is its mean leaf value. ``threshold`` is set once an evaluation has selected one.
    """

    name: str
    kind: str
    scaler: Scaler
    intercept: float = 0.0
    weights: tuple[float, ...] = ()
    nodes: pa.Table = field(default_factory=NODE_SCHEMA.empty_table, repr=False)
    threshold: float | None = None

    def __post_init__(self):
        if self.kind not in ("linear", "boosted", "averaged"):
            raise ValueError(f"model {self.name} is of unknown kind {self.kind}")
        if self.kind == "linear" and len(self.weights) != len(FEATURE_COLUMNS):
            raise ValueError(
                f"model {self.name} has {len(self.weights)} weights for {len(FEATURE_COLUMNS)} features"
            )
        if self.kind != "linear" and not self.nodes.num_rows:
            raise ValueError(f"model {self.name} has no trees")

    def flags_from(self, override: float | None = None) -> float:
        """Return the inclusive decision threshold: ``override``, else the model's own, else the service default."""
        return next(
            value
            for value in (override, self.threshold, SERVICE_THRESHOLD)
            if value is not None
        )

    @cached_property
    def trees(self) -> TreeEnsemble:
        nodes = self.nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree_no, node_no, left_no, right_no = (
            nodes[name].to_numpy().astype(np.int64)
            for name in ("tree_no", "node_no", "left_no", "right_no")
        )
        is_split = left_no >= 0
        child_nos = np.where(is_split, [left_no, right_no], node_no)
        children = np.searchsorted(
            (tree_no << 32) + node_no, (tree_no << 32) + child_nos
        ).T.copy()
        feature = (
            pc.index_in(nodes["feature"], pa.array(FEATURE_COLUMNS))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        if (feature[is_split] < 0).any():
            raise ValueError(f"model {self.name} splits on an unknown feature")
        roots = level = np.flatnonzero(node_no == 0)
        depth = np.zeros(len(node_no), np.int64)
        while (parents := level[is_split[level]]).size:
            level = children[parents].ravel()
            depth[level] = depth[parents[0]] + 1
        return TreeEnsemble(
            roots=roots,
            depths=np.maximum.reduceat(depth, roots),
            feature=np.maximum(feature, 0),
            children=children,
            **{
                name: nodes[name].to_numpy()
                for name in ("split_at", "leaf_value", "cover")
            },
        )


def logistic(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def probability(model: Model) -> Column:
    """Build the column that computes the model's fraud probability from the 30 unscaled features."""
    if model.kind == "linear":
        terms = (
            f"{double_literal(w)} * ({scaled})"
            for w, scaled in zip(model.weights, model.scaler.expressions())
        )
        return logistic(model.intercept + F.expr(" + ".join(terms)))

    # The JVM compiles thousands of nested CASE branches poorly, so trees are evaluated in Arrow batches.
    trees, (centers, scales) = model.trees, model.scaler.as_arrays()

    @F.arrow_udf("double")
    def sum_of_leaves(*features: pa.Array) -> pa.Array:
        return pa.array(
            sum_leaf_values(trees, (arrays_to_matrix(features) - centers) / scales)
        )

    leaf_sum = sum_of_leaves(*FEATURE_COLUMNS)
    return (
        logistic(model.intercept + leaf_sum)
        if model.kind == "boosted"
        else leaf_sum / len(trees.roots)
    )


def score_with_models(
    features: DataFrame,
    models: Sequence[Model],
    keep_columns: Sequence[str] = ("is_fraud",),
) -> DataFrame:
    """Return ``keep_columns``, ``model_name`` and ``score`` for each input row and model, using a single scan."""
    scores = F.array(
        *(
            F.struct(F.lit(model.name), probability(model).alias("score"))
            for model in models
        )
    )
    return features.select(
        *keep_columns,
        F.inline(scores.cast("array<struct<model_name: string, score: double>>")),
    )


def classify_payments(
    payments: DataFrame, model: Model, threshold: float | None, valid_condition: str
) -> DataFrame:
    """Add ``status``, ``probability`` and ``prediction``. Rows failing ``valid_condition`` are rejected, not imputed."""
    return (
        with_features(payments)
        .selectExpr("*", f"if({valid_condition}, 'scored', 'rejected') as status")
        .withColumn(
            "probability", F.when(F.col("status") == "scored", probability(model))
        )
        .withColumn(
            "prediction",
            (F.col("probability") >= model.flags_from(threshold)).cast("int"),
        )
    )
