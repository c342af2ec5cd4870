"""The 30 model features and their robust scaling, shared by training and serving."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardsieve.functions.numeric import double_literal
from cardsieve.functions.payments import AMOUNT_LOG, TIME_HOUR
from cardsieve.operators.quantiles import Regroup, unpivot_columns, exact_quantiles
from cardsieve.schema import FEATURE_COLUMNS

SKETCHES_PER_MERGE = 128

_SCALER_QUANTILES = {"q1": 0.25, "center": 0.5, "q3": 0.75}
# A feature with zero IQR is centred but not scaled.
_SPREAD = "if(q3 = q1, 1D, q3 - q1) as spread"


def with_features(payments: DataFrame) -> DataFrame:
    """Add ``amount_log`` and ``time_hour``; the other 28 features are unmodified input columns."""
    return payments.selectExpr(
        "*", f"{AMOUNT_LOG} as amount_log", f"{TIME_HOUR} as time_hour"
    )


def select_features(payments: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the id, label, ``extra_exprs`` and the features in ``FEATURE_COLUMNS`` order."""
    return with_features(payments).selectExpr(
        "txn_id", "is_fraud", *extra_exprs, *FEATURE_COLUMNS
    )


def unpivot_features(features: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the features to long format: the ``id_columns``, ``feature`` and ``value``."""
    return unpivot_columns(features, FEATURE_COLUMNS, "feature", id_columns)


@dataclass(frozen=True)
class Scaler:
    """Outlier-robust scaler holding each feature's median and interquartile range, in feature order."""

    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> "Scaler":
        """Build a scaler from (feature, center, spread) rows in any order."""
        stats = {row.feature: row for row in rows}
        if missing := [name for name in FEATURE_COLUMNS if name not in stats]:
            raise ValueError(f"the scaler lacks features: {', '.join(missing)}")
        return cls(
            tuple(stats[name].center for name in FEATURE_COLUMNS),
            tuple(stats[name].spread for name in FEATURE_COLUMNS),
        )

    @classmethod
    def fit(cls, features: DataFrame) -> "Scaler":
        return cls.from_rows(
            compute_scaler_statistics(unpivot_features(features)).collect()
        )

    def as_arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return centers and spreads as column vectors that broadcast over a (features, rows) matrix."""
        return np.array(self.centers)[:, None], np.array(self.spreads)[:, None]

    def expressions(self) -> list[str]:
        return [
            f"({name} - {double_literal(center)}) / {double_literal(spread)}"
            for name, center, spread in zip(FEATURE_COLUMNS, self.centers, self.spreads)
        ]

    def transform(self, features: DataFrame) -> DataFrame:
        """Return the non-feature columns followed by the scaled features."""
        other_columns = [
            name for name in features.columns if name not in FEATURE_COLUMNS
        ]
        return features.selectExpr(
            *other_columns,
            *(
                f"{sql} as {name}"
                for sql, name in zip(self.expressions(), FEATURE_COLUMNS)
            ),
        )


def compute_scaler_statistics(
    values: DataFrame, group_by: Sequence[str] = (), regroup: Regroup | None = None
) -> DataFrame:
    """Compute ``n``, exact ``q1``, ``center`` and ``q3``, and ``spread`` per group and feature.

    ``values`` is the output of ``unpivot_features``.
    """
    return exact_quantiles(
        values, [*group_by, "feature"], _SCALER_QUANTILES, regroup
    ).selectExpr("*", _SPREAD)


def approximate_scaler_statistics(features: DataFrame, rank_error: float) -> DataFrame:
    """Estimate the scaler statistics in one scan, with a normalized rank error of at most ``rank_error``.

    The KLL sketches (Karnin, Lang and Liberty, 2016) are sized so that this bound is eight standard deviations of
    their error. They are merged in two stages, so no single task receives every sketch.
    """
    if not 0.0002 <= rank_error < 1:
        raise ValueError(
            f"the rank error must lie between 0.0002 and 1, not {rank_error}"
        )
    sketch_exprs = (
        f"kll_sketch_agg_double({name}, {round(10 / rank_error)}) as {name}"
        for name in FEATURE_COLUMNS
    )
    by_partition_group = features.selectExpr(
        "*", f"spark_partition_id() div {SKETCHES_PER_MERGE} as lot"
    ).groupBy("lot")
    by_feature = unpivot_features(
        by_partition_group.agg(*map(F.expr, sketch_exprs))
    ).groupBy("feature")
    estimates = by_feature.agg(
        F.expr("kll_merge_agg_double(value) as sketch")
    ).selectExpr(
        "feature",
        "kll_sketch_get_n_double(sketch) as n",
        *(
            f"kll_sketch_get_quantile_double(sketch, {probability}D) as {name}"
            for name, probability in _SCALER_QUANTILES.items()
        ),
    )
    return estimates.selectExpr("*", _SPREAD)
