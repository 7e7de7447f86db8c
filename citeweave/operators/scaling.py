"""Scale feature columns and assemble them into an MLlib vector."""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.scores import safe_divide

Scaler = Literal["none", "l1", "minmax"]


def build_assembler(
    features: Sequence[str], handle_invalid: str = "error"
) -> VectorAssembler:
    """Build a stage that assembles the given columns, in order, into the ``features`` vector."""
    return VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid=handle_invalid
    )


def l1_normalize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Divide each row's features by their L1 norm; all-zero rows stay zero."""
    l1_norm = sum(F.abs(F.col(name).cast("double")) for name in features)
    return df.withColumns(
        {name: safe_divide(F.col(name), l1_norm) for name in features}
    )


def feature_values(
    df: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot the features into ``feature`` and a double ``value``, keeping ``id_columns``."""
    double_columns = [F.col(name).cast("double").alias(name) for name in features]
    return df.select(*id_columns, *double_columns).unpivot(
        list(id_columns), list(features), "feature", "value"
    )


def feature_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the minimum (``lo``) and maximum (``hi``) of each ``feature``."""
    by_feature = feature_values(df, features).groupBy("feature")
    return by_feature.agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def minmax_scale(
    df: DataFrame, features: Sequence[str], ranges: DataFrame
) -> DataFrame:
    """Map each feature's range onto [0, 1] without clipping; a constant feature becomes 0.5.

    If ``ranges`` is empty because it was computed from no rows, the result is empty too.
    """
    scaled_columns = {
        name: F.lit(0.5) if lo == hi else (F.col(name) - lo) / (hi - lo)
        for name, lo, hi in ranges.select("feature", "lo", "hi").collect()
    }
    if not scaled_columns:
        return df.withColumns(
            {name: F.col(name).cast("double") for name in features}
        ).limit(0)
    return df.withColumns({name: scaled_columns[name] for name in features})


def scale_features(
    df: DataFrame, features: Sequence[str], scaler: Scaler, train_df: DataFrame
) -> DataFrame:
    """Apply the named scaler. Min-max ranges are fitted on ``train_df`` only."""
    match scaler:
        case "none":
            return df
        case "l1":
            return l1_normalize(df, features)
        case "minmax":
            return minmax_scale(df, features, feature_ranges(train_df, features))
    raise ValueError(f"Unknown scaler {scaler!r}; choose from {get_args(Scaler)}.")
