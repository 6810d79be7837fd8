"""k-NN evaluation: scale, split, predict, score.

``knn_study`` runs the whole pipeline on any sparse table with a unique id column and
returns per-test-row predictions; ``score`` turns them into correct/total/accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svmframe.operators.neighbors import knn_neighbors, knn_predict
from svmframe.operators.scaling import max_abs_fit, max_abs_scale
from svmframe.operators.split import DEFAULT_SEED, is_train
from svmframe.session import scratch_path


def split_sizes(rows: DataFrame, train_flag: Column, groups: list[str] | None = None) -> tuple[int, int]:
    """(test rows, train rows) of the largest group, from one aggregate of the unscaled rows;
    used to size the k-NN blocks."""
    groups = list(groups or [])
    per = rows.groupBy(*groups).agg(F.count_if(~train_flag).alias("q"), F.count_if(train_flag).alias("t"))
    r = per.agg(F.coalesce(F.max("q"), F.lit(0)).alias("q"), F.coalesce(F.max("t"), F.lit(0)).alias("t")).first()
    return int(r["q"]), int(r["t"])


def prepare_split(
    rows: DataFrame,
    id_col: str,
    *,
    scale: str | None = "all",
    seed: int = DEFAULT_SEED,
    fraction: float = 0.7,
    id_text: Column | None = None,
    width: int | None = None,
    groups: list[str] | None = None,
) -> tuple[DataFrame, DataFrame, tuple[int, int]]:
    """Tags rows train/test, scales them, and returns ``(test, train, sizes)``.

    ``scale``: 'all' fits max-abs on all rows before the split; 'train' fits on train rows
    only (test values of features without a train maximum are divided by 1); None keeps raw
    values. With ``groups``, each group is split, scaled and later searched on its own.
    """
    groups = list(groups or [])
    text = id_text if id_text is not None else F.col(id_col)
    # Keep only what the neighbour search needs, so no other column rides through the shuffles.
    tagged = rows.select(
        *groups, id_col, "label", "size", "indices", "vals", is_train(text, seed, fraction).alias("_train")
    )
    sizes = split_sizes(tagged, F.col("_train"), groups)
    if scale == "all":
        tagged = max_abs_scale(tagged, max_abs_fit(tagged, groups), id_col, width=width, groups=groups)
    elif scale == "train":
        fit = max_abs_fit(tagged.where(F.col("_train")), groups)
        tagged = max_abs_scale(tagged, fit, id_col, width=width, default_scale=1.0, groups=groups)
    elif scale is not None:
        raise ValueError(f"unknown scale mode: {scale!r}")
    if scale is not None:
        # Both sides are read from it; stored, the rows are scaled once.
        path = scratch_path(rows.sparkSession, "scaled-rows")
        tagged.write.parquet(path)
        tagged = rows.sparkSession.read.parquet(path)
    test = tagged.where(~F.col("_train")).drop("_train")
    train = tagged.where(F.col("_train")).drop("_train")
    return test, train, sizes


def knn_study(
    rows: DataFrame,
    id_col: str,
    k: int = 7,
    *,
    scale: str | None = "all",
    exclude_zero: bool = True,
    seed: int = DEFAULT_SEED,
    fraction: float = 0.7,
    id_text: Column | None = None,
    tie: Column | None = None,
    width: int | None = None,
    groups: list[str] | None = None,
) -> DataFrame:
    """Per test row (and group): its id, label and predicted label (NULL without candidates)."""
    groups = list(groups or [])
    test, train, sizes = prepare_split(
        rows, id_col, scale=scale, seed=seed, fraction=fraction, id_text=id_text, width=width, groups=groups
    )
    text = id_text if id_text is not None else F.col(id_col)
    # Ids and labels of test rows come straight from the input, not from the scaled table.
    labels = rows.where(~is_train(text, seed, fraction)).select(
        *groups, id_col, F.col("label").cast("double").alias("label")
    )
    return knn_predict(
        test,
        train,
        k,
        query_id=id_col,
        train_id=id_col,
        tie=tie,
        exclude_zero=exclude_zero,
        sizes=sizes,
        labels=labels,
        groups=groups,
    )


def study_neighbors(
    rows: DataFrame,
    id_col: str,
    k: int = 7,
    *,
    scale: str | None = "all",
    exclude_zero: bool = True,
    seed: int = DEFAULT_SEED,
    fraction: float = 0.7,
    width: int | None = None,
) -> DataFrame:
    """The k nearest train rows of every test row under the seeded split."""
    test, train, sizes = prepare_split(rows, id_col, scale=scale, seed=seed, fraction=fraction, width=width)
    return knn_neighbors(test, train, k, query_id=id_col, train_id=id_col, exclude_zero=exclude_zero, sizes=sizes)


def score(predictions: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """``*groups, correct, total, accuracy``; NULL predictions count as wrong, accuracy NULL if
    no rows."""
    groups = list(groups or [])
    agg = predictions.groupBy(*groups).agg(
        F.count_if(F.col("prediction") == F.col("label")).cast("bigint").alias("correct"),
        F.count("*").cast("bigint").alias("total"),
    )
    return agg.select(
        *groups, "correct", "total", F.try_divide(F.col("correct"), F.col("total")).cast("double").alias("accuracy")
    )


def knn_evaluate(rows: DataFrame, id_col: str, k: int = 7, **kwargs) -> DataFrame:
    """Accuracy of k-NN after max-abs scaling (by default) and a seeded 70/30 split."""
    return score(knn_study(rows, id_col, k, **kwargs))
