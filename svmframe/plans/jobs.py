"""Ready-made jobs over a folder of tables, one function per report.

Every function takes ``(spark, base_dir)``: ``base_dir`` holds the tables as
``<name>.parquet``. Jobs read only the columns they need and return a DataFrame; writing
is left to the caller (see ``sources.writers`` and ``plans.feed_jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svmframe.operators import metrics as M
from svmframe.operators import profile as P
from svmframe.operators import sampling as S
from svmframe.operators.components import principal_components as _components
from svmframe.operators.decision_tree import decision_tree
from svmframe.operators.linear import logistic_evaluate as _logistic
from svmframe.operators.mlp import mlp_fit, mlp_predict as _mlp_predict, with_feature_vector
from svmframe.operators.naive_bayes import forward_evaluate
from svmframe.operators.neighbors import distances_to_row as _distances_to_row, knn_predict as _knn_predict, pair_distances
from svmframe.operators.outliers import local_outliers
from svmframe.operators.scaling import max_abs_fit as _max_abs_fit, max_abs_scale as _max_abs_scale, max_abs_scale_dense
from svmframe.operators.split import holdout_split as _holdout, is_train, random_split as _random_split
from svmframe.plans import dense_study as D
from svmframe.plans import sweeps as SW
from svmframe.plans.feed_jobs import knn_study_sample, valid_line_keys, write_best_features, write_compact_rows, write_merged_history
from svmframe.plans.knn_eval import knn_evaluate as _knn_evaluate, knn_study, prepare_split, score, study_neighbors
from svmframe.session import scratch_path, shared_dir
from svmframe.sources import feed as FD
from svmframe.sources import text_tables as TT
from svmframe.sources.tables import dense_to_sparse, embedding_rows, hashed_token_vectors as _hashed, read_table, table_path, url_vectors
from svmframe.sources.writers import to_dense
from svmframe.functions.sparse import libsvm_line

FEED_WIDTH = FD.FEED_WIDTH


def _urls(spark: SparkSession, base: str) -> DataFrame:
    return url_vectors(spark, table_path(base, "url_vectors"))


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return FD.read_feed_lines(spark, table_path(base, "svm_lines"))


def _preds(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "predictions").select("run", "row_id", "label", "prediction")


def _dense(spark: SparkSession, base: str) -> DataFrame:
    return TT.read_dense_csv(read_table(spark, base, "dense_lines").select("path", "line_no", "line"))


# Metrics over stored predictions -------------------------------------------------------


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Correct predictions, total and accuracy per model run."""
    return M.accuracy(_preds(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Counts per run, true and predicted class, empty cells included."""
    return M.confusion_matrix(_preds(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1, support and summary rows per run."""
    return M.classification_report(_preds(spark, base))


def weighted_precision(spark: SparkSession, base: str) -> DataFrame:
    """Support-weighted precision of every run."""
    return M.weighted_means(_preds(spark, base)).select("run", "weighted_precision")


def weighted_recall(spark: SparkSession, base: str) -> DataFrame:
    """Support-weighted recall of every run (equal to its accuracy)."""
    return M.weighted_means(_preds(spark, base)).select("run", "weighted_recall")


def weighted_f1(spark: SparkSession, base: str) -> DataFrame:
    """Support-weighted F1 of every run."""
    return M.weighted_means(_preds(spark, base)).select("run", "weighted_f1")


def metrics_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of every run from one aggregate."""
    return M.weighted_means(_preds(spark, base))


# Feed ingest and profiles ---------------------------------------------------------------


def ingest_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """One labelled sparse row per distinct valid feed line."""
    return FD.ingest_feed_lines(_feed(spark, base))


def feed_line_errors(spark: SparkSession, base: str) -> DataFrame:
    """Malformed feed lines with the first fault found, for the quarantine."""
    return FD.feed_line_errors(_feed(spark, base))


def daily_feed_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per feed day: lines, valid and malformed lines, classes, stored values, files, landing range."""
    return FD.daily_feed_profile(_feed(spark, base))


def inferred_widths(spark: SparkSession, base: str) -> DataFrame:
    """Per feed file: valid lines and the largest index they use."""
    return FD.inferred_widths(_feed(spark, base))


def late_feed_files(spark: SparkSession, base: str) -> DataFrame:
    """Per feed file: landing lag in days, deliveries and lines; flags files that landed late."""
    return FD.late_feed_files(_feed(spark, base))


def with_row_index(spark: SparkSession, base: str) -> DataFrame:
    """Valid feed lines numbered from 0 in (path, line_no) order."""
    valid = valid_line_keys(_feed(spark, base)).select("path", "line_no")
    return S.with_row_index(valid, ["path", "line_no"]).select("path", "line_no", "row_index")


def prepare_knn_sample(spark: SparkSession, base: str, limit: int = 1615981, n: int = 10) -> DataFrame:
    """Recoded labels, features cut at a 1-based limit, first n rows of each label in feed order."""
    return knn_study_sample(_feed(spark, base), limit, n)


def feed_day_rows(spark: SparkSession, base: str, day: int) -> DataFrame:
    """Valid lines of one feed day with a numeric ``rid`` in ``path:line_no`` text order."""
    lines = _feed(spark, base).where(FD.feed_day("path") == day)
    rows = FD.ingest_feed_lines(lines).withColumn("id_text", F.concat_ws(":", "path", F.col("line_no").cast("string")))
    # The neighbour search reads its rows several times; stored, they are parsed and numbered once.
    shared_dir(spark)
    return S.with_row_index(rows, ["id_text"], "rid").checkpoint()


def knn_evaluate_feed_day(spark: SparkSession, base: str, day: int = 17, k: int = 7) -> DataFrame:
    """Parse one day, scale over the day's rows, split 70/30, k-NN, accuracy."""
    rows = feed_day_rows(spark, base, day)
    return score(knn_study(rows, "rid", k, id_text=F.col("id_text"), width=FEED_WIDTH))


# Text exports ------------------------------------------------------------------------


def read_sparse_csv(spark: SparkSession, base: str) -> DataFrame:
    """Valid sparse CSV rows as a labelled sparse table."""
    return TT.read_sparse_csv(read_table(spark, base, "sparse_csv_lines").select("path", "line_no", "line"))


def read_dense_csv(spark: SparkSession, base: str) -> DataFrame:
    """Valid dense CSV rows: 76 features, then the label."""
    return _dense(spark, base)


def export_dense_csv(spark: SparkSession, base: str, width: int = 76) -> DataFrame:
    """Full-width dense rows (76 values by default) with the label, ready to write as CSV."""
    return to_dense(_urls(spark, base), width, "row_id")


def export_libsvm(spark: SparkSession, base: str) -> DataFrame:
    """Each row as a LIBSVM text line that reads back to the same values."""
    return _urls(spark, base).select("row_id", libsvm_line().alias("line"))


def knn_from_diffs(spark: SparkSession, base: str) -> DataFrame:
    """Test rows classified from their stored difference files by a mean vote of the 5 closest lines."""
    lines = read_table(spark, base, "diff_lines").select("path", "line_no", "line")
    tests = read_table(spark, base, "diff_tests")
    return TT.knn_from_diffs(lines, tests)


def smallest_lines(spark: SparkSession, base: str) -> DataFrame:
    """The five lexicographically smallest lines of every difference file."""
    return TT.smallest_lines(read_table(spark, base, "diff_lines").select("path", "line_no", "line"))


# k-NN on URL rows ----------------------------------------------------------------------


def knn_evaluate(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """Flagship: max-abs scaling over all rows, seeded 70/30 split, k-NN, accuracy."""
    return _knn_evaluate(_urls(spark, base), "row_id", k, width=FEED_WIDTH)


def knn_confusion_by_day(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """The flagship's test predictions as a confusion matrix per feed day (empty cells
    included), to see whether accuracy drifts across the feed."""
    rows = _urls(spark, base)
    pred = knn_study(rows, "row_id", k, width=FEED_WIDTH)
    by_day = pred.join(rows.select("row_id", "day"), "row_id")
    return M.confusion_matrix(by_day, "day")


def knn_evaluate_unscaled(spark: SparkSession, base: str) -> DataFrame:
    """1-NN accuracy on raw values under the seeded split."""
    return _knn_evaluate(_urls(spark, base), "row_id", 1, scale=None)


def knn_evaluate_train_fit(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """The flagship evaluation with max-abs scaling fitted on train rows only."""
    return _knn_evaluate(_urls(spark, base), "row_id", k, scale="train", width=FEED_WIDTH)


def knn_predict(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """Predicted label of every test row by a vote of its k nearest train rows."""
    return knn_study(_urls(spark, base), "row_id", k, width=FEED_WIDTH).select("row_id", "label", "prediction")


def knn_neighbors(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """The k nearest train rows of every test row, with distance and rank."""
    return study_neighbors(_urls(spark, base), "row_id", k, width=FEED_WIDTH)


def knn_self_check(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Every row predicted from the other rows of its table (copies at distance 0 excluded)."""
    rows = _urls(spark, base)
    return _knn_predict(rows, rows, k, query_id="row_id", train_id="row_id").select("row_id", "label", "prediction")


def knn_predict_inclusive(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Unscaled k-NN with train rows identical to the query kept as candidates."""
    return knn_study(_urls(spark, base), "row_id", k, scale=None, exclude_zero=False).select("row_id", "label", "prediction")


def _query_row(rows: DataFrame, query: int | None) -> DataFrame:
    if query is None:
        return rows.orderBy("row_id").limit(1)
    return rows.where(F.col("row_id") == query)


def distances_to_row(spark: SparkSession, base: str, query: int | None = None) -> DataFrame:
    """Unscaled distance from one row (default: the smallest row id) to every row."""
    rows = _urls(spark, base)
    return _distances_to_row(rows, _query_row(rows, query), id_col="row_id").select("row_id", "distance")


def nearest_to_row(spark: SparkSession, base: str, query: int | None = None, k: int = 5) -> DataFrame:
    """The k rows nearest to the query row, identical rows left out (a top-k, no full sort)."""
    rows = _urls(spark, base)
    d = _distances_to_row(rows, _query_row(rows, query), id_col="row_id").where(F.col("distance") > 0)
    top = d.orderBy(F.round("distance", 9), "row_id").limit(k)
    # Numbering the k kept rows (a bounded set) needs no partitioning.
    w = Window.orderBy(F.round("distance", 9), "row_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "row_id", "label", "distance")


def pairwise_distances(spark: SparkSession, base: str) -> DataFrame:
    """Distance of every (test, train) pair under the seeded split."""
    test, train, sizes = prepare_split(_urls(spark, base), "row_id", scale=None)
    return pair_distances(test, train, query_id="row_id", train_id="row_id", sizes=sizes)


# Dense study ------------------------------------------------------------------------


def train_test_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of inclusive 3-NN on the train and on the test rows of the dense holdout."""
    return D.train_test_accuracy(_dense(spark, base))


def dense_knn_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Inclusive 3-NN predictions for the exact-size holdout of dense CSV rows."""
    return D.dense_knn_holdout(_dense(spark, base))


def holdout_split(spark: SparkSession, base: str, seed: int = 1234, test_fraction: float = 0.25) -> DataFrame:
    """Exact-size shuffled holdout of the valid dense rows."""
    return _holdout(_dense(spark, base), D.line_id(), ["path", "line_no"], seed, test_fraction).select("path", "line_no", "split")


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Dense holdout rows z-scored with train means and population deviations."""
    return D.standard_scale(_dense(spark, base))


def feature_diffs(spark: SparkSession, base: str) -> DataFrame:
    """Per-feature absolute differences of every (test, train) pair of dense rows."""
    return D.feature_diffs(_dense(spark, base))


# Perceptron ----------------------------------------------------------------------------


def _mlp_split(rows: DataFrame, id_col: str, fraction: float = 0.6):
    tagged = rows.withColumn("_train", is_train(F.col(id_col), 1234, fraction))
    return tagged.where(F.col("_train")), tagged.where(~F.col("_train"))


def _summary(pred: DataFrame) -> DataFrame:
    m = M.weighted_means(pred.withColumn("run", F.lit("test")))
    return m.select(
        F.col("rows").alias("test_rows"), "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"
    )


def url_mlp_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Held-out predictions of the perceptron 100-5-4-c trained on the first 100 features."""
    rows = with_feature_vector(_urls(spark, base), 100)
    train, test = _mlp_split(rows, "row_id")
    model = mlp_fit(train, 100)
    return _mlp_predict(model, test, "row_id")


def mlp_evaluate(spark: SparkSession, base: str) -> DataFrame:
    """Perceptron 100-5-4-c on the first 100 features; metrics of the held-out 40%."""
    return _summary(url_mlp_predictions(spark, base))


def mlp_predict(spark: SparkSession, base: str) -> DataFrame:
    """Predicted class of every held-out row from the trained perceptron."""
    return url_mlp_predictions(spark, base)


def mlp_evaluate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Perceptron 64-5-4-c on embeddings; metrics of the held-out 40%."""
    rows = with_feature_vector(embedding_rows(read_table(spark, base, "embeddings")))
    train, test = _mlp_split(rows, "id")
    model = mlp_fit(train, 64)
    return _summary(_mlp_predict(model, test, "id"))


# Sweeps -------------------------------------------------------------------------------


def knn_k_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of scaled k-NN for several k from one neighbour search."""
    return SW.knn_k_sweep(_urls(spark, base), "row_id", width=FEED_WIDTH)


def truncation_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy after cutting the features at several limits, one grouped search."""
    return SW.truncation_sweep(_urls(spark, base), "row_id")


def sample_size_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of balanced study sets of several sizes, one grouped search."""
    return SW.sample_size_sweep(_urls(spark, base), "row_id")


# Other tables --------------------------------------------------------------------------


def knn_evaluate_embeddings(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """7-NN on 64-dimensional embeddings scaled per dimension by its max-abs over all rows."""
    rows = embedding_rows(read_table(spark, base, "embeddings")).select("id", "label", "features")
    scaled = dense_to_sparse(max_abs_scale_dense(rows, 64), 64)
    return _knn_evaluate(scaled, "id", k, scale=None)


def hashed_token_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Wide sparse rows from labelled documents by hashing word tokens."""
    return _hashed(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def knn_evaluate_documents(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """k-NN on hashed document vectors. Every stored value is 1.0, so max-abs scaling is the
    identity and is skipped."""
    rows = hashed_token_vectors(spark, base).where(F.col("label").isNotNull())
    return _knn_evaluate(rows, "doc_id", k, scale=None)


# Preparation ---------------------------------------------------------------------------


def truncate_features(spark: SparkSession, base: str, limit: int = 1615981) -> DataFrame:
    """Every row cut to the features below a 1-based limit."""
    return S.truncate_features(_urls(spark, base), limit).select("row_id", "label", "size", "indices", "vals")


def balanced_sample(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first n rows of each label by row id, to build a class-balanced study set."""
    return S.balanced_sample(_urls(spark, base), n, ["row_id"]).select("row_id", "label", "day")


def filter_by_label(spark: SparkSession, base: str, labels=(1.0,)) -> DataFrame:
    """Rows whose label is one of the given classes."""
    return S.filter_by_label(_urls(spark, base), labels).select("row_id", "label", "day")


def random_split(spark: SparkSession, base: str, seed: int = 1234, fraction: float = 0.7) -> DataFrame:
    """Seeded train/test assignment of every row from an md5 draw of its id."""
    return _random_split(_urls(spark, base), "row_id", seed, fraction).select("row_id", "split")


def max_abs_fit(spark: SparkSession, base: str) -> DataFrame:
    """Largest absolute stored value of every used feature."""
    return _max_abs_fit(_urls(spark, base))


def max_abs_scale(spark: SparkSession, base: str) -> DataFrame:
    """Every row divided feature-wise by the max-abs fit, zeros dropped."""
    rows = _urls(spark, base)
    return _max_abs_scale(rows, _max_abs_fit(rows), "row_id", width=FEED_WIDTH).select(
        "row_id", "label", "size", "indices", "vals"
    )


def feature_column(spark: SparkSession, base: str, feature: int = 0) -> DataFrame:
    """One feature of every row as a plain column, 0.0 where absent."""
    return S.feature_column(_urls(spark, base), "row_id", feature)


def rows_at(spark: SparkSession, base: str, positions=(0, 1, 2)) -> DataFrame:
    """Rows at given positions of row-id order."""
    return S.rows_at(_urls(spark, base), positions, ["row_id"]).select("pos", "row_id", "label")


def first_rows(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The n rows with the smallest row id and their nonzero counts."""
    return S.first_rows(_urls(spark, base), n, "row_id")


def rows_with_zero_feature(spark: SparkSession, base: str, feature: int = 0) -> DataFrame:
    """Rows whose value at a given feature is 0, absent or stored."""
    return S.rows_with_zero_feature(_urls(spark, base), "row_id", feature)


# Profiles ------------------------------------------------------------------------------


def table_shape(spark: SparkSession, base: str) -> DataFrame:
    """Rows and width of the table and of each side of the seeded split."""
    return P.table_shape(_urls(spark, base), "row_id")


def zeros_per_row(spark: SparkSession, base: str) -> DataFrame:
    """Zero count of every row over its full width."""
    return P.zeros_per_row(_urls(spark, base), "row_id")


def zeros_per_column(spark: SparkSession, base: str) -> DataFrame:
    """Zero count of every column up to the table width, unused columns included."""
    return P.zeros_per_column(_urls(spark, base))


def zeros_column_report(spark: SparkSession, base: str, step: int = 10000) -> DataFrame:
    """Column zero counts for every 10,000th column."""
    return P.zeros_per_column(_urls(spark, base), step=step)


def zeros_total(spark: SparkSession, base: str) -> DataFrame:
    """Rows and zeros of the whole table."""
    return P.zeros_total(_urls(spark, base))


def tag_feature_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Every feature marked real-valued or binary, with its zero count."""
    return P.tag_feature_kinds(_urls(spark, base), read_table(spark, base, "feature_kinds"))


def feature_value_profile(spark: SparkSession, base: str) -> DataFrame:
    """Range and spread of the nonzero values of each real-valued feature."""
    return P.feature_value_profile(_urls(spark, base), read_table(spark, base, "feature_kinds"))


def feature_drift_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily count, mean and max of the nonzero values of each real-valued feature."""
    return P.feature_drift_by_day(_urls(spark, base), read_table(spark, base, "feature_kinds"))


def duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups of rows with identical vectors, their size and whether their labels conflict."""
    return P.duplicate_vectors(_urls(spark, base), "row_id")


def approx_used_features(spark: SparkSession, base: str) -> DataFrame:
    """Per day: exact rows and an estimate (within a few percent) of distinct features in use."""
    return P.approx_used_features(_urls(spark, base))


def approx_density_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99) and the exact maximum of nonzeros per row."""
    return P.approx_density_quantiles(_urls(spark, base))


# Linear models and feature spaces --------------------------------------------------------


def forward_day_evaluate(spark: SparkSession, base: str) -> DataFrame:
    """Per day: how many of its URLs a naive Bayes model of all earlier days classifies right."""
    return forward_evaluate(_urls(spark, base), FEED_WIDTH)


def logistic_evaluate(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression over the full width on 70% of the URLs: accuracy and AUC on the rest."""
    return _logistic(_urls(spark, base), "row_id")


def reduce_to_best_features(spark: SparkSession, base: str, m: int = 100) -> DataFrame:
    """URL rows cut to the ``m`` features that tell most about the label; also written as text under the shared folder."""
    return write_best_features(_urls(spark, base), scratch_path(spark, "best-features"), m)


def principal_components(spark: SparkSession, base: str) -> DataFrame:
    """Variance held by each principal component of the dense URL rows."""
    return _components(_dense(spark, base), TT.DENSE_WIDTH)


def compact_feature_space(spark: SparkSession, base: str) -> DataFrame:
    """URL rows with equal features merged, so that the same distances come from a narrower table."""
    return write_compact_rows(_urls(spark, base), scratch_path(spark, "compact-rows"))


def merge_feed_history(spark: SparkSession, base: str) -> DataFrame:
    """The labelled history and the feed as one training table with a row per distinct URL vector."""
    return write_merged_history(_urls(spark, base), _feed(spark, base), scratch_path(spark, "merged-history"))


def url_outliers(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """How far each URL stands apart from its neighbourhood, to pick new kinds of attack for review."""
    return local_outliers(_urls(spark, base), "row_id", k)


def decision_tree_rules(spark: SparkSession, base: str, depth: int = 5) -> DataFrame:
    """A decision tree over all URL features, one row per node, to read what marks URLs as malicious."""
    return decision_tree(_urls(spark, base), depth)
