"""Jobs that fit one detector on the training set, then describe it or score the test set."""

from pyspark.sql import DataFrame, SparkSession

from tiltwise.models.base import Detector, Fit, TrainingSet
from tiltwise.models.knn import NearestNeighbours
from tiltwise.models.margin import N_LANDMARKS, TERM_COLUMNS, Adaline, Logistic, Svm
from tiltwise.models.selection import CALIBRATION_FOLDS, CalibratedDetector
from tiltwise.operators.mesh import mesh_points
from tiltwise.operators.neighbours import REGION_ROWS, NeighbourIndex
from tiltwise.operators.splits import stratified_folds
from tiltwise.plans.exploration import projected_rows
from tiltwise.plans.inputs import Design
from tiltwise.plans.presets import (
    N_COMPONENTS,
    RADIAL_SVM,
    STANDARD_DETECTORS,
    get_family_preset,
)
from tiltwise.plans.reports import store_feature_ranking
from tiltwise.schema import FEATURES
from tiltwise.session import checkpoint, create_small_dataframe
from tiltwise.sources.workspace import Workspace


def adaline_l2_fit(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Fit a class-weighted L2 Adaline and return its scaler and coefficients."""
    return _fit_linear_terms(spark, data_dir, Adaline("l2", alpha))


def adaline_l1_fit(
    spark: SparkSession, data_dir: str, alpha: float = 0.01
) -> DataFrame:
    """Fit a class-weighted L1 (sparse) Adaline and return its scaler and coefficients."""
    return _fit_linear_terms(spark, data_dir, Adaline("l1", alpha))


def logistic_l2_fit(spark: SparkSession, data_dir: str, c: float = 0.1) -> DataFrame:
    """Fit a class-weighted L2 logistic regression and return its scaler and coefficients."""
    return _fit_linear_terms(spark, data_dir, Logistic("l2", c))


def logistic_l1_fit(spark: SparkSession, data_dir: str, c: float = 0.1) -> DataFrame:
    """Fit a class-weighted L1 logistic regression and return its scaler and coefficients."""
    return _fit_linear_terms(spark, data_dir, Logistic("l1", c))


def svm_linear_fit(spark: SparkSession, data_dir: str, c: float = 0.01) -> DataFrame:
    """Fit a class-weighted linear SVM and return its scaler and coefficients."""
    return _fit_linear_terms(spark, data_dir, Svm(c))


def svm_rbf_predictions(
    spark: SparkSession,
    data_dir: str,
    c: float = RADIAL_SVM.c,
    gamma: float = RADIAL_SVM.gamma,
    n_landmarks: int = N_LANDMARKS,
) -> DataFrame:
    """Classify the test set with a class-weighted RBF SVM."""
    design = Design.from_samples(spark, data_dir)
    training = TrainingSet(design.train).require_both_classes()
    predictions = training.fit([Fit(Svm(c, gamma, n_landmarks))]).predict(design.test)
    return predictions.select("recording_id", "label", "margin", "prediction")


def svm_calibrated_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict fall probabilities for the test set with a sigmoid-calibrated linear SVM.

    The out-of-fold margins used to fit the sigmoid are written to ``calibration_margins``.
    """
    design = Design.from_samples(spark, data_dir)
    with_folds = stratified_folds(design.train, CALIBRATION_FOLDS, seed=1)
    model = CalibratedDetector(with_folds, FEATURES, STANDARD_DETECTORS["svm"])
    Workspace(spark, output_dir).write(
        "calibration_margins", model.inner_margins.drop("fold")
    )
    return model.predict(design.test).select(
        "recording_id", "label", "margin", "prediction", "probability", "slope", "shift"
    )


def knn_euclidean_predictions(
    spark: SparkSession, data_dir: str, k: int = 10, region_rows: int = REGION_ROWS
) -> DataFrame:
    """Classify the test set with k-nearest neighbours, using Euclidean distance."""
    return _predict_knn(
        spark, data_dir, NearestNeighbours(k, 2, N_COMPONENTS, region_rows)
    )


def knn_manhattan_predictions(
    spark: SparkSession, data_dir: str, k: int = 10, region_rows: int = REGION_ROWS
) -> DataFrame:
    """Classify the test set with k-nearest neighbours, using Manhattan distance."""
    return _predict_knn(
        spark, data_dir, NearestNeighbours(k, 1, N_COMPONENTS, region_rows)
    )


def approx_nearest_recordings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    recall: float = 0.96,
    n_probes: int = 500,
) -> DataFrame:
    """Find the approximate ``k`` nearest training recordings for each test recording.

    The search is much cheaper than an exact one because it skips the more distant cells. The
    search radius needed for the target ``recall`` is estimated on ``n_probes`` test recordings.
    """
    points = projected_rows(Design.from_samples(spark, data_dir), N_COMPONENTS)
    points = checkpoint(points.selectExpr("*", "0 AS space"))
    index = NeighbourIndex(points.where("split = 'train'"), k)
    queries = points.where("split = 'test'").selectExpr(
        "space", "recording_id", "2 AS p", "point"
    )
    neighbours = index.search(
        queries, index.reach_for_recall(queries, recall, n_probes)
    )
    return neighbours.selectExpr(
        "recording_id", "posexplode(neighbours) AS (place, near)"
    ).selectExpr(
        "recording_id",
        "place + 1 AS rank",
        "near.neighbour_id",
        "near.label AS neighbour_label",
        "near.distance",
    )


def forest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict fall probabilities for the test set with a pruned random forest.

    The fitted forest is written to the ``trees`` table.
    """
    design = Design.from_samples(spark, data_dir)
    forest = TrainingSet(design.train).fit([Fit(STANDARD_DETECTORS["forest"])])
    Workspace(spark, output_dir).write("trees", forest.trees())
    return forest.predict(design.test).select(
        "recording_id", "label", "probability", "prediction"
    )


def forest_feature_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the features by their mean decrease in impurity in a pruned random forest."""
    training = TrainingSet(Design.from_samples(spark, data_dir).train)
    forest = training.fit([Fit(STANDARD_DETECTORS["forest"])])
    return store_feature_ranking(forest, Workspace(spark, output_dir))


def component_decision_regions(
    spark: SparkSession,
    data_dir: str,
    family: str = "forest",
    step: float = 0.02,
    gamma: float = 0.5,
) -> DataFrame:
    """Compute a detector's decision regions on a mesh over the first two principal components.

    The detector is fitted on the training set's standardised component scores. ``family`` is one
    of the five standard families or ``svm_rbf``, an RBF SVM with kernel coefficient ``gamma``.
    """
    detector = get_family_preset(
        {**STANDARD_DETECTORS, "svm_rbf": Svm(RADIAL_SVM.c, gamma)}, family
    )
    points = projected_rows(Design.from_samples(spark, data_dir), 2).where(
        "split = 'train'"
    )
    train_2d = checkpoint(
        points.selectExpr("recording_id", "label", "point[0] AS x1", "point[1] AS x2")
    )
    feature_cols = ("x1", "x2")
    scaler = (
        TrainingSet(train_2d, feature_cols).require_both_classes().moments().scaler()
    )
    train_2d = train_2d.selectExpr(
        "recording_id", "label", *scaler.columns(feature_cols)
    )
    bounds = train_2d.selectExpr(
        "min(x1) low1", "max(x1) high1", "min(x2) low2", "max(x2) high2"
    )
    mesh = checkpoint(
        mesh_points(bounds, step).selectExpr(
            "shiftleft(bigint(i1), 32) + i2 AS recording_id",
            "0 AS label",
            "i1",
            "i2",
            *feature_cols,
        )
    )
    predictions = TrainingSet(train_2d, feature_cols).fit([Fit(detector)]).predict(mesh)
    # Force a sort-merge join: the mesh is generated from one row, so Spark underestimates its
    # size and would broadcast it.
    scored_mesh = mesh.join(predictions.hint("merge"), "recording_id")
    return scored_mesh.select("i1", "i2", *feature_cols, "score", "prediction")


def _fit_linear_terms(
    spark: SparkSession, data_dir: str, detector: Detector
) -> DataFrame:
    training = TrainingSet(
        Design.from_samples(spark, data_dir).train
    ).require_both_classes()
    (model,) = training.fit([Fit(detector)]).models
    rows = (
        (*term, model.objective, training.count())
        for term in model.terms(training.features)
    )
    return create_small_dataframe(
        spark, rows, f"{TERM_COLUMNS}, objective double, n_train bigint"
    )


def _predict_knn(
    spark: SparkSession, data_dir: str, detector: NearestNeighbours
) -> DataFrame:
    design = Design.from_samples(spark, data_dir)
    training = TrainingSet(design.train)
    if not training.count():
        columns_ddl = (
            "recording_id bigint, label int, probability double, prediction int"
        )
        return create_small_dataframe(spark, [], f"{columns_ddl}, kth_distance double")
    predictions = training.fit([Fit(detector)]).predict(design.test)
    return predictions.select(
        "recording_id", "label", "probability", "prediction", "kth_distance"
    )
