"""Fall study presets: standard detectors, five grid searches and eleven validation curves."""

from dataclasses import dataclass, replace

from tiltwise.functions.metrics import Metric
from tiltwise.models.base import Detector
from tiltwise.models.forest import RandomForest
from tiltwise.models.knn import NearestNeighbours
from tiltwise.models.margin import N_LANDMARKS, Adaline, Logistic, Svm
from tiltwise.models.selection import Folds, log_space, parameter_grid
from tiltwise.schema import FEATURES, FEATURES_WITH_IDS


@dataclass(frozen=True)
class Grid:
    """Detectors to cross-validate on shared folds, and the ``metric`` used to score them.

    ``settings`` lists the detector hyperparameters to include in the results. ``sweeps`` groups
    the detectors into one or more parameter sweeps. Candidates are numbered from 1 across all
    sweeps, and the ``step`` setting is the zero-based index within a sweep.
    """

    settings: tuple[str, ...]
    sweeps: tuple[tuple[Detector, ...], ...]
    folds: Folds
    features: tuple[str, ...] = FEATURES
    with_train_scores: bool = True
    metric: Metric = "f2"

    @property
    def detectors(self) -> list[Detector]:
        return [detector for sweep in self.sweeps for detector in sweep]

    def with_settings(self, **overrides) -> "Grid":
        """Return a copy of this grid with ``overrides`` applied to every detector."""
        sweeps = (
            tuple(replace(detector, **overrides) for detector in sweep)
            for sweep in self.sweeps
        )
        return replace(self, sweeps=tuple(sweeps))


def get_family_preset(presets: dict, family: str):
    """Look up a family's entry in ``STANDARD_DETECTORS`` or ``SEARCHES``."""
    if family not in presets:
        raise ValueError(
            f"Unknown family {family!r}; choose one of {', '.join(presets)}."
        )
    return presets[family]


# Holdout split for exploratory analysis, and the number of PCA components for the k-NN search.
HOLDOUT_FRACTION = 0.3
HOLDOUT_SEED = 0
N_COMPONENTS = 15

ORDERED_FOLDS = Folds(10)
SHUFFLED_FOLDS = Folds(10, seed=1)

# One untuned detector per family, for jobs that do not run a hyperparameter search.
STANDARD_DETECTORS = {
    "adaline": Adaline("l2", alpha=0.1),
    "logistic": Logistic("l2", c=0.1),
    "svm": Svm(c=0.01),
    "knn": NearestNeighbours(k=10, p=2, n_components=N_COMPONENTS),
    "forest": RandomForest(n_trees=100, max_depth=4, min_leaf=2, ccp_alpha=0.001),
}
RADIAL_SVM = Svm(c=0.1, gamma=0.005)

# Parameter grid, folds and features for each family's search.
SEARCHES = {
    "adaline": Grid(
        ("penalty", "alpha"),
        (
            parameter_grid(
                Adaline,
                penalty=["l1"],
                alpha=[0.0005, 0.001, 0.0025, 0.005, 0.0075, 0.01],
            ),
            parameter_grid(Adaline, penalty=["l2"], alpha=[0.1, 0.2, 0.4, 0.6, 0.8, 1]),
        ),
        SHUFFLED_FOLDS,
    ),
    "logistic": Grid(
        ("penalty", "c"),
        (parameter_grid(Logistic, penalty=["l2", "l1"], c=[0.09, 0.1, 0.2, 0.3]),),
        SHUFFLED_FOLDS,
    ),
    "knn": Grid(
        ("k", "p"),
        (parameter_grid(NearestNeighbours, k=range(10, 25), p=[1, 2]),),
        ORDERED_FOLDS,
    ),
    "forest": Grid(
        ("ccp_alpha", "max_depth", "min_leaf", "n_trees"),
        (
            parameter_grid(
                RandomForest,
                ccp_alpha=[0.001, 0.002],
                max_depth=[2, 3, 4],
                min_leaf=[2, 4, 6],
                n_trees=[25, 50, 75, 100],
            ),
        ),
        Folds(10, seed=42),
    ),
    "svm": Grid(
        ("kernel", "c", "gamma"),
        (
            parameter_grid(Svm, c=[step / 1000 for step in range(1, 11)]),
            parameter_grid(Svm, c=[0.1, 0.25, 0.5, 0.9], gamma=[0.001, 0.0025, 0.003]),
        ),
        SHUFFLED_FOLDS,
        FEATURES_WITH_IDS,
        with_train_scores=False,
    ),
}

# Values of C shared by all cost curves.
_C_VALUES = [0.001, 0.01, 0.1, 1, 10, 100]

# Above this gamma, the RBF kernel overfits and would need nearly one landmark per training row.
NARROW_GAMMA, NARROW_LANDMARKS = 0.01, 512


def gamma_curve(
    n_landmarks: int = N_LANDMARKS, narrow_landmarks: int = NARROW_LANDMARKS
) -> Grid:
    """Build the gamma sweep, with a separate landmark limit for narrow (high-gamma) kernels."""
    limits = {False: n_landmarks, True: min(n_landmarks, narrow_landmarks)}
    sweep = (
        Svm(0.1, gamma, limits[gamma > NARROW_GAMMA]) for gamma in log_space(-4, 0, 100)
    )
    return Grid(("step", "gamma"), (tuple(sweep),), Folds(5, seed=17))


# Parameter values and folds for the validation curves, with one sweep per curve.
CURVES = {
    "adaline_alpha": Grid(
        ("penalty", "step", "alpha"),
        (
            parameter_grid(Adaline, penalty=["l1"], alpha=log_space(-2, 0, 20)),
            parameter_grid(Adaline, penalty=["l2"], alpha=log_space(-2, 2, 20)),
        ),
        Folds(5, seed=1),
    ),
    "logistic_cost": Grid(
        ("penalty", "step", "c"),
        (
            parameter_grid(Logistic, penalty=["l2"], c=_C_VALUES),
            parameter_grid(Logistic, penalty=["l1"], c=_C_VALUES),
        ),
        Folds(5, seed=1),
    ),
    "knn_neighbour": Grid(
        ("p", "k"),
        (
            parameter_grid(NearestNeighbours, p=[1], k=range(1, 25)),
            parameter_grid(NearestNeighbours, p=[2], k=range(1, 25)),
        ),
        Folds(5, seed=42),
    ),
    "forest_depth": Grid(
        ("max_depth",),
        (parameter_grid(RandomForest, n_trees=[20], max_depth=[1, *range(2, 21, 2)]),),
        Folds(10, seed=42),
        FEATURES_WITH_IDS,
    ),
    "forest_size": Grid(
        ("n_trees",),
        (
            parameter_grid(
                RandomForest, max_depth=[4], n_trees=[10, 50, 100, 150, 200, 300, 400]
            ),
        ),
        Folds(10, seed=42),
        FEATURES_WITH_IDS,
    ),
    "svm_rbf_gamma": gamma_curve(),
    "svm_rbf_cost": Grid(
        ("step", "c"),
        (parameter_grid(Svm, gamma=[0.005], c=_C_VALUES),),
        Folds(5, seed=17),
    ),
    "svm_linear_cost": Grid(
        ("step", "c"), (parameter_grid(Svm, c=_C_VALUES),), Folds(5, seed=17)
    ),
}

LANDMARK_CURVE = Grid(
    ("n_landmarks",),
    (
        tuple(
            replace(RADIAL_SVM, n_landmarks=2**n, max_gain_left=0) for n in range(3, 10)
        ),
    ),
    Folds(5, seed=17),
)

FALL_WEIGHT_CURVE = Grid(
    ("fall_weight",),
    (
        parameter_grid(
            Logistic, penalty=["l2"], c=[0.1], fall_weight=[1, 2, 4, 10, 20, 50]
        ),
    ),
    Folds(5, seed=1),
)
