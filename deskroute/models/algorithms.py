"""Registry of the four classification algorithms, keyed by name."""

from deskroute.errors import UnknownAlgorithm
from deskroute.models.base import Learner
from deskroute.models.logistic import OneVsRest
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.models.tree_growth import DecisionTree, RandomForest

ALGORITHMS: dict[str, Learner] = {
    learner.algorithm: learner
    for learner in (NaiveBayes(), DecisionTree(), RandomForest(), OneVsRest())
}
DEFAULT_ALGORITHM = NaiveBayes.algorithm


def get_learner(algorithm: str | None) -> Learner:
    """Return the named learner with default hyperparameters. The name must match exactly."""
    if algorithm not in ALGORITHMS:
        raise UnknownAlgorithm(f"{algorithm!r} is not one of {', '.join(ALGORITHMS)}")
    return ALGORITHMS[algorithm]
