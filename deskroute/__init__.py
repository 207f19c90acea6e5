"""Train assignee classifiers on complaint tickets and route new tickets with Apache Spark."""

from deskroute.models.logistic import OneVsRest
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.models.tree_growth import DecisionTree, RandomForest
from deskroute.operators.cleaning import StopList
from deskroute.operators.features import Hashing
from deskroute.operators.routing import route
from deskroute.plans.builds import build, retrain
from deskroute.sources.model_store import ModelStore

__version__ = "0.1.0"

__all__ = [
    "DecisionTree",
    "Hashing",
    "ModelStore",
    "NaiveBayes",
    "OneVsRest",
    "RandomForest",
    "StopList",
    "build",
    "retrain",
    "route",
]
