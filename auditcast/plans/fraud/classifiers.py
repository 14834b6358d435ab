"""Train fraud classifiers on the encoded reports.

Each ``fraud_*`` job splits the labelled reports, fits features on the training set, balances it, trains a model and
returns every usable report's cohort, label, score and prediction. The result is empty unless the training set
contains both classes. See :func:`~auditcast.plans.fraud.publishing.publish` for the outputs written. The keyword
arguments ``one_hot``, ``pair_means`` and ``poly`` override the classifier's default feature options.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from auditcast.models.autoencoder import AutoencoderNeighbors
from auditcast.models.base import Classifier
from auditcast.models.experiment import Experiment, TrainedClassifier
from auditcast.models.logistic import LogisticRegression
from auditcast.models.naive_bayes import NaiveBayes
from auditcast.models.perceptron import Perceptron
from auditcast.models.svm import SupportVectorMachine
from auditcast.models.trees.boosters import (
    AdaBoost,
    DepthwiseBoosting,
    LeafwiseBoosting,
)
from auditcast.models.trees.forest import RandomForest
from auditcast.models.trees.single import DecisionTree
from auditcast.models.trees.symmetric import SymmetricBoosting
from auditcast.operators.features import FeatureOptions
from auditcast.operators.splits import TRAIN
from auditcast.plans.fraud.publishing import publish
from auditcast.runtime import create_empty_df
from auditcast.sources.store import Outputs
from auditcast.sources.tables import read_table

SCORE_COLUMNS = "row_id bigint, cohort string, label int, score double, prediction int"
KEYS_AS_NUMBERS = FeatureOptions()
KEYS_AS_INDICATORS = FeatureOptions(one_hot=True)

# Registry of classifiers by name, with their default hyperparameters and feature options.
CLASSIFIERS: dict[str, tuple[Classifier, FeatureOptions]] = {
    "logistic_regression": (LogisticRegression(), KEYS_AS_INDICATORS),
    "decision_tree": (DecisionTree(), KEYS_AS_NUMBERS),
    "naive_bayes": (NaiveBayes(), KEYS_AS_NUMBERS),
    "random_forest": (RandomForest(), KEYS_AS_NUMBERS),
    "boost_depthwise": (DepthwiseBoosting(), KEYS_AS_NUMBERS),
    "boost_leafwise": (LeafwiseBoosting(), KEYS_AS_NUMBERS),
    "boost_symmetric": (SymmetricBoosting(), KEYS_AS_NUMBERS),
    "adaboost": (AdaBoost(), KEYS_AS_NUMBERS),
    "kernel_svm": (SupportVectorMachine(), KEYS_AS_INDICATORS),
    "mlp": (Perceptron(), KEYS_AS_INDICATORS),
    "autoencoder_knn": (AutoencoderNeighbors(), FeatureOptions(scale_keys=True)),
}


def evaluate_classifier(
    spark: SparkSession, data_dir: str, model: str = "random_forest", **features: bool
) -> DataFrame:
    """Train the classifier named ``model`` and return training and validation metrics, scoring only those sets."""
    return _train(
        Experiment(read_table(spark, data_dir, "coded_reports")), model, features
    ).evaluate()


def predict_uninspected(
    spark: SparkSession, data_dir: str, model: str = "random_forest", **features: bool
) -> DataFrame:
    """Train the classifier named ``model`` and return its predictions for the uninspected reports."""
    return _train(
        Experiment(read_table(spark, data_dir, "coded_reports")), model, features
    ).predict()


def fraud_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using regularised logistic regression on one-hot encoded sellers and products."""
    return _train_and_publish(
        spark, data_dir, output_dir, "logistic_regression", features
    )


def fraud_logistic_all_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using logistic regression on one-hot keys, seller-product means and degree-2 polynomial features."""
    return _train_and_publish(
        spark,
        data_dir,
        output_dir,
        "logistic_regression",
        {"pair_means": True, "poly": True} | features,
    )


def fraud_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using a single unpruned decision tree."""
    return _train_and_publish(spark, data_dir, output_dir, "decision_tree", features)


def fraud_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using Gaussian naive Bayes."""
    return _train_and_publish(spark, data_dir, output_dir, "naive_bayes", features)


def fraud_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using a random forest of 100 unpruned trees."""
    return _train_and_publish(spark, data_dir, output_dir, "random_forest", features)


def fraud_boost_depthwise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using 100 gradient-boosted trees grown depth-wise."""
    return _train_and_publish(spark, data_dir, output_dir, "boost_depthwise", features)


def fraud_boost_leafwise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using 100 gradient-boosted trees grown leaf-wise (best-first)."""
    return _train_and_publish(spark, data_dir, output_dir, "boost_leafwise", features)


def fraud_boost_symmetric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using 1,000 gradient-boosted symmetric trees."""
    return _train_and_publish(spark, data_dir, output_dir, "boost_symmetric", features)


def fraud_adaboost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using AdaBoost with 200 trees."""
    return _train_and_publish(spark, data_dir, output_dir, "adaboost", features)


def fraud_kernel_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using a support vector machine with an RBF kernel. The score is a signed margin."""
    return _train_and_publish(spark, data_dir, output_dir, "kernel_svm", features)


def fraud_mlp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using a 16-layer MLP, flagging scores above 0.4."""
    return _train_and_publish(spark, data_dir, output_dir, "mlp", features)


def fraud_autoencoder_knn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **features: bool
) -> DataFrame:
    """Detect fraud using k-nearest neighbours (k=3) on autoencoder reconstructions.

    The encoded keys are standardised like the numeric features, since raw codes would saturate the tanh units.
    """
    return _train_and_publish(spark, data_dir, output_dir, "autoencoder_knn", features)


def _train_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model: str,
    features: dict[str, bool],
) -> DataFrame:
    experiment = Experiment(read_table(spark, data_dir, "coded_reports"))
    if not experiment.has_both_classes(TRAIN):
        return create_empty_df(spark, SCORE_COLUMNS)
    return publish(_train(experiment, model, features), Outputs(spark, output_dir))


def _train(
    experiment: Experiment, model: str, features: dict[str, bool]
) -> TrainedClassifier:
    if model not in CLASSIFIERS:
        raise ValueError(
            f"There is no classifier named {model!r}; choose from {', '.join(CLASSIFIERS)}"
        )
    classifier, default_options = CLASSIFIERS[model]
    return experiment.train(
        classifier, experiment.training_data(replace(default_options, **features))
    )
