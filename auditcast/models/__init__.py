"""Classifiers, forecasters and hyperparameter search."""
