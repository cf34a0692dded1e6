"""Regressors and classifiers.

A regressor is any ``pyspark.ml`` estimator that predicts ``label`` from the ``features`` vector and
whose model adds a ``prediction`` column. MLlib's regressors follow this convention by default, as
do all those defined here; ensembles and validation accept either kind.
"""
