"""Distributed model training, scoring and explanation on ``pyspark.ml``."""
