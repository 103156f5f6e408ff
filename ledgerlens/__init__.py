"""ledgerlens: Spark-native feature engineering, scorecard binning, feature
selection, propensity modelling and model evaluation for retail-banking
customer and transaction tables.

Every job is a lazy DataFrame plan built with the public DataFrame / SQL /
``pyspark.ml`` APIs, so it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
