"""Model training, scoring and evaluation with pyspark.ml."""
