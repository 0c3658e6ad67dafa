"""Models that are trained on Spark and persisted for inference in later runs."""
