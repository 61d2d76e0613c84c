"""Text classifiers: training with MLlib, saved pipelines, scoring and subword encoding."""
