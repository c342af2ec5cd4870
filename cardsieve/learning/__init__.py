"""Model training. Every trainer takes a ``TrainingSet`` and returns a ``Model``."""
