"""DataFrame -> DataFrame operators of the pipeline and of the analytics built on its tables."""
