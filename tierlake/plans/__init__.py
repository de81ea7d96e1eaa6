"""Dataset definitions used by the layer jobs to build their Spark plans."""
