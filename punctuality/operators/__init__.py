"""DataFrame -> DataFrame operators of the punctuality pipeline."""
