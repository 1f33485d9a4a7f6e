"""DataFrame -> DataFrame operators of the demand pipeline."""
