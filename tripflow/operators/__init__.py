"""DataFrame -> DataFrame operators of the trip pipeline."""
