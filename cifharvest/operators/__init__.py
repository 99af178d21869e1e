"""DataFrame -> DataFrame operators of the harvest pipeline."""
