"""DataFrame -> DataFrame operators of the alert pipeline."""
