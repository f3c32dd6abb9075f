"""DataFrame -> DataFrame operators of the detection workflow."""
