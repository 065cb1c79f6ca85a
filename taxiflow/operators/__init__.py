"""DataFrame -> DataFrame operators of each warehouse layer."""
