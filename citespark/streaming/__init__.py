"""Incremental jobs over landed record files, restartable from their checkpoints."""
