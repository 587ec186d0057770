"""Task-local compute kernels for bounded batches of data. Spark handles the distribution."""
