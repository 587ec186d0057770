"""Storage for output datasets, intermediate results and job state persisted between runs."""
