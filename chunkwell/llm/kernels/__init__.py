"""NumPy kernels that run inside Spark tasks on batches and groups of bounded size."""
