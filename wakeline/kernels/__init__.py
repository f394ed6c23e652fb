"""NumPy kernels that run inside Spark tasks on point sequences of bounded size."""
