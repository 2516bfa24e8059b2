"""Statistical and numerical models. Spark partitions the work, and MLlib or NumPy runs the computation in each task."""
