"""Array kernels that run within a single task, on bounded-size chunks of data partitioned by Spark."""
