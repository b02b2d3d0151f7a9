"""Plain-Python reference implementations that compute each job's expected output independently of the library."""
