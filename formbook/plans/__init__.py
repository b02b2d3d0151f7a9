"""Batch jobs.

A job is a function of a session and the folder with the input tables, and returns a DataFrame. One
that writes takes ``output``; without it, files go to a work folder that lasts as long as the
application. A ``.sql`` file beside a job states the same result for DuckDB, for the tests.
"""
