"""Predefined jobs: each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also take a `warehouse_dir`. When rerun with the same one, they resume where
they stopped. Without one, they use a scratch directory that lasts for the application's lifetime.
Change feeds and landing files are read from the input directory, unless a `changes_dir` or
`landing_dir` is given.
"""
