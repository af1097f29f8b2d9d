"""Batch jobs. Each takes a Spark session and the source directory, and returns its result.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under the cluster's shared
directory. The ``sql`` directory holds reference SQL implementations used to test the exact results.
"""
