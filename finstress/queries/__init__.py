"""Predefined queries. Each takes a SparkSession and a source directory, and returns a DataFrame.

Queries that return a job's output run the job in a new scratch directory. To persist the output, call the job in
``finstress.plans`` or ``finstress.streaming`` with an output directory, or use the command line.
"""
