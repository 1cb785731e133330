"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take an `output_dir`. Rerunning with the same `output_dir` resumes or
overwrites the results. If it is omitted, output goes to a new directory under `spark.checkpoint.dir`.
"""
