"""Pipeline jobs.

Each job has a core function that takes DataFrames and folders, and a ``(spark, data_dir)`` entry
point that runs it on a folder of landing tables. Jobs that persist tables write to their own
subfolder of ``folder``, which defaults to the shared folder.
"""
