"""Predefined plans: each takes a SparkSession and a data directory, and returns a DataFrame.

Plans that write tables also take ``target``, the lakehouse root directory. It defaults to a new
directory under ``spark.checkpoint.dir``; calling again with the same ``target`` resumes from the
previous run. Streaming plans also take ``batch_size``, the maximum rows per micro-batch, and start
each stream once.

An incrementally updated lakehouse can serve as the data directory. Reports then read its stored
tables, and if ``target`` is the same directory, repairs and live tables operate on them too.
"""
