"""Structured Streaming jobs that update tables incrementally as files arrive.

Records can arrive weeks late or correct earlier ones, and none may be dropped, so watermarks cannot be used. For each
key, Spark's state store tracks the latest version and the partitions of all versions seen. Each micro-batch can
therefore read and rewrite only the affected partitions of the job's tables. Results do not depend on how records are
ordered or batched.

Each job processes the available data and returns its output table. Rerunning with the same ``target_dir`` resumes
from the checkpoint; use a new ``target_dir`` after changing settings.
"""
