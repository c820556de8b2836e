"""Spark jobs. Each takes a session and the input table directory, and returns its result.

Jobs that write tables also take ``out_dir``. Rerunning with the same directory resumes from its
existing state. If it is omitted, the job uses a new directory under ``spark.checkpoint.dir`` that
lasts for the lifetime of the application.

``sql/`` holds reference implementations in plain DuckDB SQL, which the tests compare against.
"""
