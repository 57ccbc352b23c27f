"""Ready-made jobs over the project's tables.

Each public function takes ``(spark, tables_dir)`` - the folder holding the
``<name>.parquet`` tables - and returns a lazy DataFrame; jobs that write
files put them in a fresh folder below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""
