"""Jobs composed from the operators.

Each public function taking ``(spark, folder)`` reads the stored tables of
``folder`` and returns one result as a DataFrame; intermediate tables are
written below the session's shared folder (``spark.checkpoint.dir``).
"""
