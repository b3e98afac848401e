"""Ready-made jobs over stored tables.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds one
Parquet dataset per table (``dn_messages.parquet``, ``alarm_rules.parquet``,
...), and returns the job's result as a DataFrame.
"""
