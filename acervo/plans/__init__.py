"""Runnable jobs: each public function takes ``(spark, tables_dir)``."""
