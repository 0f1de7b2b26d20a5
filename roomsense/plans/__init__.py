"""Whole jobs and queries over a folder of landed feed tables.

Every public function here takes ``(spark, tables_dir)`` plus optional
parameters and returns a DataFrame; jobs that write also return what they wrote,
read back from storage.
"""
