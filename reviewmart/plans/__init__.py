"""Jobs: each public function named after a table or report takes
``(spark, source_dir)`` and returns a lazy DataFrame; the builders they use
take and return DataFrames so they compose into larger loads."""
