"""The weather jobs. Each public job is a function of ``(spark, tables_root)`` that
reads the named Parquet tables below ``tables_root`` and returns its result DataFrame;
jobs that write tables do so in a fresh folder under ``spark.checkpoint.dir`` and
return what they wrote, read back."""
