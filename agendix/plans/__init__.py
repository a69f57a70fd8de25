"""The jobs. Each public job takes ``(spark, root, ...)``, reads the tables under ``root`` and
returns a lazy DataFrame; jobs that publish tables also write them to a folder of Parquet tables."""
