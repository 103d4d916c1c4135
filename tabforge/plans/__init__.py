"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame; side outputs go under the shared work folder
(``spark.checkpoint.dir``)."""
