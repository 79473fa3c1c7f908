"""The jobs. Each public function of ``(spark, data_dir)`` reads the tables it
needs from ``data_dir`` (a folder of ``<table>.parquet``) and returns its
result as a DataFrame; streaming jobs run over the landed input and return
what they wrote. The transforms they are built from take and return
DataFrames, so the same logic runs on any source."""
