"""Table-level jobs. Each public function takes ``(spark, data_dir)``, reads the
named Parquet tables in ``data_dir`` and returns the job's result DataFrame. Jobs
that persist tables write them under a fresh folder of the shared checkpoint
location and return what they wrote, read back."""
