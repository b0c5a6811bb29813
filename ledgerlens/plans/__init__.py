"""Whole jobs over a storage folder of landed tables: ``(spark, data_dir)``."""
