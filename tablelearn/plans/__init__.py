"""Named jobs (spark, folder) -> DataFrame over the Parquet tables, with reference SQL."""
