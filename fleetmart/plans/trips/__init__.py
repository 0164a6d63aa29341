"""Taxi trip pipeline: load monthly Parquet files, clean the trips and build a star schema."""
