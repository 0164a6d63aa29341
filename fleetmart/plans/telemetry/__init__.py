"""Drive telemetry pipeline, from zipped CSV files through the raw, typed and clean layers to a star schema."""
