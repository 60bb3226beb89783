"""Streaming jobs that update tables as Parquet files arrive in `<source>/<table>.parquet`.

Each job processes the available files and returns its table, unless its `StreamConfig` sets a
trigger interval to keep it running. Checkpoints are stored under `target`, so later runs with the
same target process only new files. No job sets a watermark, because late rows must not be dropped.
"""
