"""Runnable jobs: each reads the datasets from a folder and returns its result table.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the datasets as
``<name>.parquet``. Jobs that publish tables write them under a fresh folder in
the session's shared work directory (see ``tillroll.session.work_root``).
"""
