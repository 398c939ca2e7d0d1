"""Prebuilt jobs for a web shop's orders, customers and products.

Each job takes a Spark session and a directory of Parquet tables, and returns a DataFrame.
Jobs that write also take a ``work_dir``. When rerun with the same directory, streaming jobs resume
from their checkpoints, publishing jobs append only new data, and one-shot batch jobs reject it.
Without a ``work_dir``, jobs use temporary storage that is removed when the application exits.
"""
