"""Whole jobs and reports over a data folder.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame. ``data_dir`` holds one Parquet file or folder per landed
input: ``startup_msgs``, ``order_msgs``, ``change_entries``, ``order_detail``,
``user_info``, ``sku_info`` and ``base_province``. Jobs that store tables write
them under a fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
