"""Reference SQL (DuckDB dialect) for :mod:`shoppulse.plans.compaction`: a
compacted table holds exactly the rows of the table before compaction."""

from shoppulse.plans.devices_sql import STREAM_DAU_JOB
from shoppulse.plans.orders_sql import SINK_ORDERS_UPSERT

DAU_TABLE_COMPACTION = STREAM_DAU_JOB

ORDER_TABLE_COMPACTION = SINK_ORDERS_UPSERT
