"""Run one streaming job until it is stopped, or until its input is drained.

    python -m shoppulse.streaming devices --from /landed/startup --tables /tables --checkpoint /checkpoints/devices
    python -m shoppulse.streaming orders --from kafka://host1:9092,host2:9092/orders --tables /tables \\
        --checkpoint /checkpoints/orders --every "3 seconds"

``--from`` names a landed folder or a Kafka topic, which needs Spark's Kafka connector.
``sale_detail`` takes ``--lines``, ``--users`` and ``--products`` too. Start a job again with its
checkpoint, and it goes on where it stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoppulse.session import build_session
from shoppulse.sources.topics import read_kafka_stream
from shoppulse.streaming.cdc_job import start_cdc_stream, start_topics_stream
from shoppulse.streaming.dau_job import start_dau_stream
from shoppulse.streaming.device_registry_job import start_device_registry_stream
from shoppulse.streaming.order_job import start_order_stream
from shoppulse.streaming.order_state_job import start_order_state_stream
from shoppulse.streaming.sale_detail_job import start_sale_detail_stream

KAFKA = "kafka://"
JOBS = ["devices", "device_registry", "orders", "change_log", "shop_topics", "order_states", "sale_detail"]


def topic_source(spark: SparkSession, name: str) -> DataFrame | str:
    """A landed folder as it is, or the stream of ``kafka://servers/topic``."""
    if not name.startswith(KAFKA):
        return name
    servers, _, topic = name[len(KAFKA) :].partition("/")
    if not servers or not topic:
        raise ValueError("a Kafka source is written kafka://servers/topic")
    return read_kafka_stream(spark, servers, topic)


def start(spark: SparkSession, job: str, args: argparse.Namespace) -> StreamingQuery:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    tables, checkpoint = args.tables.rstrip("/"), args.checkpoint
    if job == "change_log":
        return start_cdc_stream(spark, args.source, f"{tables}/order_topic", checkpoint, trigger=trigger)
    if job == "order_states":
        return start_order_state_stream(
            spark, args.source, f"{tables}/order_states", f"{tables}/order_state_quarantine", checkpoint, trigger=trigger
        )
    if job == "shop_topics":
        return start_topics_stream(spark, args.source, f"{tables}/topics", checkpoint, trigger=trigger)
    source = topic_source(spark, args.source)
    if job == "device_registry":
        return start_device_registry_stream(
            spark, source, f"{tables}/devices", f"{tables}/device_quarantine", checkpoint, trigger
        )
    if job == "devices":
        return start_dau_stream(
            spark, source, f"{tables}/device_days", f"{tables}/startup_quarantine", checkpoint, trigger,
            first_days_path=f"{tables}/first_days",
        )
    if job == "orders":
        return start_order_stream(spark, source, f"{tables}/orders", f"{tables}/order_quarantine", checkpoint, trigger)
    return start_sale_detail_stream(
        spark, args.lines, source, args.users, args.products, f"{tables}/sales", checkpoint, trigger
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoppulse.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--from", dest="source", required=True, help="landed folder, or kafka://servers/topic")
    parser.add_argument("--tables", required=True, help="folder of the stored tables")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--every", help='time between micro-batches, such as "3 seconds"; without it, drain and stop')
    parser.add_argument("--lines", help="landed order lines")
    parser.add_argument("--users", help="landed user versions")
    parser.add_argument("--products", help="product table")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    if args.job == "sale_detail" and not (args.lines and args.users and args.products):
        parser.error("sale_detail needs --lines, --users and --products")
    start(build_session(args.master), args.job, args).awaitTermination()


if __name__ == "__main__":
    main()
