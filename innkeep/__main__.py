"""Command line for the jobs: ``python -m innkeep <job> ...``, or ``spark-submit innkeep/__main__.py <job> ...``.

Bookings are read from files (Parquet or Avro).  Hotel messages come from
Kafka (``--kafka-servers``) or from a Parquet table of topic records
(``--messages``).  The session is the one ``spark-submit`` configures, or a
local one when run directly.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _messages(spark: SparkSession, args):
    from innkeep.sources import topic
    if args.kafka_servers:
        if args.job == "validate-text":  # reads partition 0 only
            options = topic.kafka_options(args.kafka_servers, args.topic, {0: args.start_offset},
                                          {0: args.end_offset}, partitions=[0])
        else:
            options = topic.kafka_options(args.kafka_servers, args.topic)
        return topic.read_kafka(spark, options)
    if not args.messages:
        raise SystemExit("give --messages (a table of topic records) or --kafka-servers")
    return topic.records(spark.read.parquet(args.messages))


def _bookings(spark: SparkSession, args):
    from innkeep.sources.bookings import read_bookings
    return read_bookings(spark, args.bookings, args.bookings_format)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="innkeep", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["validate", "validate-strict", "validate-text",
                                        "directory", "ingest-bookings"])
    parser.add_argument("--bookings", help="booking files")
    parser.add_argument("--bookings-format", default="parquet", choices=["parquet", "avro"])
    parser.add_argument("--messages", help="Parquet table of hotel topic records")
    parser.add_argument("--kafka-servers", help="Kafka bootstrap servers of the hotel topic")
    parser.add_argument("--topic", default="hotel-directory")
    parser.add_argument("--target", required=True, help="folder of the stored output")
    parser.add_argument("--reports", help="folder for the reports")
    parser.add_argument("--quarantine", help="folder for rejected messages")
    parser.add_argument("--min-days", type=int, default=2)
    parser.add_argument("--max-days", type=int, default=30)
    parser.add_argument("--records-per-file", type=int, help="bound on the rows of each stored file")
    parser.add_argument("--start-offset", type=int, default=0, help="first topic offset that validate-text reads")
    parser.add_argument("--end-offset", type=int, default=200000, help="topic offset before which validate-text stops")
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    if active is None:
        from innkeep.session import build_session
        active = build_session()
    spark = active

    from innkeep.plans import ingest, validate_job
    if args.job in ("validate", "validate-strict"):
        run = (validate_job.validate_bookings_job if args.job == "validate"
               else validate_job.validate_bookings_strict_job)
        result = run(spark, _bookings(spark, args), _messages(spark, args), args.target,
                     reports_dir=args.reports, topic=args.topic,
                     min_days=args.min_days, max_days=args.max_days,
                     records_per_file=args.records_per_file)
        result.country_counts.orderBy("country").show(50, truncate=False)
    elif args.job == "validate-text":
        result = validate_job.validate_bookings_text_job(
            spark, _bookings(spark, args), _messages(spark, args), args.target, topic=args.topic,
            start=args.start_offset, end=args.end_offset, min_days=args.min_days, max_days=args.max_days)
        for name in ("bookings_with_hotels", "members_by_country", "members_by_city") if args.reports else ():
            getattr(result, name).write.mode("overwrite").parquet(f"{args.reports}/{name}")
    elif args.job == "directory":
        ingest.hotel_directory_job(spark, _messages(spark, args), args.target,
                                   args.quarantine or args.target + "_quarantine", args.topic)
    else:
        ingest.booking_ingest_job(spark, spark.read.format(
            "org.apache.spark.sql.avro.AvroFileFormat" if args.bookings_format == "avro"
            else args.bookings_format).load(args.bookings), args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
