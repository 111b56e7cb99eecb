"""Test schema-validated reads, report settings and record channels (Kafka topics and text folders)."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from cartwake.operators.clicks import parse_clicks
from cartwake.plans.ads.log import publish_clicks
from cartwake.plans.reporting import read_actions_in_range
from cartwake.settings import ReportSettings
from cartwake.sinks.targets import CatalogTarget
from cartwake.sources.channels import (
    KafkaTopic,
    TextFolder,
    parse_kafka_records,
    open_channel,
)
from cartwake.sources.feeds import StreamConfig
from cartwake.sources.schemas import ACTIONS, AD_LOG
from cartwake.sources.tables import (
    SchemaError,
    read_actions,
    read_ad_log,
    require_schema,
)
from cartwake.streaming.ingest import LogArchive, stream_ingest, stream_log_archive
from tests.support import (
    DAY,
    make_action,
    ad_line,
    make_ad_log,
    assert_rows,
    at,
    make_table_df,
    to_sorted_tuples,
    make_df,
)


def test_stream_rejects_missing_path_or_invalid_schema(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_ingest(spark, str(tmp_path))
    make_table_df(spark, AD_LOG, make_ad_log([(0, "line")])).drop("line").write.parquet(
        f"{tmp_path}/{AD_LOG.name}.parquet"
    )
    with pytest.raises(SchemaError, match="line is missing"):
        stream_ingest(spark, str(tmp_path))


def test_require_schema_accepts_reordered_and_extra_columns(spark):
    actions_df = make_table_df(spark, ACTIONS, [make_action()])
    reordered_df = actions_df.select(
        lit(0).alias("extra"), *reversed(actions_df.columns)
    )
    assert require_schema(reordered_df, ACTIONS).collect() == actions_df.collect()


def test_date_partitions_are_read_as_strings_and_pruned(spark, tmp_path, capsys):
    actions_df = make_table_df(
        spark, ACTIONS, [make_action(seconds=day * DAY) for day in range(3)]
    )
    actions_df.write.partitionBy("date").parquet(f"{tmp_path}/{ACTIONS.name}.parquet")
    filtered_df = read_actions_in_range(
        spark, str(tmp_path), '{"startDate": "2025-03-12"}'
    )
    assert_rows(filtered_df.select("date"), [("2025-03-12",)])
    filtered_df.explain("formatted")
    assert re.search(r"PartitionFilters: .* >= 2025-03-12", capsys.readouterr().out)


def test_naive_arrival_timestamps_are_read_as_utc(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist(make_ad_log([(5, "line")])),
        tmp_path / f"{AD_LOG.name}.parquet",
    )
    assert_rows(read_ad_log(spark, str(tmp_path)), [(0, 0, at(5), "line")])


def test_catalog_tables_support_batch_and_streaming_reads(spark):
    database = f"shop_{uuid.uuid4().hex}"
    CatalogTarget(spark, database).replace(
        ACTIONS.name, make_table_df(spark, ACTIONS, [make_action()])
    )
    CatalogTarget(spark, database).replace(
        AD_LOG.name, make_table_df(spark, AD_LOG, make_ad_log([(0, ad_line(0))]))
    )
    assert read_actions(spark, f"database:{database}").count() == 1
    assert read_actions(spark, f"table:{database}.{ACTIONS.name}").count() == 1
    assert stream_ingest(spark, f"database:{database}").count() == 1


def test_page_flow_yields_distinct_valid_transitions():
    settings = ReportSettings.from_json(
        '{"targetPageFlow": "1,2,1,2, 3,4,05,6,7,", "owner": 1, "endDate": null}'
    )
    assert (settings.start_date, settings.end_date, settings.hops) == (
        None,
        None,
        [(1, 2), (2, 1), (6, 7)],
    )


@pytest.mark.parametrize(
    "text", ["", "[]", '{"startDate": ', '{"startDate": ["2025"]}']
)
def test_malformed_settings_are_rejected(text):
    with pytest.raises(ValueError):
        ReportSettings.from_json(text)


def test_published_clicks_round_trip_through_stream_ingest(spark, tmp_path):
    lines = [
        ad_line(0),
        ad_line(0),
        ad_line(1, "a\nb", "c\r", "岚栖", "%0A%25"),
        "007 a  u 1 extra  ",
    ]
    clicks_df = parse_clicks(
        make_table_df(spark, AD_LOG, make_ad_log((0, line) for line in lines))
    )
    assert_rows(
        publish_clicks(clicks_df, str(tmp_path)),
        [(line,) for line in [*lines[:3], "7 a  u 1"]],
    )
    columns = ["event_time", "area", "city", "user_id", "ad_id"]
    ingested_df = stream_ingest(
        spark, "unused", feed=StreamConfig(str(tmp_path), follow=False)
    )
    assert_rows(
        ingested_df.select(*columns), to_sorted_tuples(clicks_df.select(*columns))
    )
    assert ingested_df.select("log_partition", "log_offset").distinct().count() == len(
        lines
    )


def test_records_are_published_byte_for_byte(spark, tmp_path):
    line = ad_line(0, "a\\n%0A", "50%off", "岚")
    publish_clicks(
        parse_clicks(make_table_df(spark, AD_LOG, make_ad_log([(0, line)]))),
        str(tmp_path),
    )
    assert [file.read_bytes() for file in tmp_path.rglob("part-*.txt")] == [
        f"{line}\n".encode()
    ]


def test_external_file_is_read_verbatim_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 40)
    lines = [
        ad_line(0, "a%0Ab"),
        *[""] * 100,
        '{"line":"x"}',
        "a\rb",
        *map(ad_line, range(20)),
    ]
    (tmp_path / "foreign.log").write_bytes(("\n".join(lines) + "\r\n").encode())
    archived_rows = to_sorted_tuples(
        stream_log_archive(
            spark, "unused", feed=StreamConfig(str(tmp_path), follow=False)
        )
    )
    assert [line for *_, line in archived_rows] == lines and len(
        {row[:2] for row in archived_rows}
    ) == len(lines)


def test_client_options_are_passed_to_kafka_connector(spark, configure):
    configure("spark.cartwake.kafka.security.protocol", "SSL")
    options = open_channel("kafka://one?group.id=ads").client_options(spark)
    assert options == {
        "kafka.bootstrap.servers": "one",
        "kafka.group.id": "ads",
        "kafka.security.protocol": "SSL",
    }


def test_log_archive_is_readable_as_source(spark, small_source, tmp_path):
    for _ in range(2):
        stream_log_archive(spark, small_source, str(tmp_path))
    archive_path = LogArchive(spark, str(tmp_path)).folder
    assert_rows(
        read_ad_log(spark, archive_path),
        to_sorted_tuples(read_ad_log(spark, small_source)),
    )


@pytest.mark.parametrize(
    ("address", "channel"),
    [
        (
            "kafka://one:9092,two:9092",
            KafkaTopic("one:9092,two:9092", "ads_log", "latest"),
        ),
        (
            "kafka://one:9092/clicks?from=earliest",
            KafkaTopic("one:9092", "clicks", "earliest"),
        ),
        (
            "kafka://one?group.id=ads&from=earliest",
            KafkaTopic("one", "ads_log", "earliest", {"group.id": "ads"}),
        ),
        ("hdfs:///landing/", TextFolder("hdfs:///landing")),
    ],
)
def test_open_channel_parses_address(address, channel):
    assert open_channel(address) == channel


def test_kafka_messages_are_parsed_into_log_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = make_df(
        spark,
        schema,
        [
            (None, "1 岚 b 2 3".encode(), "t", 4, 9, at(0)),
            (None, None, "t", 4, 10, at(1)),
        ],
    )
    assert_rows(
        require_schema(parse_kafka_records(messages_df), AD_LOG),
        [(4, 9, at(0), "1 岚 b 2 3"), (4, 10, at(1), None)],
    )
