"""Landing folders, Avro reads and envelope unwrapping on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.sources.envelopes import latest_images
from quayside.sources.landing import AVRO_FORMAT, read_avro

ENVELOPE = ("topic string, source_schema string, source_table string, record_key string, "
            "op string, position long, ts timestamp, before_json string, after_json string")


def _envelopes(spark):
    """Made-up change envelopes of one code table."""
    t = "shop.warehouse.colors"
    rows = [
        (t, "warehouse", "colors", '{"id": 1}', "c", 10, dt.datetime(2024, 1, 1, 5, 10), None,
         '{"colorid":1,"colorname":"Red","lasteditedby":1,"validfrom":1,"validto":2}'),
        (t, "warehouse", "colors", '{"id": 1}', "u", 11, dt.datetime(2024, 1, 1, 7, 0),
         '{"colorid":1}', '{"colorid":1,"colorname":"RED","lasteditedby":1,"validfrom":1,"validto":2}'),
        (t, "warehouse", "colors", '{"id": 1}', "u", 11, dt.datetime(2024, 1, 1, 7, 0),
         '{"colorid":1}', '{"colorid":1,"colorname":"RED","lasteditedby":1,"validfrom":1,"validto":2}'),
        (t, "warehouse", "colors", '{"id": 1}', "d", 12, dt.datetime(2024, 1, 1, 8, 0),
         '{"colorid":1}', None),
        (t, "warehouse", "colors", '{"id": 1}', None, 13, dt.datetime(2024, 1, 1, 8, 1), None, None),
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def test_missing_avro_location_is_no_data(spark, tmp_dir):
    df = read_avro(spark, f"{tmp_dir}/no/such/hour", schema="a long, b string")
    assert df.count() == 0 and df.columns == ["a", "b"]
    present = f"{tmp_dir}/avro"
    spark.createDataFrame([(1, "x"), (2, "y")], "a long, b string").write.format(AVRO_FORMAT).save(
        present)
    assert read_avro(spark, present, F.col("a") > 1).count() == 1
