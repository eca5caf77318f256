"""Test that activity parsed from one large input partition is read back in multiple splits."""

from slopewise.plans.common import write_activity
from tests.support import settings


def test_activity_from_single_partition_is_read_in_multiple_splits(spark, outputs):
    segments_expr = "transform(sequence(1, 20), n -> named_struct('id', 20 * id + n))"
    uploads_df = spark.range(0, 2_000, 1, 1).selectExpr(
        "string(id) AS persona_guid", f"to_json({segments_expr}) AS slopes_and_lifts"
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "32768",
        "parquet.block.size": "32768",
    }

    with settings(spark, split_conf):
        activity_df = write_activity(outputs, uploads_df, ["persona_guid"])

    assert sorted(row.id for row in activity_df.select("id").collect()) == list(
        range(1, 40_001)
    )
    rows_per_file_df = (
        activity_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) < 20_000
