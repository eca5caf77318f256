"""Input tables, read from ``<data_dir>/<name>.parquet`` or an upstream job's output there."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slopewise.sources import folders
from slopewise.sources.outputs import OutputStore

# Columns of the piste feed, in file order.
PISTE_COLUMNS = {
    "nr": "string",
    "name": "string",
    "altitude_from": "int",
    "altitude_to": "int",
    "length": "int",
    "lift_cat": "string",
    "lift_nr": "string",
    "lift_name": "string",
    "slope_cat": "string",
    "geoid": "string",
    "geom": "string",
    "rid": "bigint",
    "pid": "bigint",
    "number": "string",
    "duration": "int",
    "slope_type": "string",
    "region_id": "bigint",
    "skiline": "int",
}

SCHEMAS = {
    "ski_sessions": "persona_guid string, slopes_and_lifts string, uploaded_at timestamp_ntz",
    "catalog_documents": "document_id bigint, name string, content string",
    "pistes": "id bigint, "
    + ", ".join(f"{name} {sql_type}" for name, sql_type in PISTE_COLUMNS.items()),
    "piste_visits": "guid string, pid bigint, visited_at timestamp_ntz",
    "import_files": "file_name string, feed string, content string",
    "recommendation_requests": (
        "request_id bigint, persona_guid string, not_skied_only boolean, usual_region boolean,"
        " num_recommendations int, requested_at timestamp_ntz"
    ),
    "guide_documents": "doc_id string, text string",
    "guide_updates": "update_id bigint, doc_id string, text string, submitted_at timestamp_ntz",
    "guide_questions": "question_id bigint, question string",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_MIB = 1 << 20

# Tables that cost far more to parse or embed than to read, mapped to a repartition key and the
# bytes-per-core threshold below which the scan alone would leave cores idle.
_REPARTITION_CONFIG = {
    "ski_sessions": ("uploaded_at", 4 * _MIB),
    "catalog_documents": ("document_id", 4 * _MIB),
    "import_files": ("file_name", 4 * _MIB),
    "documents": ("doc_id", 128 * _MIB),
}
_MIN_BYTES_PER_TASK = _MIB // 8


def has_input(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists in ``data_dir`` as a Parquet input or a job output."""
    parquet_exists = folders.exists(spark, f"{data_dir}/{table_name}.parquet")
    return parquet_exists or OutputStore(spark, data_dir).table(table_name).exists()


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Small, compute-heavy tables are repartitioned across cores; large ones are never shuffled here.
    """
    path = f"{data_dir}/{table_name}.parquet"
    outputs = OutputStore(spark, data_dir)
    if not folders.exists(spark, path) and outputs.table(table_name).exists():
        return outputs.read(table_name).to(StructType.fromDDL(SCHEMAS[table_name]))
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    if table_name not in _REPARTITION_CONFIG:
        return df
    key, bytes_per_core = _REPARTITION_CONFIG[table_name]
    num_cores = spark.sparkContext.defaultParallelism
    size = folders.size_in_bytes(spark, path)
    num_partitions = min(num_cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size < num_cores * bytes_per_core
        else df
    )
