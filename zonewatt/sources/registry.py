"""The zone registry: manually maintained JSON arrays with one entry per zone to poll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from zonewatt.functions.json_text import to_json_object
from zonewatt.schemas import REGISTRY_SCHEMA, extend_schema

ENTRIES_PER_FILE = 50_000


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read registry entries from a multi-line JSON array file, or a folder of such files.

    A malformed file raises an error, since reading it as empty would silently stop all polling. The error
    includes only the file path, because Spark's `FAILFAST` mode would leak the entries and their tokens.
    """
    schema = extend_schema(REGISTRY_SCHEMA, unparsed=StringType())
    entries = spark.read.schema(schema).json(
        path, multiLine=True, columnNameOfCorruptRecord="unparsed"
    )
    error = F.raise_error(
        F.concat(
            F.lit("Not a JSON array of registry entries: "),
            F.col("_metadata.file_path"),
        )
    )
    entry = F.when(F.isnull("unparsed"), F.struct(*REGISTRY_SCHEMA.names)).otherwise(
        error
    )
    return entries.select(F.inline(F.array(entry)))


def write_registry(
    registry: DataFrame, path: str, entries_per_file: int = ENTRIES_PER_FILE
) -> None:
    """Write `registry` to the new folder `path` as JSON arrays of bounded size, one entry per line."""
    entries = registry.select(
        F.floor(F.monotonically_increasing_id() / entries_per_file).alias("file_no"),
        to_json_object({name: F.col(name) for name in REGISTRY_SCHEMA.names}).alias(
            "entry"
        ),
    )
    json_array = F.concat(
        F.lit("[\n"), F.array_join(F.collect_list("entry"), ",\n"), F.lit("\n]")
    )
    json_df = entries.groupBy("file_no").agg(json_array.alias("value")).select("value")
    json_df.write.option("maxRecordsPerFile", 1).text(path)


def mask_tokens(registry: DataFrame) -> DataFrame:
    """Mask all tokens in the registry. Null and empty values are preserved so missing tokens remain detectable."""
    masked_params = F.transform_values(
        "params", lambda _, token: F.when(token != "", "***").otherwise(token)
    )
    return registry.withColumn("params", masked_params)
