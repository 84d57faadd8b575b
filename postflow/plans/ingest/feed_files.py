"""Import JSON Lines exports of the feed and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import translate

from postflow.operators.codec import decode, flatten
from postflow.schemas import POST_FIELDS, SITE_POST_SCHEMA
from postflow.sources.tables import read_table
from postflow.storage import Folder, run_folder


def write_landing_lines(lines: DataFrame, landing: Folder) -> None:
    """Write ``raw_line`` as text, partitioned by ``file_name`` so an export can span files."""
    # JSON treats CR and LF alike, so replacing LF keeps a record on one line with the same meaning.
    text = lines.select("file_name", translate("raw_line", "\n", "\r"))
    text.write.partitionBy("file_name").text(landing.path, lineSep="\n")


def read_landing_lines(landing: Folder) -> DataFrame:
    """Read lines from a landing folder of plain files or :func:`write_landing_lines` partitions."""
    is_partitioned = any(name.startswith("file_name=") for name in landing.names())
    schema = "value string, file_name string" if is_partitioned else "value string"
    metadata_name_sql = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    file_name_sql = "coalesce(file_name, '')" if is_partitioned else metadata_name_sql
    lines = landing.spark.read.schema(schema).text(landing.path, lineSep="\n")
    return lines.selectExpr(f"{file_name_sql} AS file_name", "value AS raw_line")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Assign each non-blank line a ``status``: ok, malformed, mistyped or no_id.

    Valid lines carry the flattened post fields; invalid lines carry their raw text instead.
    """
    status_sql = (
        "if(payload_state = 'ok' AND id IS NULL, 'no_id', payload_state) AS status"
    )
    return (
        flatten(decode(lines, SITE_POST_SCHEMA, payload="raw_line"))
        .filter("payload_state != 'empty'")
        .selectExpr("*", status_sql)
        .selectExpr(
            "file_name",
            "status",
            *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in POST_FIELDS),
            "if(status = 'ok', NULL, raw_line) AS raw_line",
        )
    )


def import_lines(landing: Folder, target: Folder) -> DataFrame:
    """Route landed lines to the ``table=posts`` or ``table=quarantine`` partition in one pass."""
    validated = validate_lines(read_landing_lines(landing))
    routed = validated.selectExpr(
        "*", "if(status = 'ok', 'posts', 'quarantine') AS `table`"
    )
    routed.write.partitionBy("table").parquet(target.path)
    return target.read(validated.schema)


def import_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the exported lines as files, import them, and return each line's status and post."""
    folder = run_folder(spark, "import")
    write_landing_lines(read_table(spark, data_dir, "feed_lines"), folder / "landing")
    return import_lines(folder / "landing", folder / "imported").drop("raw_line")
