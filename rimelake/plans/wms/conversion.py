"""Bronze to silver: convert landed XML files to normalised, size-bounded JSON records.

Besides its envelope and tree, each record carries lineage metadata: the source `path`, its `chunk_no`
and the source `positions` of its first element at each split level. This lets readers recover each
element's position in the source file without reading the other chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import date_partition_columns
from rimelake.functions.xml_nodes import parse_branches
from rimelake.operators.chunking import RecordSizeLimits
from rimelake.plans.job_log import Job, logged_job
from rimelake.plans.progress import DAY_PARTITION_COLUMNS, filter_new_rows
from rimelake.plans.wms.interfaces import (
    INTERFACES,
    filter_by_interface,
    read_landed_xml,
)
from rimelake.plans.wms.parsing import (
    PARSED,
    PARSING_ERROR,
    UNKNOWN_FILETYPE,
    parse_files,
)
from rimelake.session import cached
from rimelake.sources.schemas import SITE_KEY, columns_ddl
from rimelake.sources.store import LARGE_VALUE_WRITE_OPTIONS, Store, Table

RECORD_SCHEMA = """
    facility_id string, source_system_code string, filename string, filename_chunk string,
    process_status string, parsing_date string, path string, modified_at timestamp_ntz, chunk_no int,
    positions array<int>, tree_bytes bigint, xml_top string, xml_data string"""

SILVER = Table(
    "silver",
    f"{RECORD_SCHEMA}, {columns_ddl(['interface', *DAY_PARTITION_COLUMNS], 'string')}",
    partition_by=("interface", *DAY_PARTITION_COLUMNS),
    format="json",
    options={"compression": "gzip", "mode": "FAILFAST", "pathGlobFilter": "*.json.gz"},
    is_loaded_by_folder=True,
    nested="xml_data",
)

# One row per processed file, partitioned by status. Quarantined files keep their content.
PROCESSED_FILES = Table(
    "xml_handled_files",
    f"""{columns_ddl(["path", *SITE_KEY, "filename", "interface", "parsing_date", "status", "reason"], "string")},
    parsing_day date, raw_bytes bigint, was_split boolean, content binary""",
    partition_by=("status",),
    options=LARGE_VALUE_WRITE_OPTIONS,
)

NEW_DOCUMENT_STATUS = "0"

# Gzip files are not splittable, so the chunks of a very large file are spread across tasks in groups of this size.
_CHUNKS_PER_TASK = 32


def select_parsed_records(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records from the output of `parse_files`."""
    chunk_name = F.when(
        F.col("was_split"), F.format_string("%s_%d_", "filename", "chunk_no")
    )
    records = parsed.filter(F.col("status") == PARSED).withColumn(
        "filename_chunk", chunk_name
    )
    return records.drop("status", "reason", "content", "was_split")


def convert_new_files(
    job: Job, files: DataFrame, sizes: RecordSizeLimits = RecordSizeLimits()
) -> None:
    """Convert unprocessed files, and quarantine those that are malformed or of an unknown type."""
    files = filter_new_rows(job.transaction, PROCESSED_FILES, files, "path")
    with cached(
        parse_files(files.withColumn("raw_bytes", F.length("content")), sizes)
    ) as parsed:
        outcomes = parsed.filter(F.isnull("chunk_no") | (F.col("chunk_no") == 1))
        counts = job.record_outcomes(
            PROCESSED_FILES,
            outcomes,
            "status",
            [PARSED, UNKNOWN_FILETYPE, PARSING_ERROR],
        )
        _write_records(job, select_parsed_records(parsed))
    pending_count = files.count()
    if sum(counts.values()) != pending_count:
        raise RuntimeError(
            f"{pending_count} files were waiting, but the outcomes are {counts}."
        )


def _write_records(job: Job, records: DataFrame) -> None:
    status = F.when(F.col("interface") == "DOCUMENT", NEW_DOCUMENT_STATUS)
    enriched = records.withColumns(
        {"process_status": status, **date_partition_columns(F.col("parsing_day"))}
    )
    batched = enriched.withColumn(
        "batch", F.floor(F.col("chunk_no") / _CHUNKS_PER_TASK)
    )
    job.transaction.append(
        SILVER,
        batched.hint("rebalance", *SILVER.partition_by, "batch"),
        rebalance=False,
    )


def convert_files(
    store: Store,
    files: DataFrame,
    sizes: RecordSizeLimits = RecordSizeLimits(),
    run_id: str | None = None,
) -> None:
    """Run the conversion as a standalone job. Reruns skip files that were already processed."""
    with logged_job(store, "XML_CONVERSION", run_id) as job:
        convert_new_files(job, files, sizes)


def silver_partition_date() -> Column:
    """Return the partition date of a silver record."""
    return F.concat_ws("-", *DAY_PARTITION_COLUMNS).cast("date")


def pruned_tree_json() -> Column:
    """Return a record's tree as a JSON string, pruned to the depth that readers need."""
    return F.coalesce("xml_top", "xml_data")


def main_list_size() -> Column:
    """Count the elements of the interface's main list that a record contains."""

    def array_size_at(path: str) -> Column:
        node = parse_branches(pruned_tree_json(), {path: "array<string>"})
        for key in path.split("."):
            node = node[key]
        return F.array_size(node)

    sizes = (
        F.when(F.col("interface") == name, array_size_at(spec.main_list))
        for name, spec in INTERFACES.items()
    )
    return F.coalesce(*sizes, F.lit(0))


def new_entry_count() -> Column:
    """Like `main_list_size`, but count an element that spans several chunks only in its first chunk."""
    is_continuation = F.array_max(F.slice("positions", 2, F.size("positions"))) > 1
    return F.when(is_continuation, 0).otherwise(main_list_size())


def convert_and_read_records(
    spark: SparkSession, data_dir: str, *interfaces: str
) -> DataFrame:
    """Convert the landed files of the given interfaces into a scratch store, and return the silver records."""
    store = Store.scratch(spark)
    convert_files(
        store, filter_by_interface(read_landed_xml(spark, data_dir), *interfaces)
    )
    return store.read(SILVER)


def xml_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all landed files, and return each file's status and the entry count of its silver records."""
    store = Store.scratch(spark)
    convert_files(store, read_landed_xml(spark, data_dir))
    entry_counts = (
        store.read(SILVER)
        .groupBy("path")
        .agg(F.sum(new_entry_count()).alias("entries"))
    )
    files = store.read(PROCESSED_FILES).join(entry_counts, "path", "left")
    return files.select(
        "path",
        *SITE_KEY,
        "filename",
        "interface",
        "parsing_date",
        "status",
        "entries",
        "was_split",
    )


def xml_oversize_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each main list element to the silver record that contains it, for all interfaces except DOCUMENT."""
    records = convert_and_read_records(
        spark, data_dir, *(name for name in INTERFACES if name != "DOCUMENT")
    )
    start_pos = F.coalesce(F.get("positions", 0), F.lit(1))
    elements = records.select(
        "*",
        F.posexplode(F.array_repeat(start_pos, main_list_size())).alias(
            "offset", "first"
        ),
    )
    return elements.select(
        "path",
        (F.col("first") + F.col("offset")).alias("entry_pos"),
        F.col("filename_chunk").isNotNull().alias("was_split"),
        "chunk_no",
        "filename_chunk",
        F.col("tree_bytes").alias("chunk_bytes"),
    )


def xml_unusable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files quarantined during conversion, each with the reason to report to its site."""
    store = Store.scratch(spark)
    convert_files(store, read_landed_xml(spark, data_dir))
    quarantined = store.read(PROCESSED_FILES).filter(F.col("status") != PARSED)
    return quarantined.select(
        "path", *SITE_KEY, "parsing_day", "interface", "status", "reason"
    )
