"""Decode landed XML files to text, parse them into JSON trees, or check that they are well-formed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.operators.chunking import RecordSizeLimits, split_tree
from rimelake.plans.wms.interfaces import (
    INTERFACES,
    LIST_KEYS,
    UNKNOWN,
    Interface,
    classify_files,
    filter_by_interface,
    read_landed_xml,
)
from rimelake.sources.files import map_files, flat_map_files
from rimelake.sources.xml_tree import (
    BYTE_ORDER_MARK,
    READ_ERRORS,
    UNZIP_ERRORS,
    check_well_formed,
    decode,
    iter_leaves,
    parse_tree,
    to_json,
    truncate_tree,
    get_at_path,
    with_default,
)

PARSED = "Parsed"
UNKNOWN_FILETYPE = "Unknown_filetype"
PARSING_ERROR = "Parsing_error"

# Deeper than any downstream reader needs, but well below the nesting limit of Spark's JSON parser.
_MAX_READ_DEPTH = 64

_PARSE_RESULT_SCHEMA = """reason string, content binary, was_split boolean, chunk_no int, positions array<int>,
    tree_bytes bigint, xml_top string, xml_data string"""


def parse_files(files: DataFrame, sizes: RecordSizeLimits | None = None) -> DataFrame:
    """Classify files, parse the well-formed ones of known interfaces, and add each file's `status`.

    A parsed file produces one record, or one per chunk if `sizes` is set and its source tree is
    oversized. `xml_data` holds the record's tree with defaults for missing branches. For very deep
    trees, `xml_top` also holds a truncated copy for downstream readers. `tree_bytes` is the size of
    a chunk as written, or of an unsplit tree before defaults are applied. Any other file produces
    one row with a failure `reason` and its original `content`.
    """
    parser = partial(_parse_file, sizes=sizes)
    parsed = flat_map_files(
        classify_files(files),
        parser,
        _PARSE_RESULT_SCHEMA,
        [_is_gzipped(), F.col("interface")],
    )
    failure_status = F.when(F.col("interface") == UNKNOWN, UNKNOWN_FILETYPE).otherwise(
        PARSING_ERROR
    )
    return parsed.withColumn(
        "status", F.when(F.col("reason").isNull(), PARSED).otherwise(failure_status)
    )


def filter_well_formed_files(files: DataFrame) -> DataFrame:
    """Return the well-formed XML files, without their content. Much cheaper than building their trees."""
    checked_files = map_files(
        files, _check_well_formed, "well_formed boolean", [_is_gzipped()]
    )
    return checked_files.filter("well_formed").drop("well_formed")


def _is_gzipped() -> Column:
    return F.col("path").contains(".gz")


def _parse_file(
    content: bytes, gzipped: bool, name: str | None, sizes: RecordSizeLimits | None
) -> Iterable[dict]:
    if name not in INTERFACES:
        reason = (
            "the folder names no interface"
            if name
            else "the path has fewer than six segments"
        )
        return [{"reason": reason, "content": content}]
    try:
        tree, depth = parse_tree(decode(content, gzipped)[0], LIST_KEYS)
    except READ_ERRORS as error:
        return [{"reason": f"{type(error).__name__}: {error}", "content": content}]
    return _iter_records(tree, depth, INTERFACES[name], sizes)


def _iter_records(
    tree: dict, depth: int, interface: Interface, sizes: RecordSizeLimits | None
) -> Iterator[dict]:
    source_json = to_json(tree)
    was_split = sizes is not None and len(source_json.encode()) >= sizes.limit
    for default in interface.defaults:
        with_default(
            tree, default.parent.split("."), default.branch.split("."), default.value
        )
    list_paths = [
        path.split(".") for path in (interface.main_list, *interface.inner_lists)
    ]
    chunks = (
        split_tree(tree, list_paths, sizes)
        if was_split and get_at_path(tree, list_paths[0])
        else [(tree, None)]
    )
    for chunk_no, (chunk, positions) in enumerate(chunks, start=1):
        chunk_json = to_json(chunk) if was_split or interface.defaults else source_json
        yield {
            "was_split": was_split,
            "chunk_no": chunk_no,
            "positions": positions,
            "tree_bytes": len((chunk_json if was_split else source_json).encode()),
            "xml_top": (
                to_json(truncate_tree(chunk, _MAX_READ_DEPTH))
                if depth > _MAX_READ_DEPTH
                else None
            ),
            "xml_data": chunk_json,
        }


def _check_well_formed(content: bytes, gzipped: bool) -> dict:
    try:
        check_well_formed(decode(content, gzipped)[0])
    except READ_ERRORS:
        return {"well_formed": False}
    return {"well_formed": True}


def _decode_file(content: bytes, gzipped: bool) -> dict:
    try:
        text, encoding = decode(content, gzipped)
    except UNZIP_ERRORS:
        return {}
    return {"encoding": encoding, "text": text}


def _list_leaves(content: bytes, gzipped: bool) -> dict:
    try:
        tree, _ = parse_tree(decode(content, gzipped)[0], LIST_KEYS)
    except READ_ERRORS:
        return {}
    return {"json": to_json(tree), "leaves": list(iter_leaves(tree))}


def decode_files(files: DataFrame) -> DataFrame:
    """Decode each file to `text` and report the `encoding` used. Both are null if decompression fails."""
    as_utf8 = F.col("content").cast("string")
    is_plain_utf8 = ~_is_gzipped() & F.is_valid_utf8(as_utf8)
    utf8_columns = {
        "encoding": F.lit("utf-8"),
        "text": F.regexp_replace(as_utf8, f"^{BYTE_ORDER_MARK}", ""),
    }
    fallback_decoded = map_files(
        files.filter(~is_plain_utf8),
        _decode_file,
        "encoding string, text string",
        [_is_gzipped()],
    )
    return (
        files.filter(is_plain_utf8)
        .withColumns(utf8_columns)
        .drop("content")
        .unionByName(fallback_decoded)
    )


def json_trees(files: DataFrame) -> DataFrame:
    """Convert each well-formed XML file, regardless of schema, to a `json` string and an array of its `leaves`."""
    schema = "json string, leaves array<struct<json_path: string, value: string>>"
    return map_files(files, _list_leaves, schema, [_is_gzipped()]).filter(
        F.col("json").isNotNull()
    )


def xml_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's encoding, with the character counts and SHA-256 hash of its decoded text."""
    return decode_files(read_landed_xml(spark, data_dir)).select(
        "path",
        _is_gzipped().alias("gzipped"),
        "encoding",
        F.length("text").cast("bigint").alias("characters"),
        F.length(F.regexp_replace("text", r"[\x00-\x7f]+", ""))
        .cast("bigint")
        .alias("non_ascii"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def xml_tree_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per leaf in the JSON tree of each parsed file."""
    trees = json_trees(
        filter_by_interface(read_landed_xml(spark, data_dir), *INTERFACES)
    )
    return trees.select("path", F.inline("leaves"))
