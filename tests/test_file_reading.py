"""Python worker memory usage must not grow with the number of files in a task."""

from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rimelake.operators.chunking import RecordSizeLimits
from rimelake.plans.wms.parsing import json_trees, parse_files
from rimelake.session import ARROW_BATCH_BYTES
from tests.support.odd_files import NOON, xml_element, make_xml_file

MEBIBYTE = 1024 * 1024


@pytest.fixture
def batches_of(spark, monkeypatch):
    """Parse copies of a file in one task and return the largest input and output Arrow batch sizes in bytes."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow
    batch_size_dfs = []

    def spy_map_in_arrow(df, func, schema):
        def get_batch_sizes(batches):
            for input_batch in batches:
                for output_batch in func([input_batch]):
                    yield pa.record_batch(
                        {
                            "taken": [input_batch.nbytes],
                            "given": [output_batch.nbytes],
                            "rows": [len(output_batch)],
                        }
                    )

        batch_size_dfs.append(
            original_map_in_arrow(
                df, get_batch_sizes, "taken bigint, given bigint, rows bigint"
            )
        )
        return original_map_in_arrow(df, func, schema)

    def measure_max_batch_bytes(parse_fn, content, copies, rows_per_file=1):
        parse_fn(create_file_copies_df(spark.newSession(), content, copies))
        max_input_bytes, max_output_bytes, row_count = (
            batch_size_dfs.pop()
            .select(F.max("taken"), F.max("given"), F.sum("rows"))
            .first()
        )
        assert row_count == copies * rows_per_file
        return max_input_bytes, max_output_bytes

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return measure_max_batch_bytes


def create_file_copies_df(spark, content, copies):
    path = F.format_string(make_xml_file("DOCUMENT", "%d.xml", "")["path"], "id")
    columns = {
        "path": path,
        "modified_at": F.lit(NOON).cast("timestamp_ntz"),
        "content": F.lit(content.encode()),
    }
    return spark.range(copies, numPartitions=1).withColumns(columns).drop("id")


def test_input_batch_size_is_bounded_for_many_files_in_one_task(batches_of):
    content = xml_element("document_list", xml_element("document", status="x" * 20_000))
    max_input_bytes, _ = batches_of(parse_files, content, copies=1_500)
    assert max_input_bytes < 5 * MEBIBYTE


def test_output_batch_size_is_bounded_when_leaf_nodes_exceed_file_size(batches_of):
    content = xml_element("long_name" * 50, "<a>1</a>" * 200)
    _, max_output_bytes = batches_of(json_trees, content, copies=400)
    assert max_output_bytes < 5 * MEBIBYTE


def test_oversized_documents_are_split_in_bounded_batches(batches_of):
    lines = xml_element("document_line", item_id="x" * 600_000) * 3
    content = xml_element(
        "document_list", xml_element("document", xml_element("document_lines", lines))
    )
    max_input_bytes, max_output_bytes = batches_of(
        partial(parse_files, sizes=RecordSizeLimits()),
        content,
        copies=20,
        rows_per_file=3,
    )
    assert max_input_bytes < 4 * MEBIBYTE + len(content)
    assert max_output_bytes < 5 * MEBIBYTE


def test_user_configured_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES, "1000")
    parse_files(create_file_copies_df(session, "<empty/>", 1))
    assert session.conf.get(ARROW_BATCH_BYTES) == "1000"
