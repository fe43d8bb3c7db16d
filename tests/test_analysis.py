import gzip
from datetime import date, datetime

import pyarrow.parquet as pq

from rimelake.plans.analysis.csv_load import load_csv
from rimelake.plans.analysis.rankings import export_orders_by_weight
from rimelake.plans.analysis.texts import (
    WORD_COUNTS,
    part_name_text_ops,
    store_word_counts,
)
from rimelake.plans.job_log import JOB_LOG
from rimelake.sources.store import Store
from rimelake.sources.tables import Inputs
from tests.support.tables import assert_same_rows, read_table, collect_sorted_values


def test_part_name_text_ops_match_python_string_ops(spark, data_dir):
    def build_expected_row(part):
        name = part["p_name"] or ""
        values = {
            "upper_name": name.upper(),
            "reversed_name": name[::-1],
            "is_palindrome": name == name[::-1],
            "every_second": name[::2],
            "find_pos": name.find("red"),
            "has_match": "red" in name,
            "words": name.split(" "),
            "letters": list(name.upper()),
        }
        return {
            "p_partkey": part["p_partkey"],
            **(dict.fromkeys(values) if part["p_name"] is None else values),
        }

    assert_same_rows(
        part_name_text_ops(spark, data_dir),
        map(build_expected_row, read_table(data_dir, "part")),
    )


def test_counts_words_in_plain_text_and_gzip_files(store, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one two\r\n\r\ntwo  Two\n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"one"))
    store_word_counts(store, f"{tmp_path}/*.txt*")
    assert collect_sorted_values(store.read(WORD_COUNTS), "word", "occurrences") == [
        ("", 1),
        ("Two", 1),
        ("one", 2),
        ("two", 2),
    ]


def test_order_export_is_globally_sorted_across_part_files(
    many_partitions, sample_dir, tmp_path
):
    movements_df = Inputs(many_partitions, sample_dir).table("inventory_consolidated")
    export_orders_by_weight(Store(many_partitions, str(tmp_path)), movements_df)
    files = sorted(tmp_path.glob("orders_by_weight/*/part-*"))
    positions = [
        position
        for file in files
        for position in pq.ParquetFile(file).read()["sort_pos"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))


def test_csv_load_infers_schema_and_overwrites_on_reload(store, tmp_path):
    header = "S.no,code,price,day,at,note\n"
    (tmp_path / "a.csv").write_text(
        header + '1,007,2.5,2023-11-05,2023-03-12 02:30:00.000001," a,""b""\nc "\n'
    )
    (tmp_path / "b.csv").write_text(header + '2,,,,,""\n')
    for _ in range(2):
        table = load_csv(store, f"{tmp_path}/*.csv", "delivered", {"code": "string"})

    assert collect_sorted_values(
        store.read(table), "`S.no`", "code", "price", "day", "at", "note"
    ) == [
        (
            1,
            "007",
            2.5,
            date(2023, 11, 5),
            datetime(2023, 3, 12, 2, 30, 0, 1),
            ' a,"b"\nc ',
        ),
        (2, None, None, None, None, None),
    ]
    expected_message = "Found the columns S.no int, code int, price double, day date, at timestamp_ntz, note string"
    assert expected_message in collect_sorted_values(store.read(JOB_LOG), "message")
