import csv
import json
import random
from datetime import date, datetime

from pyspark.sql import functions as F

from rimelake.functions import dates, json_text, numbers
from rimelake.functions.arrays import slice_from_end
from rimelake.sources.delimited import split_fields
from tests.support import plain_programs


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"n int, value {data_type}")
    return (
        df.orderBy("n")
        .select(column_fn(F.col("value")))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def random_json(rng, depth=0):
    scalars = [
        None,
        True,
        False,
        0,
        -12,
        2.5,
        1e30,
        "",
        "|",
        "1|",
        'a"b\\',
        "null",
        "é😀",
        "\n",
        ": 1,",
        "\\uD83D",
    ]
    type_selector = rng.random() if depth < 3 else 1
    children = [
        random_json(rng, depth + 1)
        for _ in range(rng.randint(0, 3) if type_selector < 0.6 else 0)
    ]
    if type_selector < 0.35:
        return {rng.choice(["a", "B", "", 'q":', "1"]): value for value in children}
    return children if type_selector < 0.6 else rng.choice(scalars)


def test_json_validation_and_round_trip_match_python(spark):
    rng, texts = random.Random(5), [
        "1.50",
        "[1E+2,-0.0]",
        '"end"',
        '1,"end"',
        '1,"end"]',
        "1]",
        " ",
        "tru",
    ]
    for _ in range(3000):
        # Generate random JSON and corrupt about half of it by deleting, inserting or replacing a character.
        text = json.dumps(
            random_json(rng), ensure_ascii=False, indent=rng.choice([None, 1])
        )
        offset = rng.randrange(len(text))
        corrupted = (
            text[:offset]
            + rng.choice(["", *'"\\,:]}[0.e- x'])
            + text[offset + rng.randint(0, 1) :]
        )
        texts.append(rng.choice([text, corrupted]))
    texts = [text for text in texts if "\\uD83D" not in text.replace("\\\\", "")]

    results = evaluate(
        spark, lambda text: json_text.as_json(json_text.json_node(text)), texts
    )
    for text, result in zip(texts, results):
        expected = plain_programs.loads(text)
        if expected is plain_programs.MALFORMED:
            assert result is None, text
        else:
            assert plain_programs.dumps(
                plain_programs.loads(result)
            ) == plain_programs.dumps(expected), text


def test_split_fields_matches_python_csv_reader(spark):
    rng = random.Random(9)
    fields = [
        "a",
        "",
        " b ",
        '"c,d"',
        '"e""f"',
        '""',
        '""""',
        'g"h',
        '"i"j',
        "\\",
        '","',
    ]
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(500)] + [
        'x,"open, end'
    ]
    assert evaluate(spark, split_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_date_parsers_return_null_for_wrong_format_or_invalid_date(spark):
    invalid_dates = [
        "2023-02-29",
        "2023-1-05",
        "0000-01-01",
        "2023-11-05\n",
        "2023-11-05 00:00:00",
        "",
        None,
    ]
    assert evaluate(spark, dates.parse_date, ["2024-02-29", *invalid_dates]) == [
        date(2024, 2, 29)
    ] + [None] * len(invalid_dates)
    compact_dates = ["20231105", "2023115", "20231305"]
    assert evaluate(spark, dates.parse_compact_date, compact_dates) == [
        date(2023, 11, 5),
        None,
        None,
    ]
    assert evaluate(
        spark, dates.parse_us_date, ["1/5/2023", "13/1/2023", "1/5/23"]
    ) == [date(2023, 1, 5), None, None]


def test_head_office_time_follows_daylight_saving(spark):
    utc_times = [
        datetime(2023, 11, 5, 5, 30),
        datetime(2023, 11, 5, 6, 30),
        datetime(2023, 11, 6, 4, 59, 59),
    ]
    local_times = evaluate(
        spark,
        lambda utc: dates.format_compact_timestamp(dates.to_head_office_time(utc)),
        utc_times,
        "timestamp_ntz",
    )
    assert local_times == ["20231105013000", "20231105013000", "20231105235959"]


def test_slice_from_end_matches_python_negative_slicing(spark):
    arrays = [list(range(length)) for length in range(6)]
    sliced = evaluate(
        spark, lambda array: slice_from_end(array, -3, -1), arrays, "array<int>"
    )
    assert sliced == [array[-3:-1] for array in arrays]


def test_very_long_values_are_parsed_without_truncation(spark):
    text = 'a"\\' * 500_000
    assert evaluate(
        spark,
        lambda value: json_text.as_text(json_text.json_node(value)),
        [json.dumps(text)],
    ) == [text]
    assert evaluate(spark, json_text.json_node, [json.dumps([text])[:-2]]) == [None]
    assert evaluate(spark, split_fields, ['x,"' + text.replace('"', '""') + '"']) == [
        ["x", text]
    ]


def test_parse_number_handles_exponents_of_any_length(spark):
    df = spark.createDataFrame(
        [("1e100",), ("1e-999999999",), ("25e-001",), ("1e999",)], "text string"
    )
    parsed = df.select(
        numbers.parse_number(df.text, "double"), numbers.parse_number(df.text)
    ).collect()
    assert list(map(tuple, parsed)) == [(1e100, None), (0, 0), (2.5, 2.5), (None, None)]
