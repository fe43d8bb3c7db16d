"""Synthetic documents and naive reference implementations that compute the operators' expected output."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "one two three four",
    "one  two\nthree four",
    "one two three four five",
    "É é ß ẞ İ ǅ",
    "é é ß ẞ İ ǅ",
    "no break wide\u0085next \x1c\x00 zero",
    "漢字 かな 🙂🙂 é",
    "#*$%&|<> 123 4.5\n\n123 4.5\n123 4.5\n \n \n",
    "it's 'twas we'll I'M ''s <|endoftext|> a<|endoftext|><|startoftext|>b",
    "a" * 3000,
    "ab " * 1000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_doc_rows(texts) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def create_docs_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))


def expected_exact_dedup(rows: list[dict]) -> list[dict]:
    ids_by_text = defaultdict(list)
    for row in rows:
        ids_by_text[lower_ascii(row["text"])].append(row["doc_id"])
    return [
        {
            "doc_id": doc_id,
            "keep_id": max(ids),
            "group_size": len(ids),
            "kept": doc_id == max(ids),
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def shingles(text: str | None) -> set[tuple]:
    words = split_words(lower_ascii(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def smallest_reachable(nodes, edges) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def expected_near_dedup(rows: list[dict]) -> list[dict]:
    shingle_sets = {row["doc_id"]: shingles(row["text"]) for row in rows}

    def meets_jaccard_threshold(left, right):
        min_size, max_size = sorted((len(left), len(right)))
        return 4 * min_size >= 3 * max_size > 0 and 100 * (
            overlap := len(left & right)
        ) >= 75 * (min_size + max_size - overlap)

    roots = smallest_reachable(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(*map(shingle_sets.get, pair))
        ),
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in roots.items()
    ]


def expected_quality_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated,
        "base_failed": len(words) < 50 or 100 * num_repeated > 50 * len(words),
    }


def expected_passage_dedup(rows: list[dict], window_size: int) -> list[dict]:
    contents = {row["doc_id"]: (row["text"] or "").encode() for row in rows}
    window_counts = Counter(
        data[i : i + window_size]
        for data in contents.values()
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for doc_id, data in contents.items():
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "spans": spans,
                "remaining": remaining,
            }
        )
    return results
