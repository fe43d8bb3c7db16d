"""Main text extraction from web pages using per-host wrapper induction.

1. Parse each page into its *layout* (a single-page wrapper) and a few statistics per slot.
2. Align each layout with its host's most common layout. This gives every slot a position key
   (`place`) that is consistent across all pages of the host.
3. Aggregate the statistics by host and position to distinguish article slots from template
   boilerplate.
4. Filter each page to the blocks in its layout's article slots.

Every page is used for inference, so every page matches its wrapper.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.llm.batches import Batches, map_batches, slice_batches
from rimelake.llm.corpus import checkpoint_and_clean_shuffle, materialize_to_parquet
from rimelake.llm.markup import tokenize_html
from rimelake.llm.slots import (
    Slot,
    select_article_slots,
    discount_duplicate_pages,
    is_in_repeated_record,
)
from rimelake.llm.wrappers import LINKS, dumps, loads, build_page_wrapper
from rimelake.operators.joins import Lookup
from rimelake.sources.tables import Inputs

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"
_LAYOUT_KEY = ["host", "layout_id"]
_POSITION_KEY = ["host", "place"]

_PARSED_PAGE_SCHEMA = """page_id long, url string, layout string, blocks array<struct<slot: int, text: string>>,
    fills array<struct<characters: long, checksum: long>>"""
_ALIGNED_LAYOUT_SCHEMA = "host string, layout_id long, layout string, pages long, place array<string>, is_record array<boolean>"


def infer_wrappers(pages: DataFrame, layouts_per_wrapper: int = 200) -> DataFrame:
    """Return one row per wrapper: host, `wrapper` as a readable expression, and the article slots of its `layouts`.

    A host with more than `layouts_per_wrapper` layouts is sharded across several wrappers, so no
    task has to collect the entire host. Sharding does not affect the article slots, which are selected
    from host-level statistics. Pages without a host are treated as a single host.
    """
    parsed = materialize_to_parquet(
        _parse_pages(pages, with_text=False).select(*_LAYOUT_KEY, "layout", "fills")
    )
    aligned = _align_layouts(parsed)
    slots = aligned.select(
        *_LAYOUT_KEY, "layout", "pages", F.posexplode("place").alias("slot", "place")
    )
    slots = slots.withColumn("layout", F.when(F.col("slot") == 0, F.col("layout")))
    slots = Lookup(_compute_host_stats(parsed, aligned), _POSITION_KEY).join_onto(slots)
    slot_stats = F.sort_array(F.collect_list(F.struct("slot", "figures")))[
        "figures"
    ].alias("figures")
    layouts = checkpoint_and_clean_shuffle(
        slots.groupBy(*_LAYOUT_KEY, "pages").agg(
            F.max("layout").alias("layout"), slot_stats
        )
    )

    wrapper_counts = layouts.groupBy("host").agg(
        F.ceil(F.count("*") / layouts_per_wrapper).alias("wrappers")
    )
    layouts = Lookup(wrapper_counts.filter(F.col("wrappers") > 1), ["host"]).join_onto(
        layouts, "left"
    )
    sharded = layouts.withColumn(
        "share", F.pmod("layout_id", F.coalesce("wrappers", F.lit(1)))
    )
    schema = "host string, wrapper string, layouts array<struct<layout_id: long, article: array<long>>>"
    return sharded.groupBy("host", "share").applyInArrow(_infer_wrapper, schema)


def _align_layouts(parsed: DataFrame) -> DataFrame:
    """Return one row per host and layout, with its page count and each slot's `place` and `is_record`."""

    def align_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "layout"):
            pairs = zip(batch["layout"], batch["commonest"])
            alignments = [
                _align_slots(layout.as_py(), reference.as_py())
                for layout, reference in pairs
            ]
            yield [
                *batch.select([*_LAYOUT_KEY, "layout", "pages"]).columns,
                *map(list, zip(*alignments)),
            ]

    layouts = checkpoint_and_clean_shuffle(
        parsed.groupBy(*_LAYOUT_KEY, "layout").agg(F.count("*").alias("pages"))
    )
    reference_layouts = layouts.groupBy("host").agg(
        F.max_by("layout", F.struct("pages", "layout_id")).alias("commonest")
    )
    aligned = map_batches(
        Lookup(reference_layouts, ["host"]).join_onto(layouts),
        align_batches,
        _ALIGNED_LAYOUT_SCHEMA,
    )
    return checkpoint_and_clean_shuffle(
        aligned.withColumn("place", F.transform("place", lambda key: F.xxhash64(key)))
    )


def _align_slots(layout: str, reference_layout: str) -> tuple[list[str], list[bool]]:
    """Return the position key of each slot in `layout`, and whether the slot is in a repeated record.

    A slot that matches one in `reference_layout` is keyed by that slot's index. An unmatched slot is
    keyed by its label path and the number of earlier unmatched slots with the same path.
    """
    wrapper = loads(reference_layout)
    page_wrapper = loads(layout)
    position_keys = {
        slot: str(index) for index, (slot, _) in enumerate(wrapper.slots())
    }
    for index, (slot, _) in enumerate(page_wrapper.slots()):
        slot.fills.append(index)
    wrapper.absorb(page_wrapper)

    aligned, unmatched_counts = [], Counter()
    for slot, path in wrapper.slots():
        if slot not in position_keys:
            label_path = "/".join(term.label for term in (*path, slot))
            position_keys[slot] = f"{label_path}/{unmatched_counts[label_path]}"
            unmatched_counts[label_path] += 1
        aligned += [
            (index, position_keys[slot], is_in_repeated_record(path))
            for index in slot.fills
        ]
    aligned.sort()
    return [key for _, key, _ in aligned], [is_record for _, _, is_record in aligned]


def _compute_host_stats(parsed: DataFrame, aligned: DataFrame) -> DataFrame:
    """Aggregate slot statistics (`figures`) by host and position, over the distinct pages with content there."""
    distinct_pages = parsed.select(*_LAYOUT_KEY, "fills").distinct()
    pages = Lookup(
        aligned.select(*_LAYOUT_KEY, "place", "is_record"), _LAYOUT_KEY
    ).join_onto(distinct_pages)
    page_slots = pages.select(
        "host", F.inline(F.arrays_zip("place", "is_record", "fills"))
    )
    stats = F.struct(
        F.count("*").alias("pages"),
        (F.sum("fills.characters") / F.count("*")).alias("characters"),
        F.count_distinct("fills.checksum").alias("texts"),
        F.bool_or("is_record").alias("is_record"),
    )
    return page_slots.groupBy(*_POSITION_KEY).agg(stats.alias("figures"))


def _infer_wrapper(group: pa.Table) -> pa.Table:
    """Select each layout's article slots and merge the layouts into one wrapper, most common first."""
    wrapper, selections = None, []
    for row in sorted(
        group.to_pylist(), key=lambda row: (-row["pages"], row["layout_id"])
    ):
        layout = loads(row["layout"])
        slots = [
            Slot(path, is_links=slot.label == LINKS, **stats)
            for (slot, path), stats in zip(layout.slots(), row["figures"], strict=True)
        ]
        slots = discount_duplicate_pages(slots)
        article_slots = select_article_slots(slots)
        selections.append(
            (
                row["layout_id"],
                [index for index, slot in enumerate(slots) if slot in article_slots],
            )
        )
        if wrapper is None:
            wrapper = layout
        else:
            wrapper.absorb(layout)
    selections_type = pa.list_(
        pa.struct({"layout_id": pa.int64(), "article": pa.list_(pa.int64())})
    )
    columns = {
        "host": group["host"][:1],
        "wrapper": [str(wrapper)],
        "layouts": pa.array([selections], selections_type),
    }
    return pa.table(columns)


def extract_main_text(pages: DataFrame, layouts_per_wrapper: int = 200) -> DataFrame:
    """Return page_id, url, text and n_chars for each row of `pages` (page_id, url, html).

    The text is the article's blocks in page order, separated by blank lines, with character references
    decoded and whitespace collapsed to single spaces. It is empty if the html is null or has no
    article. Ids are passed through, and duplicate pages count once in their host's statistics.
    """
    layouts = infer_wrappers(pages, layouts_per_wrapper).select(
        "host", F.inline("layouts")
    )
    parsed = _parse_pages(pages, with_text=True).select(
        "page_id", "url", "blocks", *_LAYOUT_KEY
    )
    article_blocks = F.filter(
        "blocks", lambda block: F.array_contains("article", block["slot"])
    )
    texts = (
        Lookup(layouts, _LAYOUT_KEY)
        .join_onto(parsed, "left")
        .select(
            "page_id", "url", F.array_join(article_blocks["text"], "\n\n").alias("text")
        )
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _parse_pages(pages: DataFrame, with_text: bool) -> DataFrame:
    """Parse each page into its layout and either its text blocks or its slot statistics.

    Parsing twice is cheaper than persisting the result.
    """

    def parse_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "html"):
            parsed = [
                _parse_page(page or "", with_text) for page in batch["html"].to_pylist()
            ]
            yield [batch["page_id"], batch["url"], *map(list, zip(*parsed))]

    utf8_pages = pages.select(
        "page_id", F.col("url").cast("string"), F.make_valid_utf8("html").alias("html")
    )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    return map_batches(utf8_pages, parse_batches, _PARSED_PAGE_SCHEMA).withColumns(
        {"host": host, "layout_id": F.xxhash64("layout")}
    )


def _parse_page(page: str, with_text: bool) -> tuple[str, list | None, list | None]:
    layout, blocks = build_page_wrapper(tokenize_html(page))
    block_indexes_by_slot = [slot.fills for slot, _ in layout.slots()]
    if with_text:
        slot_by_block = {
            index: slot
            for slot, indexes in enumerate(block_indexes_by_slot)
            for index in indexes
        }
        return (
            dumps(layout),
            [(slot_by_block[index], block.text) for index, block in enumerate(blocks)],
            None,
        )
    texts = [
        "".join(blocks[index].text for index in indexes)
        for indexes in block_indexes_by_slot
    ]
    return dumps(layout), None, [(len(text), _checksum(text)) for text in texts]


def _checksum(text: str) -> int:
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "big", signed=True
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in the `pages` table."""
    return extract_main_text(
        Inputs(spark, data_dir).table("pages", spread_by="page_id")
    )
