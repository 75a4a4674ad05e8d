"""A stored copy of the clinical notes in which searches read only what can hold a hit, newest notes first.

Notes are kept in order of their date, newest first, in blocks of a few hundred. An index says in which blocks each
run of three letters occurs. A search takes the letters that every hit must hold, finds the blocks that have them all,
and reads those from the newest on until the listing is full; the exact pattern decides on each section as usual.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import parse_iso_prefix
from cohortkit.functions.text import search_text
from cohortkit.operators.notes import SEARCH_ORDER, matching_sections, top_newest
from cohortkit.operators.sequencing import number_in_order
from cohortkit.session import run_folder

NOTES_PER_BLOCK = 256
#: Blocks read by the first tries of a search; after them it reads all that the index leaves.
TRIES = (16, 256)
#: Characters written as codes, quoted text and flags: patterns with these are not looked up.
UNREAD = re.compile(r"\\[QxucN0k]|\(\?[a-zA-Z-]+[):]")


def required_letters(pattern: str) -> list[set[str]] | None:
    """For each alternative of a regular expression, runs of three characters that every hit holds.

    None if some alternative has no such run. Only plain characters count; groups, classes and whatever may be absent
    are passed over, so a run may be missed but never made up.
    """
    if UNREAD.search(pattern):
        return None
    alternatives, i = [[""]], 0
    while i < len(pattern):
        ch, i = pattern[i], i + 1
        plain = "" if ch in "[(.^$*+?{}|)" else ch
        if ch == "\\":
            plain, i = ("" if pattern[i : i + 1].isalnum() else pattern[i : i + 1]), i + 1
        elif ch in "[(":
            i = _end_of(pattern, i - 1)
        elif ch == "{":
            i = pattern.find("}", i) + 1 or len(pattern)
        if ch == "|":
            alternatives.append([""])
        elif plain and pattern[i : i + 1] not in ("*", "?", "{"):
            alternatives[-1][-1] += plain
        else:
            alternatives[-1].append("")
    runs = [{run[k : k + 3] for run in own for k in range(len(run) - 2)} for own in alternatives]
    return runs if all(runs) else None


def _end_of(pattern: str, i: int) -> int:
    """The place behind the group or class that opens at ``i``."""
    depth, in_class = 0, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            i += 1
        elif in_class:
            in_class = ch != "]" or pattern[i - 1] == "[" or pattern[i - 2 : i] == "[^"
        elif ch == "[":
            in_class = True
        else:
            depth += (ch == "(") - (ch == ")")
        i += 1
        if not in_class and depth <= 0:
            return i
    return i


def write_note_index(reports: DataFrame, path: str) -> None:
    """Write the notes in blocks and the index of their letters below ``path``, which must be new."""
    order = [F.desc_nulls_last(parse_iso_prefix("creation_date")), F.asc_nulls_last("id")]
    numbered = number_in_order(reports, order, f"{path}/sorted", "note")
    block = F.floor((F.col("note") - 1) / NOTES_PER_BLOCK)
    stored = numbered.withColumn("block", block).repartitionByRange("block").sortWithinPartitions("block", "note")
    # Small row groups and pages, so that a few blocks can be read without their neighbours.
    sizes = {"parquet.block.size": str(16 << 20), "parquet.page.row.count.limit": str(NOTES_PER_BLOCK), "parquet.page.size": str(256 << 10)}
    stored.write.options(**sizes).parquet(f"{path}/notes")
    notes = reports.sparkSession.read.parquet(f"{path}/notes")
    letters = notes.select("block", F.explode(F.transform("sections", lambda s: F.split(search_text(s["section_text"]), ""))).alias("c"))
    runs = F.transform("c", lambda ch, i: F.concat(ch, F.get("c", i + 1), F.get("c", i + 2)))
    grams = letters.select("block", F.explode(F.array_distinct(runs)).alias("gram")).where(F.length("gram") == 3).distinct()
    grams.repartitionByRange("gram", "block").sortWithinPartitions("gram", "block").write.parquet(f"{path}/grams")


def candidate_blocks(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """(``block``): where the index allows a hit; every block for patterns without three plain characters in a row."""
    alternatives = required_letters(pattern)
    if alternatives is None:
        return spark.read.parquet(f"{path}/notes").select("block").distinct()
    grams = spark.read.parquet(f"{path}/grams")
    found = (grams.where(F.col("gram").isin(sorted(a))).groupBy("block").agg(F.count("*").alias("n")).where(F.col("n") == len(a)) for a in alternatives)
    return reduce(DataFrame.unionByName, found).select("block").distinct()


def _any_range(blocks: list[int]) -> Column:
    """A filter for the given blocks, as a balanced tree of ranges that reaches the Parquet scan."""
    starts = [b for i, b in enumerate(blocks) if not i or blocks[i - 1] != b - 1]
    ends = [b for i, b in enumerate(blocks) if i + 1 == len(blocks) or blocks[i + 1] != b + 1]
    tests = [F.col("block").between(a, b) for a, b in zip(starts, ends)]
    while len(tests) > 1:
        tests = [reduce(Column.__or__, tests[i : i + 2]) for i in range(0, len(tests), 2)]
    return tests[0]


def search_index(spark: SparkSession, path: str, pattern: str, sections=None, types=None, negation: str | None = None, limit: int = 100) -> DataFrame:
    """The rows that ``search_notes`` returns for the indexed notes, read from as few blocks as needed."""
    notes = spark.read.parquet(f"{path}/notes")
    candidates = candidate_blocks(spark, path, pattern)
    for most in TRIES:
        blocks = [r["block"] for r in candidates.orderBy("block").limit(most + 1).collect()]
        if not blocks:
            return matching_sections(notes.limit(0), pattern)
        part = notes.where(_any_range(blocks[:most]))
        hits = matching_sections(part, pattern, sections, types, negation).distinct()
        if len(blocks) <= most:
            return top_newest(hits, limit, SEARCH_ORDER)
        # Unread notes are no newer than the first one of the next block; older hits might still be joined by others.
        next_date = notes.where(F.col("block") == blocks[most]).select(F.max(parse_iso_prefix("creation_date"))).first()[0]
        found = top_newest(hits.where(F.col("creation_date") > F.lit(next_date)), limit, SEARCH_ORDER)
        found.write.parquet(kept := run_folder(spark, "note_search"))
        found = spark.read.schema(found.schema).parquet(kept)
        if found.count() == limit:
            return top_newest(found, limit, SEARCH_ORDER)
    rest = notes.join(candidates, "block", "left_semi")
    return top_newest(matching_sections(rest, pattern, sections, types, negation).distinct(), limit, SEARCH_ORDER)
