"""Merging many small loads of a fact table into one sorted load per month.

A live feed adds a load per micro-batch, so a busy month ends as thousands of
small files, each sorted for itself.  A merge rewrites every month that several
loads brought as one load, ordered as a whole by market and time.

The merged rows are written next to the loads and counted.  Then a note is
stored, and only after it are the loads dropped.  Readers go by the note (see
:meth:`Warehouse.hidden_parts`), so a merge that stops at any point neither
loses nor repeats a row; the next one tidies up after it.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from oddslake.plans.warehouse import LOAD, MERGED, MERGES_TABLE, MONTH, Warehouse, new_load

NOTE_DDL = "table_name string, month int, source_load string"


def finish_merges(wh: Warehouse, table: str) -> None:
    """Drop what a stopped merge left, and notes of merged loads that later
    merges have replaced."""
    wh.drop_parts(table, wh.hidden_parts(table))
    held = wh.loads(table)
    wh.drop_loads(MERGES_TABLE, {load for load in wh.merge_notes(table) if load not in held})


def merge_loads(wh: Warehouse, table: str, unfinished: set[str] = frozenset()) -> int:
    """Merge the loads of every month that has several; returns their number.

    ``unfinished`` names loads that their job will write again, which a merge
    must not touch.  Rows are copied unchanged, repeated ones too.
    """
    note = wh.spark.createDataFrame([], NOTE_DDL).withColumn(LOAD, F.lit(""))
    wh.create(MERGES_TABLE, note, [LOAD])
    finish_merges(wh, table)
    months = defaultdict(list)
    for month, load in wh.parts(table):
        if load not in unfinished:
            months[month].append((month, load))
    parts = [part for loads in months.values() if len(loads) > 1 for part in loads]
    if not parts:
        return 0
    source = wh.read_parts(table, parts)
    expected = source.count()
    load = new_load(MERGED.rstrip("-"))
    wh.append_facts(source.drop(MONTH, LOAD), table, load, rows=expected)
    copied = wh.spark.table(wh.name(table)).filter(F.col(LOAD) == load).count()
    if copied != expected:
        raise RuntimeError(f"the merged load of {table} holds {copied} of {expected} rows; nothing dropped")
    notes = wh.spark.createDataFrame([(table, month, source_load) for month, source_load in parts], NOTE_DDL)
    wh.append_load(notes.coalesce(1), MERGES_TABLE, load)
    finish_merges(wh, table)
    return len(parts)
