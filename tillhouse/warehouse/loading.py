"""Warehouse load steps shared by full loads, incremental deliveries and merges.

A load stages the new rows for all tables concurrently and validates the written files before
adding them to the tables. The caller is responsible for committing the draft.
"""

from collections import ChainMap, Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import map_concurrently, run_concurrently
from tillhouse.model.tables import FACT, LOOKUP_TABLES, TABLES, MergeStrategy
from tillhouse.operators.keys import FreeIdRange, find_free_id_range
from tillhouse.operators.merging import anti_join
from tillhouse.sources.store import Draft, TableFiles, TableStore
from tillhouse.warehouse.changes import build_new_name_rows, build_upsert_rows
from tillhouse.warehouse.matching import known_ids
from tillhouse.warehouse.members import extract_members, extract_distinct_names
from tillhouse.warehouse.stored import LOOKUP, Warehouse, resolve_snapshot
from tillhouse.warehouse.validation import (
    ConstraintViolation,
    ValidationResult,
    check_constraints,
)

LOAD_LOG = "load_log"
LOADED_FILES = "loaded_files"

# Partition column for changes staged per delivery, with one partition per ``batch_no``.
DELIVERY = "delivery"

# Store metadata keys for values that let each load avoid scanning the fact table.
_ROW_COUNTS = "row_counts"
_FREE_FACT_IDS = "free_fact_ids"

# Store metadata key for the per-table ID hash seeds. Only non-zero seeds are recorded.
ID_SEEDS = "id_seeds"

MAX_HASH_ATTEMPTS = 8


class StagedChanges(NamedTuple):
    """Staged files with their validation result, remaining fact ID range and ID hash seeds."""

    files: Mapping[str, TableFiles]
    findings: ValidationResult
    free_fact_ids: FreeIdRange | None
    id_seeds: Mapping[str, int]


def stage_changes(
    draft: Draft,
    records_df: DataFrame,
    tables: Sequence[str] = tuple(TABLES),
    *,
    per_delivery: bool = False,
    check_ids_only: bool = False,
    on_write: Callable[[str], None] = lambda table: None,
) -> StagedChanges:
    """Stage and validate changes to ``tables``, which must include all their ancestor tables.

    With ``per_delivery``, the output is partitioned so that deliveries can be applied one at a
    time. On an ID hash collision, staging is retried with the next seed for the affected table.
    ``on_write`` is called with each table's name before its rows are written.
    """
    spark = draft.spark
    stored = Warehouse(draft.snapshot())
    lookup_tables = [name for name in tables if name in LOOKUP_TABLES]
    id_lookups, free_fact_ids = run_concurrently(
        spark,
        partial(known_ids, stored, tables),
        (
            partial(_get_free_fact_ids, draft, stored)
            if FACT.name in tables
            else FreeIdRange
        ),
    )

    def write(name: str, df: DataFrame, *partition_by: str) -> TableFiles:
        if per_delivery:
            df = df.selectExpr("*", f"batch_no AS {DELIVERY}")
            partition_by = (*partition_by, DELIVERY)
        return draft.write(name, df, *partition_by)

    def write_table(name: str) -> dict[str, TableFiles]:
        on_write(name)
        source_df = extract_members(name, records_df, per_delivery)
        return {
            name: write(
                name,
                build_upsert_rows(
                    TABLES[name], source_df, id_lookups, seeds, free_fact_ids.after
                ),
            )
        }

    def write_lookup_tables() -> dict[str, TableFiles]:
        for name in lookup_tables:
            on_write(name)
        new_names_df = build_new_name_rows(
            extract_distinct_names(records_df, lookup_tables), id_lookups, seeds
        )
        files = write("names", new_names_df, "table_name")
        return {name: files.partitions("table_name", name) for name in lookup_tables}

    seeds = Counter(draft.notes.get(ID_SEEDS, {}))
    for _ in range(MAX_HASH_ATTEMPTS):
        # Start child tables first because they are larger than their parents.
        write_tasks = [
            partial(write_table, t) for t in reversed(tables) if t not in lookup_tables
        ]
        write_tasks += [write_lookup_tables] if lookup_tables else []
        files = dict(ChainMap(*run_concurrently(spark, *write_tasks)))
        staged_dfs = {name: files[name].read(spark) for name in tables}
        validation = check_constraints(spark, staged_dfs, stored, check_ids_only)
        if not validation.clashing_tables:
            break
        seeds.update(validation.clashing_tables)
    return StagedChanges(
        files,
        validation,
        _get_remaining_ids(free_fact_ids, validation.last_fact_id),
        dict(seeds),
    )


def apply_changes(draft: Draft, changes: StagedChanges) -> None:
    """Apply staged changes to the draft's tables, raising if they failed validation.

    Staged files are attached without copying. Only existing files that contain overwritten rows
    are rewritten, with those rows removed.
    """
    changes.findings.require_sound()
    stored = Warehouse(draft.snapshot())
    staged_counts = changes.findings.row_counts

    def delete_matched_rows(name: str) -> int:
        ids_df = changes.files[name].read(draft.spark).select("id")
        touched_files, untouched_files = draft.tables[name].split_by(ids_df)
        if not touched_files.paths:
            return 0
        existing_df = touched_files.read(draft.spark)
        rewritten_files = draft.write(name, anti_join(existing_df, ids_df, ["id"]))
        draft.tables[name] = untouched_files + rewritten_files
        return (
            existing_df.count() - rewritten_files.read(draft.spark).count()
            if _ROW_COUNTS in draft.notes
            else 0
        )

    upsert_tables = [
        n
        for n in staged_counts
        if TABLES[n].merge is MergeStrategy.UPSERT and n in stored
    ]
    deleted_counts = map_concurrently(draft.spark, delete_matched_rows, upsert_tables)
    for name, files in changes.files.items():
        if staged_counts[name] or name not in draft.tables:
            draft.attach(name, files)
    update_row_counts(draft, staged_counts - Counter(deleted_counts))
    record_id_state(draft, changes.free_fact_ids, changes.id_seeds)


def row_counts(draft: Draft) -> dict[str, int]:
    """Return the row count per table, computed once and then updated incrementally by each load."""
    if _ROW_COUNTS not in draft.notes:
        draft.notes[_ROW_COUNTS] = dict(
            Warehouse(draft.snapshot()).row_counts().collect()
        )
    return draft.notes[_ROW_COUNTS]


def update_row_counts(draft: Draft, added_counts: Counter[str]) -> None:
    """Increment the row counts cached in the draft's metadata, if present."""
    if _ROW_COUNTS in draft.notes:
        counts = draft.notes[_ROW_COUNTS]
        draft.notes[_ROW_COUNTS] = {
            name: count + added_counts[name] for name, count in counts.items()
        }


def record_id_state(
    draft: Draft, free_fact_ids: FreeIdRange | None, seeds: Mapping[str, int]
) -> None:
    """Save the free fact ID range and the dimension ID hash seeds for later loads."""
    draft.notes[ID_SEEDS] = seeds
    if free_fact_ids:
        draft.notes[_FREE_FACT_IDS] = list(free_fact_ids)


def reset_warehouse(draft: Draft) -> None:
    """Drop the warehouse tables, load history and load metadata from a draft for a full reload."""
    for name in (*TABLES, LOOKUP, LOAD_LOG, LOADED_FILES):
        draft.tables.pop(name, None)
    for metadata_key in (_ROW_COUNTS, _FREE_FACT_IDS, ID_SEEDS):
        draft.notes.pop(metadata_key, None)


def shallow_clone_warehouse(
    spark: SparkSession, source: str, target: str
) -> TableStore:
    """Shallow clone the warehouse at ``source`` to ``target``, unless it is already initialized.

    No data is copied. Data files are immutable, so the clone references the source's files, which
    must not be moved or deleted.
    """
    store = TableStore(spark, target)
    if not store.current().version:
        source_snapshot = resolve_snapshot(spark, source)
        draft = store.begin()
        draft.tables.update(source_snapshot.tables)
        draft.notes.update(source_snapshot.notes)
        draft.commit()
    return store


def _get_free_fact_ids(draft: Draft, stored: Warehouse) -> FreeIdRange:
    if _FREE_FACT_IDS in draft.notes or FACT.name not in stored:
        return FreeIdRange(*draft.notes.get(_FREE_FACT_IDS, ()))
    return find_free_id_range(stored.table(FACT.name))


def _get_remaining_ids(
    free_range: FreeIdRange, last_used_id: int | None
) -> FreeIdRange | None:
    if last_used_id is None:
        return None
    if last_used_id >= free_range.before:
        raise ConstraintViolation(
            f"the new facts do not fit into the unused ids, {free_range}"
        )
    return FreeIdRange(last_used_id, free_range.before)
