"""Stage and validate several deliveries together, then commit them one at a time.

Upserting customers, sellers or products rewrites the files that contain them. A backlog does this
once instead of once per delivery. Existing and incoming rows are partitioned by validity range
(``span``): from the step (delivery) that inserts the row up to the one that overwrites it. Step 0
is the existing table. Committing a delivery then only requires selecting partitions::

    span=0-2   existing rows overwritten by the second delivery
    span=0-9   existing rows that no delivery updates
    span=2-9   rows from the second delivery that remain current
"""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat_ws, expr, lead, lit

from tillhouse.concurrency import map_concurrently
from tillhouse.model.tables import TABLES, MergeStrategy
from tillhouse.sources.store import Draft, TableFiles
from tillhouse.warehouse import loading

# The partition count is quadratic in the number of deliveries, so larger backlogs load in chunks.
MAX_DELIVERIES = 8

_OPEN_END_STEP = MAX_DELIVERIES + 1


class _TableVersion(NamedTuple):
    """An upserted table's files after a delivery, and the net number of rows it added."""

    files: TableFiles
    added: int


class Backlog:
    """Staged and validated changes for the deliveries in ``batch_nos``."""

    def __init__(
        self,
        draft: Draft,
        deliveries_df: DataFrame,
        batch_nos: Sequence[int],
        on_write: Callable[[str], None],
    ):
        if len(batch_nos) > MAX_DELIVERIES:
            raise ValueError(f"a backlog holds at most {MAX_DELIVERIES} deliveries")
        self._batch_nos = sorted(batch_nos)
        records_df = deliveries_df.filter(col("batch_no").isin(self._batch_nos))
        self._changes = loading.stage_changes(
            draft, records_df, per_delivery=True, on_write=on_write
        )
        self._changes.findings.require_sound()
        staged_counts = self._changes.findings.row_counts
        upsert_tables = [
            name for name in staged_counts if TABLES[name].merge is MergeStrategy.UPSERT
        ]
        write_versions = partial(self._write_versions, draft)
        self._versions = map_concurrently(draft.spark, write_versions, upsert_tables)

    def apply(
        self, draft: Draft, batch_no: int, on_table_applied: Callable[[str], None]
    ) -> Counter[str]:
        """Apply a delivery to the draft and return the delivery's row count per table.

        The draft must already contain all earlier deliveries. ``on_table_applied`` is called with
        each table's name after that table is updated.
        """
        delivery_counts = self._changes.findings.delivery_rows(batch_no)
        added_counts = delivery_counts.copy()
        for name in TABLES:
            if name in self._versions:
                draft.tables[name], added_counts[name] = self._versions[name][batch_no]
            else:
                draft.attach(
                    name,
                    self._changes.files[name].partitions(loading.DELIVERY, batch_no),
                )
            on_table_applied(name)
        loading.update_row_counts(draft, added_counts)
        loading.record_id_state(
            draft, self._changes.free_fact_ids, self._changes.id_seeds
        )
        return delivery_counts

    def _write_versions(self, draft: Draft, name: str) -> dict[int, _TableVersion]:
        step = array_position(lit(self._batch_nos), col("batch_no"))
        updates_df = (
            self._changes.files[name].read(draft.spark).withColumn("since", step)
        )
        existing_files = draft.tables.get(name, TableFiles(TABLES[name].schema))
        touched_files, untouched_files = existing_files.split_by(
            updates_df.select("id")
        )

        steps = range(1, len(self._batch_nos) + 1)
        observation = Observation()
        net_count_exprs = (
            expr(f"count_if(since = {n}) - count_if(until = {n}) AS `{n}`")
            for n in steps
        )
        versions_df = _with_validity_ranges(
            touched_files.read(draft.spark), updates_df
        ).observe(observation, *net_count_exprs)
        output_df = versions_df.filter("until > 1").withColumn(
            "span", concat_ws("-", "since", "until")
        )
        files = draft.write(name, output_df.drop("since", "until"), "span")
        return {
            batch_no: _TableVersion(
                untouched_files + files.partitions("span", *_list_ranges_covering(n)),
                observation.get[str(n)],
            )
            for batch_no, n in zip(self._batch_nos, steps, strict=True)
        }


def _with_validity_ranges(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union existing rows and updates, each with its validity range ``[since, until)`` in steps."""
    first_update_df = updates_df.groupBy("id").agg(F.min("since").alias("until"))
    base_df = existing_df.join(first_update_df, "id", "left").withColumn(
        "since", lit(0)
    )
    next_step = lead("since").over(Window.partitionBy("id").orderBy("since"))
    return base_df.unionByName(updates_df.withColumn("until", next_step)).fillna(
        _OPEN_END_STEP, "until"
    )


def _list_ranges_covering(step: int) -> list[str]:
    ranges = product(range(step + 1), range(step + 1, _OPEN_END_STEP + 1))
    return [f"{since}-{until}" for since, until in ranges]
