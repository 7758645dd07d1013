"""Streaming sinks that process available micro-batches and upsert them into a keyed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod

from navledger.operators.joins import join_lookup
from navledger.operators.ranks import top_n_per_group
from navledger.sources.batch_table import BatchTable, format_batch_name
from navledger.sources.folders import find_paths
from navledger.sources.store import Store

FOLD_EVERY = 32
AGGREGATE_PARTS = 16


def process_available_batches(
    stream: DataFrame,
    checkpoint_folder: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all currently available micro-batches with ``on_batch``, then stop the query.

    After a failure the uncommitted batch is replayed with the same batch number, so ``on_batch``
    must be idempotent.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_folder)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with the affected data.

    ``merge`` reduces its input to one row per ``key``. ``partition_expr`` is an integer, such as a
    year, that must be the same for all rows of a key. Batches are stored as they arrive. Every
    ``FOLD_EVERY`` batches they are compacted into a second table, rewriting only the affected
    partitions. A read merges only the keys upserted since the last compaction.
    """

    def __init__(
        self,
        table: BatchTable,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        partition_expr: Column,
    ):
        self.batches = table
        self.key = key
        self.merge = merge
        self.part = partition_expr
        self.folds = BatchTable(
            table.spark,
            f"{table.path}_folded",
            f"{table.schema}, part INT",
            partition_by=("part",),
        )

    def upsert(self, rows: DataFrame, batch_number: int) -> None:
        """Upsert a micro-batch, which must have one row per key.

        A replayed batch is rewritten rather than skipped, because a stateful stream commits its
        state only when the batch is consumed.
        """
        batch_name = format_batch_name(batch_number)
        self.batches.write(rows, batch_name)
        part_paths, delta_paths = self._folders()
        if len(delta_paths) >= FOLD_EVERY:
            merged_df, _ = self._merged(part_paths, delta_paths)
            self.folds.write(merged_df.withColumn("part", self.part), batch_name)

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        merged_df, unaffected_paths = self._merged(*self._folders())
        return merged_df.unionByName(self._read_parts(unaffected_paths))

    def _folders(self) -> tuple[dict[int, str], list[str]]:
        """Return each compacted partition's latest path and the paths of uncompacted batches."""
        compactions = self.folds.finished()
        part_paths = {}
        all_paths = find_paths(self.folds.spark, self.folds.path, "*/*/part=*")
        for batch, version, part in (path.split("/")[-3:] for path in all_paths):
            version_path = f"{self.folds.path}/{batch}/{version}"
            if version_path in compactions.values():
                part_paths[int(part.removeprefix("part="))] = f"{version_path}/{part}"
        last_compacted = max(compactions, default="")
        return part_paths, [
            path
            for batch, path in self.batches.current().items()
            if batch > last_compacted
        ]

    def _read_parts(self, paths: list[str]) -> DataFrame:
        return self.folds.read_folders(paths).drop("part")

    def _merged(
        self, part_paths: dict[int, str], delta_paths: list[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return the merged rows of affected partitions and the paths of unaffected partitions."""
        delta_df = self.batches.read_folders(delta_paths)
        if not part_paths:
            return (
                self.merge(delta_df).select(*delta_df.columns)
                if delta_paths[1:]
                else delta_df
            ), []
        affected_parts = {
            part for (part,) in delta_df.select(self.part).distinct().collect()
        }
        base_df = self._read_parts(
            [path for part, path in part_paths.items() if part in affected_parts]
        )
        keys_df = delta_df.select(*self.key)
        unchanged_df, matched_df = (
            join_lookup(base_df, keys_df, self.key, how) for how in ("anti", "semi")
        )
        merged_df = unchanged_df.unionByName(
            self.merge(delta_df.unionByName(matched_df))
        )
        unaffected_paths = [
            path for part, path in part_paths.items() if part not in affected_parts
        ]
        return merged_df.select(*delta_df.columns), unaffected_paths


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, key: Sequence[str], store: Store, name: str
) -> DataFrame:
    """Upsert a streaming aggregate into the store's table ``name`` and return that table.

    Each micro-batch writes only the groups that it updated.
    """

    def get_latest_records(rows: DataFrame) -> DataFrame:
        return top_n_per_group(rows, key, [desc("batch_number")], 1).drop("place")

    schema = f"{aggregate_df.schema.toNullable().toDDL()}, batch_number BIGINT"
    partition_expr = pmod(F.hash(key[0]), lit(AGGREGATE_PARTS))
    table = UpsertTable(
        store.table(name, schema), key, get_latest_records, partition_expr
    )

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        table.upsert(
            batch_df.withColumn("batch_number", lit(batch_number).cast("bigint")),
            batch_number,
        )

    process_available_batches(
        aggregate_df, store.checkpoint_folder(name), upsert_batch, "update"
    )
    return table.read().drop("batch_number")
