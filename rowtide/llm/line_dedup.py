"""Deduplicate lines shared by many documents, with incremental document inserts and deletes.

A line's *key* is the line with surrounding ASCII whitespace stripped and A-Z lowercased, stored as
a 128-bit hash. A key that meets the minimum length is *common* once enough documents contain it,
and is then kept only in the document with the largest id. A :class:`LineIndex` has three tables:

- ``holders``: an inverted index from keys to the documents that contain them;
- ``counts``: the exact document frequency and largest document id for each key;
- ``filters``: the common keys, in one fixed-size cuckoo filter per key shard.

Lines are prefiltered with the cuckoo filters, and only the candidates are joined with the counts.
The counts in turn show when a key becomes or stops being common, which is when it can safely be
inserted into or deleted from a filter. Deleting documents therefore reverses their insertion and
restores the lines that were dropped because of them.

Edge cases: a null or empty text counts as one empty line and is left unchanged. Rows with the same
id count as one document, as do all rows with a null id, which sorts below every other id. Every
input row produces an output row.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.files import read_text, create_text_file_atomically
from rowtide.llm.columns import bind_once, null_to_empty, row_key
from rowtide.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from rowtide.operators.skew import find_hot_keys, salted_join
from rowtide.scratch import materialize

WHITESPACE = " \t\n\v\f\r"
MAX_FILTER_LOAD = 0.8
PROBES_PER_GROUP = 100_000

# Ids are wrapped in a struct so that joins and ``max`` treat a null id as a regular value.
_TABLE_SCHEMAS = {
    "holders": "key binary, holder struct<doc_id: long>",
    "counts": "key binary, n_docs long, keeper struct<doc_id: long>",
    "filters": "shard long, data binary",
}


@dataclass(frozen=True)
class LineDedupConfig:
    """Common-key thresholds and initial filter sizing. The shard count doubles as filters fill."""

    min_length: int = 40
    min_docs: int = 5
    n_shards: int = 16
    buckets_per_shard: int = 4_096

    def __post_init__(self) -> None:
        if (
            self.min_docs < 1
            or self.n_shards < 1
            or self.buckets_per_shard.bit_count() != 1
        ):
            raise ValueError(
                "documents and shards must be 1 or more, and buckets a power of 2"
            )


def dedup_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Build an index over ``docs`` and deduplicate their lines. See :meth:`LineIndex.dedup`."""
    lines = materialize(_extract_eligible_lines(docs, rule))
    return LineIndex.empty(docs.sparkSession, rule)._insert(lines)._dedup(docs, lines)


def restore_text() -> Column:
    """Rebuild the original text from a dedup result's ``text``, ``n_lines`` and ``dropped``."""
    all_line_nos = F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1)
    retained_line_nos = F.array_except(all_line_nos, "dropped.line_no")
    retained_lines = F.arrays_zip(
        retained_line_nos, F.slice(F.split("text", "\n"), 1, F.size(retained_line_nos))
    )
    lines = F.concat(
        retained_lines.cast("array<struct<line_no: int, line: string>>"), "dropped"
    )
    original_text = F.array_join(F.sort_array(lines)["line"], "\n")
    return F.when(F.size("dropped") > 0, original_text).otherwise(F.col("text"))


@dataclass(frozen=True)
class LineIndex:
    """Line deduplication state for a corpus. Updates return a new index and leave this one valid.

    An update writes only the affected rows; :meth:`save` writes the full tables.
    """

    rule: LineDedupConfig
    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_common: int = 0

    @classmethod
    def empty(
        cls, spark: SparkSession, rule: LineDedupConfig = LineDedupConfig()
    ) -> LineIndex:
        # limit(0) tells the optimizer that a table is empty, so it can eliminate joins with it.
        return cls(
            rule,
            *(
                spark.createDataFrame([], ddl).limit(0)
                for ddl in _TABLE_SCHEMAS.values()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        state = json.loads(read_text(spark, f"{folder}/index.json"))
        tables = (
            spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}")
            for name in _TABLE_SCHEMAS
        )
        return cls(LineDedupConfig(**state["rule"]), *tables, state["n_common"])

    def save(self, folder: str) -> None:
        """Write the index to a new directory. It can't be loaded until the write completes."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        state = {"rule": asdict(self.rule), "n_common": self.n_common}
        create_text_file_atomically(
            self.counts.sparkSession, f"{folder}/index.json", json.dumps(state)
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Insert documents idempotently. To update a document's text, delete it first."""
        return self._insert(_extract_eligible_lines(docs, self.rule))

    def delete(self, ids: DataFrame) -> LineIndex:
        """Delete the documents listed in the ``doc_id`` column. Unknown ids are ignored."""
        deleted_ids = materialize(ids.select(_doc_id_struct("doc_id")).distinct())
        holders = self.holders.join(deleted_ids, "holder", "left_anti").select(
            "key", "holder"
        )
        deleted_counts = materialize(
            self.holders.join(deleted_ids, "holder", "left_semi").groupBy("key").count()
        )
        remaining_counts = _count_docs_per_key(
            salted_join(holders, deleted_counts, ["key"], "left_semi")
        )
        n_docs = F.zeroifnull("n_docs")
        count_updates = deleted_counts.join(remaining_counts, "key", "left").select(
            "key",
            n_docs.alias("n_docs"),
            "keeper",
            (n_docs + F.col("count")).alias("n_before"),
        )
        return self._updated(holders, materialize(count_updates))

    def dedup(self, docs: DataFrame) -> DataFrame:
        """Remove from each row's original text the common lines retained by another document.

        Returns ``doc_id``, the deduplicated ``text``, the original ``n_lines``, the ``dropped``
        lines with their line numbers, and the input ``row``. Use :func:`restore_text` to undo it.
        """
        return self._dedup(docs, materialize(_extract_eligible_lines(docs, self.rule)))

    def _insert(self, lines: DataFrame) -> LineIndex:
        postings = lines.select("key", _doc_id_struct("row_key.doc_id")).distinct()
        new_postings = materialize(
            postings.join(self.holders, ["key", "holder"], "left_anti")
        )
        previous_counts = self.counts.toDF("key", "n_before", "old_keeper")
        n_before = F.zeroifnull("n_before")
        count_updates = (
            _count_docs_per_key(new_postings)
            .join(previous_counts, "key", "left")
            .select(
                "key",
                (n_before + F.col("n_docs")).alias("n_docs"),
                F.greatest("keeper", "old_keeper").alias("keeper"),
                n_before.alias("n_before"),
            )
        )
        return self._updated(
            self.holders.union(new_postings), materialize(count_updates)
        )

    def _updated(self, holders: DataFrame, count_updates: DataFrame) -> LineIndex:
        """Merge the new counts and update the filters for keys that crossed the threshold."""
        upserts = count_updates.filter("n_docs > 0").drop("n_before")
        counts = self.counts.join(count_updates, "key", "left_anti").union(upserts)
        is_common, was_common = (
            F.col(n) >= self.rule.min_docs for n in ("n_docs", "n_before")
        )
        changed_keys = count_updates.filter(is_common != was_common)
        (n_common_delta,) = changed_keys.agg(
            F.count_if(is_common) - F.count_if(was_common)
        ).first()
        n_common = self.n_common + n_common_delta

        rule, filters = self.rule, self.filters
        while (
            n_common
            > MAX_FILTER_LOAD
            * rule.n_shards
            * rule.buckets_per_shard
            * SLOTS_PER_BUCKET
        ):
            rule = replace(rule, n_shards=2 * rule.n_shards)
        if rule != self.rule:
            # A key's new shard can't be derived from its tag, so rebuild the filters.
            changed_keys = counts.filter(is_common)
            filters = filters.limit(0)
        changes = changed_keys.select(
            *_shard_and_probe_columns(rule), is_common.alias("is_common")
        )
        filters = materialize(_update_filters(filters, changes, rule.buckets_per_shard))
        return LineIndex(rule, holders, counts, filters, n_common)

    def _dedup(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        common_keys = self.counts.filter(F.col("n_docs") >= self.rule.min_docs)
        candidates = _prefilter_lines(lines, self.filters, self.rule)
        lines_to_drop = (
            salted_join(
                candidates, common_keys, ["key"], "inner", find_hot_keys(lines, ["key"])
            )
            .filter(~F.col("row_key.doc_id").eqNullSafe(F.col("keeper.doc_id")))
            .groupBy("row_key")
            .agg(F.sort_array(F.collect_set("line_no")).alias("lost"))
        )
        keyed_docs = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
        # Force a sort-merge join: lines_to_drop grows with the corpus and must not be broadcast.
        return _remove_duplicate_lines(
            keyed_docs.join(materialize(lines_to_drop).hint("merge"), "row_key", "left")
        )


def _doc_id_struct(doc_id: str) -> Column:
    return F.struct(F.col(doc_id).cast("long").alias("doc_id")).alias("holder")


def _count_docs_per_key(holders: DataFrame) -> DataFrame:
    return holders.groupBy("key").agg(
        F.count("*").alias("n_docs"), F.max("holder").alias("keeper")
    )


def _extract_eligible_lines(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return ``row_key``, ``line_no`` and ``key`` for each stripped line meeting ``min_length``."""

    def hash_line(line: str) -> bytes | None:
        if len(stripped := line.strip(WHITESPACE)) < rule.min_length:
            return None
        return xxhash.xxh3_128_digest(stripped.encode().lower())

    @F.arrow_udf("array<binary>")
    def compute_line_keys(texts: pa.Array) -> pa.Array:
        keys = [list(map(hash_line, text.as_py().split("\n"))) for text in texts]
        return pa.array(keys, pa.list_(pa.binary()))

    keys_per_doc = docs.select(
        row_key().alias("row_key"),
        compute_line_keys(null_to_empty("text")).alias("keys"),
    )
    lines = keys_per_doc.select(
        "row_key", F.posexplode_outer("keys").alias("line_no", "key")
    )
    return lines.filter(F.isnotnull("key"))


def _shard_and_probe_columns(rule: LineDedupConfig) -> list[Column]:
    """Derive the ``shard`` and filter lookup value (``probe``) from disjoint bytes of the key."""
    shard, probe = (
        F.conv(F.hex(F.substring("key", pos, 7)), 16, 10).cast("long") for pos in (1, 9)
    )
    return [(shard % rule.n_shards).alias("shard"), probe.alias("probe")]


def _update_filters(
    filters: DataFrame, changes: DataFrame, n_buckets: int
) -> DataFrame:
    def update_shard(
        shard: tuple[pa.Scalar], stored_filter: pa.Table, updates: pa.Table
    ) -> pa.Table:
        cuckoo_filter = CuckooFilter.from_bytes(
            n_buckets, *stored_filter["data"].to_pylist()
        )
        for is_common, probe in sorted(
            zip(updates["is_common"].to_pylist(), updates["probe"].to_pylist())
        ):
            if is_common:
                cuckoo_filter.insert(probe)
            else:
                cuckoo_filter.delete(probe)
        return pa.table(
            {"shard": [shard[0].as_py()], "data": [cuckoo_filter.to_bytes()]}
        )

    cogrouped = filters.groupBy("shard").cogroup(changes.groupBy("shard"))
    return cogrouped.applyInArrow(update_shard, _TABLE_SCHEMAS["filters"])


def _prefilter_lines(
    lines: DataFrame, filters: DataFrame, rule: LineDedupConfig
) -> DataFrame:
    """Return the lines whose key may be in their shard's cuckoo filter.

    Each shard's lines are salted into groups of bounded size, and the filter is replicated to each
    group. This spreads a shard skewed by a very frequent line across many tasks.
    """

    def filter_group(group: pa.Table, stored_filter: pa.Table) -> pa.Table:
        cuckoo_filter = CuckooFilter.from_bytes(
            rule.buckets_per_shard, *stored_filter["data"].to_pylist()
        )
        return group.filter(
            cuckoo_filter.may_contain(group["probe"].to_numpy())
        ).select(columns)

    columns = lines.columns
    salt = F.xxhash64("row_key", "line_no", F.spark_partition_id())
    probes = lines.select("*", *_shard_and_probe_columns(rule), salt.alias("lot"))
    n_groups = F.ceil(F.count("*") / PROBES_PER_GROUP).alias("n_groups")
    group_counts = materialize(probes.groupBy("shard").agg(n_groups))
    salted_probes = probes.join(group_counts, "shard").withColumn(
        "group", F.pmod("lot", "n_groups")
    )
    group_ids = F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1))
    replicas = filters.join(group_counts, "shard").select(
        "shard", group_ids.alias("group"), "data"
    )
    grouped = salted_probes.drop("lot", "n_groups").groupBy("shard", "group")
    return grouped.cogroup(replicas.groupBy("shard", "group")).applyInArrow(
        filter_group, lines.schema
    )


def _remove_duplicate_lines(rows: DataFrame) -> DataFrame:
    """Move the lines whose numbers are in ``lost`` from each ``row``'s text to ``dropped``."""
    dropped_line_nos = F.nvl("lost", F.array().cast("array<int>"))
    lines = F.split(null_to_empty("row.text"), "\n")

    def join_retained_lines(doc_lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), dropped_line_nos
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda i: doc_lines[i]), "\n"
        )

    def get_dropped_lines(doc_lines: Column) -> Column:
        return F.transform(
            dropped_line_nos,
            lambda i: F.struct(i.alias("line_no"), doc_lines[i].alias("line")),
        )

    return rows.select(
        "row.doc_id",
        F.when(F.isnull("lost"), F.col("row.text"))
        .otherwise(bind_once(lines, join_retained_lines))
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        bind_once(F.when(F.isnotnull("lost"), lines), get_dropped_lines).alias(
            "dropped"
        ),
        "row",
    )
