"""Test helpers for building small change logs and tables and inspecting results and query plans."""

import io
import random
import uuid
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.functions.lsn import format_lsn
from rowtide.layout import AFTER_UPDATE, BEFORE_UPDATE, DELETE, INSERT, ChangeLayout

LAYOUT = ChangeLayout(keys=("k",))
ROW_SCHEMA = "k bigint, v string"
CHANGE_SCHEMA = f"start_lsn binary, seqval binary, op_code int, {ROW_SCHEMA}"


class Change(NamedTuple):
    """A CDC record with key ``k`` and value ``v``. Records sort in log order."""

    start_lsn: bytes
    seqval: bytes
    op_code: int
    k: int | None
    v: str | None


def lsn(number: int) -> bytes:
    return number.to_bytes(10)


def lsn_text(number: int) -> str:
    return format_lsn(lsn(number))


def change(
    transaction: int, seq: int, op: int, k: int | None, v: str | None = None
) -> Change:
    return Change(lsn(transaction), lsn(seq), op, k, v)


def make_inserts(sizes: Iterable[int], first: int = 1) -> list[Change]:
    """Build transactions of the given sizes, numbered from ``first``, that only insert new keys."""
    return [
        change(transaction, seq, INSERT, 1000 * transaction + seq, "new")
        for transaction, size in enumerate(sizes, first)
        for seq in range(size)
    ]


def random_log(seed: int, n_transactions: int = 150, n_keys: int = 25) -> list[Change]:
    """Generate a shuffled log with duplicates, null keys, unknown op codes and tied positions."""
    rng, log = random.Random(seed), []
    op_sequences = [
        [INSERT],
        [DELETE],
        [BEFORE_UPDATE, AFTER_UPDATE],
        [DELETE, INSERT],
        [7],
    ]
    for transaction in range(1, n_transactions + 1):
        for seq in range(rng.randint(1, 4)):
            k = rng.choice([None, *range(n_keys)])
            for op in rng.choice(op_sequences):
                v = rng.choice(
                    [None, f"{transaction}.{seq}.{op}", f"{transaction}.{seq}.{op} "]
                )
                log += [change(transaction, seq, op, k, v)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(log)
    return log


def replay(log: Iterable[Change], initial_rows: dict | None = None) -> dict:
    """Apply distinct changes in log order, as the source database did, and return the result."""
    table = dict(initial_rows or {})
    for entry in sorted(set(log)):
        if entry.k is not None and entry.op_code == DELETE:
            table.pop(entry.k, None)
        elif entry.k is not None and entry.op_code in (INSERT, AFTER_UPDATE):
            table[entry.k] = entry.v
    return table


def merge_overlapping_sets(edges: Iterable[Iterable]) -> list[set]:
    """Merge sets that share a member into disjoint connected components."""
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if not group.isdisjoint(edge)]
        groups = [group for group in groups if group.isdisjoint(edge)] + [
            edge.union(*overlapping)
        ]
    return groups


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(rows: Iterable[tuple], schema: str = CHANGE_SCHEMA) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(rows, schema), schema)


def write_parquet_atomically(
    directory: Path, rows: Iterable[tuple], schema: str = CHANGE_SCHEMA
) -> str:
    """Add a Parquet file to a directory atomically, so a stream never reads a partial file."""
    directory.mkdir(exist_ok=True)
    pq.write_table(arrow_table(rows, schema), directory / "_draft")
    (directory / "_draft").rename(directory / f"{uuid.uuid4().hex}.parquet")
    return str(directory)


def make_table_df(rows: dict) -> DataFrame:
    return make_df(rows.items(), ROW_SCHEMA)


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count each row's occurrences, for comparisons that ignore order but preserve duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_by_key(df: DataFrame, key: str = "k", value: str = "v") -> dict:
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs), "a key occurs twice"
    return dict(pairs)


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the final stage's largest partition, as a measure of skew."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def spy_on(target_class: type, method_name: str):
    """Return a context manager that records calls to a method without changing its behavior."""
    return patch.object(
        target_class,
        method_name,
        autospec=True,
        side_effect=getattr(target_class, method_name),
    )
