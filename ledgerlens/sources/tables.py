"""Typed loading of the raw chain tables.

Each table has a declared schema, a time column (for the ``as_of`` cut), the
EVM address columns that are compared in lowercase, and the key that
identifies copies of one row.  ``load`` reads one Parquet table, checks that
the columns a job needs exist with a compatible type (extra columns are
ignored), casts them to the declared types, lowercases EVM addresses, cuts
rows timed after ``as_of`` and optionally drops repeated rows.

Only the requested columns are selected, so Parquet column pruning and
predicate pushdown of the time and chain filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.timeutil import to_utc, ts
from ledgerlens.session import path_exists

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampType()
B = T.BooleanType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    time_col: str | None
    evm_addresses: tuple[str, ...] = ()
    #: Columns that identify copies of one row (rows equal on them are the
    #: same record).  Empty means whole-row equality.
    copy_key: tuple[str, ...] = ()
    #: For re-delivered feeds: the arrival column; the earliest delivery wins.
    arrival_col: str | None = None
    never_null: tuple[str, ...] = field(default_factory=tuple)
    #: The table holds no row twice, so removing copies is a no-op and is
    #: skipped (it would cost a full shuffle).
    unique_rows: bool = False


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TABLES: dict[str, TableSpec] = {
    "evm_transactions": TableSpec(
        "evm_transactions",
        _schema(("hash", S), ("blockchain", S), ("block_number", L), ("block_time", TS), ("from", S),
                ("to", S), ("value", S), ("gas_used", L), ("gas_price", L), ("nonce", L),
                ("success", B), ("method_id", S)),
        "block_time", ("from", "to"), ("hash",), None,
        ("block_number", "block_time", "blockchain", "gas_price", "gas_used", "hash", "nonce", "success", "value"),
    ),
    "gas_fees": TableSpec(
        "gas_fees",
        _schema(("blockchain", S), ("block_time", TS), ("block_number", L), ("tx_hash", S), ("tx_from", S),
                ("gas_used", L), ("gas_price", L), ("tx_fee", D), ("tx_fee_usd", D)),
        "block_time", ("tx_from",), (), None,
        ("block_number", "block_time", "blockchain", "gas_price", "tx_fee", "tx_hash"),
    ),
    "native_transfers": TableSpec(
        "native_transfers",
        _schema(("tx_hash", S), ("trace_index", I), ("tx_block_time", TS), ("tx_block_number", L),
                ("from", S), ("to", S), ("value", S)),
        "tx_block_time", ("from", "to"), ("tx_hash", "trace_index"), None,
        ("from", "trace_index", "tx_block_number", "tx_block_time", "tx_hash", "value"),
    ),
    "evm_token_transfers": TableSpec(
        "evm_token_transfers",
        _schema(("blockchain", S), ("tx_hash", S), ("evt_index", I), ("block_time", TS), ("tx_from", S),
                ("tx_to", S), ("from", S), ("to", S), ("contract_address", S), ("symbol", S),
                ("amount", D), ("amount_usd", D), ("ingested_at", TS)),
        "block_time", ("tx_from", "tx_to", "from", "to", "contract_address"),
        ("blockchain", "tx_hash", "evt_index"), "ingested_at",
        ("amount", "block_time", "blockchain", "contract_address", "evt_index", "from", "ingested_at", "to",
         "tx_from", "tx_hash", "tx_to"),
    ),
    "solana_transactions": TableSpec(
        "solana_transactions",
        _schema(("id", S), ("block_slot", L), ("block_time", TS), ("signer", S), ("fee", L), ("success", B)),
        "block_time", (), ("id",), None,
        ("block_slot", "block_time", "id", "signer", "success"),
    ),
    "solana_token_transfers": TableSpec(
        "solana_token_transfers",
        _schema(("tx_id", S), ("instruction_index", I), ("block_time", TS), ("from_owner", S), ("to_owner", S),
                ("token_mint_address", S), ("symbol", S), ("amount", D), ("amount_usd", D), ("ingested_at", TS)),
        "block_time", (), ("tx_id", "instruction_index"), "ingested_at",
        ("amount", "block_time", "from_owner", "ingested_at", "instruction_index", "token_mint_address", "tx_id"),
    ),
    "erc20_transfers": TableSpec(
        "erc20_transfers",
        _schema(("blockchain", S), ("contract_address", S), ("evt_tx_hash", S), ("evt_index", I),
                ("evt_block_time", TS), ("evt_block_number", L), ("from", S), ("to", S), ("value", S)),
        "evt_block_time", ("contract_address", "from", "to"), ("evt_tx_hash", "evt_index"), None,
        ("blockchain", "contract_address", "evt_block_number", "evt_block_time", "evt_index", "evt_tx_hash",
         "from", "to"),
        True,
    ),
    "contract_creations": TableSpec(
        "contract_creations",
        _schema(("blockchain", S), ("address", S), ("from", S), ("block_time", TS), ("block_number", L),
                ("tx_hash", S)),
        "block_time", ("address", "from"), ("tx_hash",), None,
        ("address", "block_number", "block_time", "blockchain", "from", "tx_hash"),
    ),
    "token_metadata": TableSpec(
        "token_metadata",
        _schema(("contract_address", S), ("blockchain", S), ("symbol", S), ("name", S), ("decimals", I)),
        None, ("contract_address",), ("blockchain", "contract_address"), None,
        ("blockchain", "contract_address"),
    ),
    "latest_prices": TableSpec(
        "latest_prices",
        _schema(("contract_address", S), ("blockchain", S), ("symbol", S), ("price", D), ("minute", TS)),
        "minute", ("contract_address",), (), None,
        ("blockchain", "contract_address", "minute", "price"),
        True,
    ),
    "minute_prices": TableSpec(
        "minute_prices",
        _schema(("contract_address", S), ("blockchain", S), ("minute", TS), ("price", D), ("symbol", S)),
        "minute", ("contract_address",), (), None,
        ("blockchain", "contract_address", "minute", "price"),
    ),
    "address_labels": TableSpec(
        "address_labels",
        _schema(("address", S), ("blockchain", S), ("category", S), ("name", S), ("created_at", TS)),
        None, ("address",), ("address", "category"), None,
        ("address", "blockchain", "category", "created_at", "name"),
        True,
    ),
}

#: Chains whose addresses are EVM hex; everything else (Solana) is case-sensitive.
SOLANA = "solana"

_COMPATIBLE = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.DecimalType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
    T.StringType: (T.StringType,),
    T.BooleanType: (T.BooleanType,),
}


class SchemaError(ValueError):
    """A source lacks a required column or holds it with an incompatible type."""


#: Prefix of a data location that names a catalog database rather than a
#: folder: ``catalog:<database>`` reads ``spark.table("<database>.<table>")``
#: (``catalog:`` alone reads unqualified names, such as temporary views).
CATALOG_PREFIX = "catalog:"


#: Partition column of stored tables that are split by date: the UTC day of the time column.
DAY_COLUMN = "utc_day"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` at ``data_dir``: ``<data_dir>/<name>.parquet``
    for a folder, or the catalog table for a ``catalog:`` location, whose
    partitioning and statistics then reach the planner as they are."""
    if data_dir.startswith(CATALOG_PREFIX):
        db = data_dir[len(CATALOG_PREFIX):].strip().strip(".")
        return spark.table(f"{db}.{name}" if db else name)
    return spark.read.parquet(stored_paths(spark, data_dir, name))


def stored_paths(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the table's files lie: one file or one folder of part files named
    ``<name>.parquet``, or several files named ``<name>*.parquet``.  A table
    without files is an error, so that no job runs over nothing."""
    one, several = table_path(data_dir, name), f"{data_dir.rstrip('/')}/{name}*.parquet"
    if path_exists(spark, one):
        return one
    if not path_exists(spark, several):
        raise FileNotFoundError(f"no files of table {name}: {several}")
    return several


def text_addresses(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Binary columns that the table declares as text, such as addresses and
    hashes, as 0x and lowercase hexadecimal digits."""
    declared = {f.name for f in spec.schema.fields if isinstance(f.dataType, T.StringType)}
    binary = [f.name for f in df.schema.fields if isinstance(f.dataType, T.BinaryType) and f.name in declared]
    return df.withColumns({c: F.concat(F.lit("0x"), F.lower(F.hex(F.col(f"`{c}`")))) for c in binary}) if binary else df


def check_columns(df: DataFrame, spec: TableSpec, columns: list[str]) -> None:
    present = {f.name: f.dataType for f in df.schema.fields}
    declared = {f.name: f.dataType for f in spec.schema.fields}
    for col in columns:
        if col not in present:
            raise SchemaError(f"{spec.name}: required column '{col}' is missing")
        want = declared[col]
        ok = _COMPATIBLE.get(type(want), (type(want),))
        if not isinstance(present[col], ok):
            raise SchemaError(
                f"{spec.name}: column '{col}' has type {present[col].simpleString()}, "
                f"expected {want.simpleString()}"
            )


def normalised(spec: TableSpec, col: str, source: Column | None = None) -> Column:
    """The declared, normalised form of one column (cast; EVM addresses lowercased)."""
    declared = {f.name: f.dataType for f in spec.schema.fields}[col]
    expr = (source if source is not None else F.col(col)).cast(declared)
    if col in spec.evm_addresses:
        if spec.name == "address_labels":
            expr = F.when(F.col("blockchain") == SOLANA, expr).otherwise(F.lower(expr))
        else:
            expr = F.lower(expr)
    return expr


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table's rows as stored (no normalisation), in its declared schema.

    The file's own schema is checked first, so a missing column fails instead
    of reading as NULL; then exactly the declared columns are selected and cast
    to the declared types (extra columns are dropped)."""
    spec = TABLES[name]
    df = text_addresses(read_source(spark, data_dir, name), spec)
    check_columns(df, spec, [f.name for f in spec.schema.fields])
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def load(
    spark: SparkSession,
    data_dir: str,
    name: str,
    as_of: datetime | str | None = None,
    columns: list[str] | None = None,
    dedupe: bool = False,
    normalise: bool = True,
    where: Column | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Load one chain table for a job.

    ``columns``: the columns the job reads (all declared columns when None).
    ``as_of``: rows whose time column is later are dropped, and with ``since``
    those that are earlier than that.  Of a stored table split by date only the
    days between the two are read.
    ``where``: a filter applied before copies are removed.  Copies of a record
    agree on every column except the arrival time, so any filter that does not
    read the arrival column gives the same result before or after; applied
    first, it reaches the Parquet scan.
    ``dedupe``: keep one row per record.  Tables whose copies share a key are
    de-duplicated on that key (plus the requested columns are carried along);
    for re-delivered feeds the earliest arrival is kept; other tables use
    whole-row equality over every declared column.
    """
    spec = TABLES[name]
    cols = list(columns) if columns is not None else [f.name for f in spec.schema.fields]
    if dedupe:
        if spec.copy_key:
            need = list(dict.fromkeys(list(spec.copy_key) + cols + ([spec.arrival_col] if spec.arrival_col else [])))
        else:
            need = [f.name for f in spec.schema.fields]
    else:
        need = cols
    if spec.time_col and (as_of is not None or since is not None) and spec.time_col not in need:
        need = need + [spec.time_col]
    if spec.name == "address_labels" and "address" in need and "blockchain" not in need:
        need = need + ["blockchain"]
    df = text_addresses(read_source(spark, data_dir, name), spec)
    check_columns(df, spec, need)
    if DAY_COLUMN in df.columns:
        df = df.filter(_between(F.col(DAY_COLUMN), since and F.lit(to_utc(since).date()), as_of and F.lit(to_utc(as_of).date())))
    df = df.select([normalised(spec, c, F.col(f"`{c}`")).alias(c) for c in need])
    if spec.time_col:
        df = df.filter(_between(F.col(spec.time_col), since and ts(since), as_of and ts(to_utc(as_of))))
    if where is not None:
        df = df.filter(where)
    if dedupe:
        df = drop_copies(df, spec)
    return df.select([F.col(f"`{c}`") for c in cols])


def _between(value: Column, low: Column | None, high: Column | None) -> Column:
    """``low <= value <= high``, where a missing bound doesn't count."""
    kept = F.lit(True) if high is None else value <= high
    return kept if low is None else kept & (value >= low)


def drop_copies(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per record.

    Keyed tables group on the key (a hash aggregate with map-side partial
    aggregation, so a hot key never lands whole in one task).  For re-delivered
    feeds the row of the earliest arrival is kept, with ties broken on the
    remaining columns so the choice is deterministic.
    """
    if spec.unique_rows:
        return df
    if not spec.copy_key:
        return df.dropDuplicates()
    key = list(spec.copy_key)
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.dropDuplicates(key)
    if spec.arrival_col and spec.arrival_col in rest:
        ordered = [spec.arrival_col] + [c for c in rest if c != spec.arrival_col]
    else:
        ordered = rest
    packed = F.min(F.struct(*[F.col(f"`{c}`").alias(c) for c in ordered])).alias("_row")
    out = df.groupBy(*[F.col(f"`{k}`") for k in key]).agg(packed)
    return out.select(*[F.col(f"`{k}`") for k in key], *[F.col("_row").getField(c).alias(c) for c in rest])
