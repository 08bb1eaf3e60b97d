"""File, JDBC and ad-hoc SQL sources and sinks, batch or streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.columns import nan_to_null, stable_id


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per text line, in a column ``value``; only a newline ends a line."""
    return (spark.readStream if streaming else spark.read).option("lineSep", "\n").text(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", streaming: bool = False
) -> DataFrame:
    """Headerless delimited text (comma or ``\\x01``) with an explicit schema; no quoting, and only a newline ends a row."""
    reader = (spark.readStream if streaming else spark.read).schema(schema)
    return reader.option("sep", sep).option("lineSep", "\n").option("header", "false").option("quote", "\u0000").csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines; the schema is inferred when none is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    split: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """A database table as a DataFrame; ``split = (column, lower, upper, partitions)`` reads in parallel.

    A partitioned read needs a table name (or a parenthesised subquery with
    an alias), not a bare query.
    """
    props = dict(properties or {})
    if split:
        column, lower, upper, parts = split
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=parts, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc_staging(df: DataFrame, url: str, staging_table: str, properties: dict | None = None,
                       batch_size: int = 50_000) -> None:
    """Write rows in parallel to a staging table; the database then merges it into the target by key."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("overwrite").jdbc(url, staging_table, properties=props)


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str],
                    keep: Sequence[str] = ()) -> str:
    """Standard SQL that upserts ``staging`` into ``target`` by ``keys``, leaving ``keep`` columns alone."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys and c not in keep)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def sql(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Ad-hoc SQL over named frames, each registered as a temporary view under its name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def with_audit_columns(df: DataFrame, keys: Sequence[str], now=None) -> DataFrame:
    """Lower-cased column names, an ``id`` derived from the key, ``update_time``, and NaN as NULL.

    ``id`` and ``update_time`` are added only when missing.
    """
    lowered = df.toDF(*[c.lower() for c in df.columns])
    doubles = {f.name for f in lowered.schema.fields if f.dataType.typeName() in ("double", "float")}
    cleaned = lowered.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in lowered.columns])
    if "id" not in cleaned.columns:
        cleaned = cleaned.withColumn("id", stable_id(*[k.lower() for k in keys]))
    if "update_time" not in cleaned.columns:
        cleaned = cleaned.withColumn("update_time", now if now is not None else F.current_timestamp())
    return cleaned


def route_messages(lines: DataFrame, subscriptions: Sequence[str], routes: dict[str, str],
                   default_route: str = "default") -> tuple[DataFrame, DataFrame]:
    """Split ``topic \\x01 payload`` messages at the first separator and route them.

    Returns (routed, rejects). A message is kept when its topic starts with a
    subscribed prefix. Its route is the one named for its exact topic, else
    the ``*`` route, else ``default_route``; the routing table is a literal
    map, so no join is needed. JSON payloads are also parsed into a map;
    other payloads stay text. Lines with no separator are rejects.
    """
    parts = F.split(F.col("value"), "\x01", 2)
    msgs = lines.select("value", F.get(parts, 0).alias("topic"), F.get(parts, 1).alias("payload"))
    rejects = msgs.where(F.col("payload").isNull()).select("value")
    ok = msgs.where(F.col("payload").isNotNull())
    if subscriptions:
        wanted = F.lit(False)
        for prefix in subscriptions:
            wanted = wanted | F.col("topic").startswith(prefix)
        ok = ok.where(wanted)
    exact = {t: r for t, r in routes.items() if t != "*"}
    table = F.create_map(*[F.lit(x) for kv in exact.items() for x in kv]) if exact else None
    chosen = [F.try_element_at(table, F.col("topic"))] if table is not None else []
    fallback = [F.lit(routes["*"])] if "*" in routes else []
    route = F.coalesce(*chosen, *fallback, F.lit(default_route))
    return ok.select(
        "topic", route.alias("route"), "payload", F.from_json("payload", "map<string,string>").alias("json")
    ), rejects


def read_topic(spark: SparkSession, servers: str, topic: str, offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of string values, with key, partition, offset and time.

    Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", offsets)
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
        "timestamp",
    )


def publish_messages(df: DataFrame, target: str, topic: str | None = None, servers: str | None = None,
                     key_col: str | None = None, value_col: str = "value") -> None:
    """Publish message rows: to a Kafka topic when ``servers`` is given, else as text lines at ``target``."""
    if servers:
        cols = [F.col(value_col).cast("string").alias("value")]
        if key_col:
            cols.append(F.col(key_col).cast("string").alias("key"))
        df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers).option(
            "topic", topic or target
        ).save()
    else:
        df.select(F.col(value_col).cast("string").alias("value")).write.mode("overwrite").text(target)


def write_by_day(df: DataFrame, path: str, day_col: str = "trade_day") -> None:
    """Write a day-partitioned table, replacing only the days present in ``df``.

    Rows are keyed within their day, so rewriting a day is an idempotent
    upsert of that day: a rerun or a replayed batch leaves the same table.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def upsert_by_day(df: DataFrame, path: str, keys: Sequence[str], day_col: str = "trade_day") -> None:
    """Upsert ``df`` by ``keys`` into a day-partitioned table, rewriting only the days present in ``df``.

    Stored rows of those days whose keys are not in ``df`` stay. ``keys``
    include the day. The merged rows are checkpointed to the shared checkpoint
    folder first, so the write never reads the files it replaces.
    """
    from tidemark.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    days = [r[0] for r in df.select(day_col).distinct().collect()]
    try:
        stored = spark.read.parquet(path).where(F.col(day_col).isin(days)).select(*df.columns)
        df = df.unionByName(stored.join(df.select(*keys), list(keys), "left_anti").select(*df.columns)).checkpoint()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    write_by_day(df, path, day_col)


def upsert_table(spark: SparkSession, df: DataFrame, name: str, keys: Sequence[str]) -> bool:
    """Create catalog table ``name`` from ``df`` if it is missing, else upsert ``df`` into it by ``keys``.

    Empty input is skipped. The merged rows are checkpointed to the shared
    checkpoint folder before the table is replaced, so the replacement never
    reads the files it overwrites. Returns whether anything was written.
    """
    from tidemark.operators.keyed import upsert
    from tidemark.session import checkpoint_root

    if df.isEmpty():
        return False
    if not spark.catalog.tableExists(name):
        df.write.saveAsTable(name)
        return True
    checkpoint_root(spark)
    current = spark.table(name)
    merged = upsert(current, df.select(*current.columns), list(keys)).checkpoint()
    merged.write.mode("overwrite").saveAsTable(name)
    return True
