"""File sources and sinks: CSV, delimited text, Parquet, JSON and suffix dispatch."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.errors import AnalysisException

# Texts read as missing in CSV input, besides the empty field.
NA_TOKENS = ("NA", "N/A", "null", "NULL", "NaN", "nan", "#N/A", "None", "<NA>")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet at ``path`` (a file, a folder of parts or a glob). Naming ``columns``
    here, or selecting later, prunes the scan to them; filters applied later are
    pushed into the reader."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, multiline: bool = False) -> DataFrame:
    """CSV with a header. Texts that mean a missing value become null first; then, unless
    ``schema`` is given, each column gets the narrowest type that all its values have.
    ``multiline`` reads quoted line breaks but stops file splitting, so it is off by default."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    if schema is not None:
        return _na_tokens_to_null(reader.schema(schema).csv(path))
    return _narrowest_types(_na_tokens_to_null(reader.csv(path)))


# Types that a text column may have instead, narrowest first, with what its values look like. A time of day alone stays text.
NARROWER_TYPES = {
    "bigint": r"^\s*[+-]?\d+\s*$",
    "double": r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$",
    "boolean": r"^(?i)(true|false)$",
    "date": r"^\d{4}-\d\d-\d\d$",
    "timestamp": r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d.*$",
}


def _narrowest_types(df: DataFrame) -> DataFrame:
    """Cast text columns whose every value fits a narrower type; one pass over the data decides all of them."""
    text = [F.col(f"`{name}`") for name in df.columns]
    fits = [
        F.bool_and(F.when(column.isNotNull(), column.rlike(pattern) & column.try_cast(kind).isNotNull()))
        for column in text
        for kind, pattern in NARROWER_TYPES.items()
    ]
    found = iter(df.agg(*(fit.alias(f"fit{i}") for i, fit in enumerate(fits))).first()) if fits else iter(())
    chosen = [[kind for kind in NARROWER_TYPES if next(found)] for _ in text]
    return df.select(*(column.cast(kinds[0]).alias(name) if kinds else column for name, column, kinds in zip(df.columns, text, chosen)))


def _na_tokens_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "string":
            cols.append(F.when(~F.col(field.name).isin(list(NA_TOKENS)), F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def find_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The Parquet table ``{root}/{name}.parquet``, or None if there is none."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_optional(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table that may be absent: a missing path gives an empty table of ``schema``."""
    try:
        if fmt == "csv":
            return read_csv(spark, path, schema)
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_delimited(spark: SparkSession, path: str, names: list[str], types: list[str] | None = None,
                   sep: str = "\t") -> DataFrame:
    """Headerless delimited text with supplied column names (and optional types)."""
    types = types or ["string"] * len(names)
    ddl = ", ".join(f"`{n}` {t}" for n, t in zip(names, types))
    return spark.read.option("sep", sep).option("header", False).schema(ddl).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON Lines, or one document per file if the first line is only a part of one.

    A line or document is a record or a list of records. A broken record raises an error, and so does a folder
    that mixes both layouts, because only the first line of some files would be read.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    first = lines.head()
    by_document = first is not None and not _is_whole(first["value"])
    if by_document:
        place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("line"), "value")
        starts = lines.select("_metadata.file_path", place.alias("start")).groupBy("file_path").agg(F.min("start").alias("start"))
        mixed = starts.where(F.try_parse_json("start.value").isNotNull() & F.col("start.value").rlike(r"^\s*[\[{]")).select("file_path").head()
        if mixed:
            raise ValueError(f"{mixed[0]} has one record per line, unlike other files in {path}")
    reader = spark.read.option("mode", "FAILFAST").option("multiLine", by_document)
    return (reader.schema(schema) if schema is not None else reader).json(path)


def _is_whole(line: str) -> bool:
    try:
        return isinstance(json.loads(line), (dict, list))
    except ValueError:
        return False


def read_any(spark: SparkSession, path: str) -> DataFrame:
    """Dispatch on the lower-cased file suffix: csv, parquet or json. Others raise."""
    suffix = path.rstrip("/").rsplit(".", 1)[-1].lower() if "." in path.rsplit("/", 1)[-1] else ""
    if suffix == "csv":
        return read_csv(spark, path)
    if suffix == "parquet":
        return spark.read.parquet(path)
    if suffix == "json":
        return read_json(spark, path)
    raise ValueError(f"Unsupported file type: .{suffix}")


def _flatten_arrays(df: DataFrame, sep: str = "|") -> DataFrame:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, ArrayType):
            cols.append(F.array_join(F.col(field.name).cast("array<string>"), sep).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header; array columns become pipe-joined text."""
    _flatten_arrays(df).write.mode(mode).option("header", True).option("escape", '"').csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).json(path)


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """One line of text per row from a string column."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def rank_datasets(spark: SparkSession, root: str, hints: list[str], limit: int | None = None) -> DataFrame:
    """Candidate data files under ``root`` whose name contains a hint.

    Ordered by format (csv, parquet, xlsx, json), then size descending, then path;
    ``.git`` and ``node_modules`` folders are skipped. Only file paths and sizes are
    read, never contents.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "length")
    )
    name = F.lower(F.regexp_extract("path", r"([^/]+)$", 1))
    suffix = F.regexp_extract(name, r"\.([a-z0-9]+)$", 1)
    fmt_rank = F.array_position(F.array(*[F.lit(x) for x in ("csv", "parquet", "xlsx", "json")]), suffix)
    hint_match = None
    for h in hints:
        m = name.contains(h.lower())
        hint_match = m if hint_match is None else (hint_match | m)
    ranked = (
        files.where(fmt_rank > 0)
        .where(hint_match if hint_match is not None else F.lit(True))
        .where(~F.col("path").rlike(r"/(\.git|node_modules)/"))
        .select("path", "length", suffix.alias("format"), fmt_rank.alias("format_rank"))
        .orderBy("format_rank", F.desc("length"), "path")
    )
    return ranked if limit is None else ranked.limit(limit)
