"""Store order exports to raw orders: null tokens, written ISO dates, numeric revenue."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from channelmix.functions import null_token_to_null, strict_date, strict_double
from channelmix.schemas import ORDER_COLUMNS


#: Header lines of export files read at the same time.
HEADER_READS = 32


class ContractError(ValueError):
    """Input lacks columns that a table contract requires."""


def enforce_contract(df: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Exactly the contract columns, in contract order; extras are dropped.

    Fails naming the missing columns, sorted, when any is absent. Names match exactly.
    """
    present = set(df.columns)
    missing = sorted(c for c in columns if c not in present)
    if missing:
        raise ContractError(f"missing columns: {', '.join(missing)}")
    return df.select(*columns)


def parse_order_export(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw orders from export lines held as text.

    Every contract cell equal to a null token becomes NULL, order_date becomes the ISO date
    written in its first ten characters, revenue becomes a DOUBLE. An unparsable date or
    revenue fails the job; leading zeros and spaces in the IDs are kept. Columns named in
    `keep` pass through unchanged after the contract columns.
    """
    # Clean each cell once, then parse from the cleaned columns.
    cells = enforce_contract(lines, (*ORDER_COLUMNS, *keep)).select(
        *[null_token_to_null(F.col(c)).alias(c) for c in ORDER_COLUMNS],
        *keep,
    )
    day = F.substring(F.col("order_date"), 1, 10)
    return cells.select(
        "order_id",
        "customer_id",
        F.when(strict_date(day, "order_date").isNotNull(), day).alias("order_date"),
        strict_double(F.col("revenue"), "revenue").alias("revenue"),
        "utm_source",
        *keep,
    )


def _first_lines(spark: SparkSession, files: Sequence[str]) -> list[str | None]:
    """The first line of each file, None for an empty one. Only the beginning of a file is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def read(file: str) -> str | None:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream = path.getFileSystem(conf).open(path)
        try:
            codec = codecs.getCodec(path)
            text = codec.createInputStream(stream) if codec else stream
            return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
        finally:
            stream.close()

    with ThreadPoolExecutor(HEADER_READS) as pool:
        return list(pool.map(read, files))


def _with_open_quotes(spark: SparkSession, files: Sequence[str]) -> set[str]:
    """The files in which a line break lies inside a quoted cell, so that a line has an odd number of quotes."""
    if not files:
        return set()
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    broken = spark.read.text(list(files)).where(quotes % 2 == 1).select(F.col("_metadata.file_path").alias("file")).distinct()
    return {r.file for r in broken.collect()}


def read_orders_csv(spark: SparkSession, paths: str | Sequence[str], quoted_breaks: bool | None = None) -> DataFrame:
    """Raw orders from CSV export files whose columns bind by header name.

    Each file has its own header, so column order and extra columns may differ per file. Only
    the first line of a file is read for it; files with the same header are then read together.
    Cells are read as exact text, quoted ones with doubled quotes, commas and line breaks.

    A file with line breaks inside quoted cells can't be split, so one task reads it. A file
    too large for one task is searched for such line breaks first; pass quoted_breaks when it
    is known whether there are any. Without them a large file is read by many tasks.

    A missing path or a header without the contract columns fails the read; empty files are
    skipped.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    # The content column isn't read, so this only lists the files.
    listed = spark.read.format("binaryFile").load(paths).select("path", "length").collect()
    sizes = {r.path: r.length for r in listed}
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, line in zip(sizes, _first_lines(spark, list(sizes)), strict=True):
        if line is None:
            continue
        names = tuple(next(csv.reader([line.removeprefix("\ufeff").rstrip()]), []))
        missing = sorted(set(ORDER_COLUMNS) - set(names))
        if missing:
            raise ContractError(f"export file without a complete header: {file} lacks {', '.join(missing)}")
        groups.setdefault(names, []).append(file)

    one_task = int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes")))
    large = {file for file, size in sizes.items() if size > one_task}
    if quoted_breaks is None:
        whole = (sizes.keys() - large) | _with_open_quotes(spark, sorted(large))
    else:
        whole = set(sizes) if quoted_breaks else set()
    parts = []
    for names, files in groups.items():
        place = {names.index(c): c for c in ORDER_COLUMNS}
        schema = StructType([StructField(place.get(i, f"_extra{i}"), StringType()) for i in range(len(names))])
        for multi_line in (True, False):
            chosen = sorted(f for f in files if (f in whole) == multi_line)
            if chosen:
                reader = spark.read.schema(schema).options(
                    header=True, escape='"', multiLine=multi_line, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxColumns=len(names) + 1
                )
                parts.append(reader.csv(chosen).select(*ORDER_COLUMNS))
    if not parts:
        parts.append(spark.createDataFrame([], ", ".join(f"{c} string" for c in ORDER_COLUMNS)))
    return parse_order_export(reduce(DataFrame.unionAll, parts))
