"""CSV feeds on a file system: read delivery folders into line tables, write reports and feeds.

Reading. A delivery folder holds ``*.csv`` files (not recursive). Files are
read as text in parallel splits; the physical line number of every line is
derived from its position in the scan (split start, then position within
the split) with the skew-tolerant ranking helper, so one huge file is never
numbered in a single task. Fields are split on commas outside double
quotes; quotes are removed and doubled quotes unescaped. Blank lines and a
trailing carriage return are accepted. The header (line 1) is kept apart
and never checked. Spark ignores files whose names start with ``_`` or
``.``.

Writing. Every file has the exact name it is given and one header line. One
task writes one file: its rows are sorted, spilling to disk if need be, and
streamed out, so memory does not grow with the file. New files are complete
before they take the place of those written to the folder before, which are
moved to its ``_earlier`` folder, where readers do not look.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.parsing import blank_to_null
from tallyline.operators.ranking import rank_within
from tallyline.schemas import BANK_FOLDER, SYSTEM_FOLDER
from tallyline.session import checkpointed

# Stands for the commas that separate fields. Unicode reserves it, so no text holds it.
SEPARATOR = "\uffff"
# Names of the files that were written to a folder last.
WRITTEN = "_written_files"


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, r'^"(.*)"$', "$1")
    return F.when(field.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def feed_paths(spark: SparkSession, folder: str) -> list[str]:
    """The ``*.csv`` files of a delivery folder."""
    jvm, fs, base = _hadoop(spark, folder.rstrip("/"))
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(base, "*.csv")) or []
    return sorted(status.getPath().toString() for status in found if status.isFile())


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every physical line of every CSV file in ``folder``: file_name, line_no, text, received_at."""
    paths = feed_paths(spark, folder)
    if not paths:
        return spark.createDataFrame([], "file_name string, line_no bigint, text string, received_at timestamp_ntz")
    raw = spark.read.text(paths).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("_mtime"),
    )
    name = F.url_decode(F.regexp_replace(F.regexp_extract("_path", r"([^/]+)$", 1), r"\+", "%2B"))
    named = raw.withColumn("file_name", name)
    ranked = rank_within(named, ["file_name"], [F.col("_block").asc(), F.col("_pos").asc()], "line_no")
    return ranked.select("file_name", "line_no", F.regexp_replace("text", "\r$", "").alias("text"),
                         F.col("_mtime").alias("received_at"))


def _fields(text: Column) -> Column:
    """The fields of a line, quotes included.

    The line is cut at its quotes. Every other piece lies outside of them, and only commas there
    separate fields. Time grows with the length of the line, whatever it holds.
    """
    pieces = F.transform(F.split(text, '"', -1), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", SEPARATOR)).otherwise(piece))
    return F.when(text.contains('"'), F.split(F.array_join(pieces, '"'), SEPARATOR, -1)).otherwise(F.split(text, ",", -1))


def _field(fields: Column, i: int) -> Column:
    return blank_to_null(_unquote(F.get(fields, i)))


def lines_from_raw(raw: DataFrame, folder_kind: str) -> DataFrame:
    """Data lines (line 2 onwards, blank lines skipped) split into the line-table layout."""
    data = raw.where((F.col("line_no") > 1) & (F.col("text") != "")).withColumn("_f", _fields(F.col("text")))
    if folder_kind == SYSTEM_FOLDER:
        cols = [_field(F.col("_f"), 0).alias("trxid"), _field(F.col("_f"), 1).alias("amount"),
                _field(F.col("_f"), 2).alias("type"), _field(F.col("_f"), 3).alias("transactiontime")]
    else:
        cols = [_field(F.col("_f"), 0).alias("uniqueidentifier"), _field(F.col("_f"), 1).alias("amount"),
                _field(F.col("_f"), 2).alias("date")]
    return data.select("file_name", F.col("line_no").cast("bigint"), *cols,
                       F.size("_f").cast("int").alias("n_fields"), "received_at")


def feed_files_from_raw(raw: DataFrame, folder_kind: str) -> DataFrame:
    """One row per file: its name, folder, arrival time (modification time) and header line."""
    return raw.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header_line"),
    ).select("file_name", F.lit(folder_kind).alias("folder"), "received_at",
             F.coalesce("header_line", F.lit("")).alias("header_line"))


def read_feed_folder(spark: SparkSession, folder: str, folder_kind: str,
                     materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(lines, files) of one delivery folder; ``folder_kind`` is 'system_trx' or 'bank_trx'.

    Both come from one scan of the folder. With ``materialize`` the numbered
    lines are checkpointed once, so later actions never rescan the files.
    """
    raw = read_raw_lines(spark, folder)
    if materialize:
        raw = checkpointed(raw)
    return lines_from_raw(raw, folder_kind), feed_files_from_raw(raw, folder_kind)


def read_delivery(spark: SparkSession, system_dir: str, bank_dir: str,
                  materialize: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(ledger_lines, statement_lines, feed_files) of a delivery, one scan per side."""
    led, led_files = read_feed_folder(spark, system_dir, SYSTEM_FOLDER, materialize)
    st, st_files = read_feed_folder(spark, bank_dir, BANK_FOLDER, materialize)
    return led, st, led_files.unionByName(st_files)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _write_small_file(spark: SparkSession, path: str, text: str) -> None:
    _, fs, jpath = _hadoop(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def _read_small_file(spark: SparkSession, path: str) -> str:
    """The text of a file, or nothing when there is none."""
    jvm, fs, jpath = _hadoop(spark, path)
    if not fs.exists(jpath):
        return ""
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def csv_record(fields: list[str]) -> Column:
    """One CSV record of text columns: NULL is an empty field, empty text is "", and quotes stand only where needed."""
    def field(name: str) -> Column:
        c = F.col(name)
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(c.isNull(), "").when((c == "") | c.rlike('[,"\r\n]'), quoted).otherwise(c)

    return F.concat_ws(",", *[field(name) for name in fields])


def csv_records(df: DataFrame, file_col: str, header: list[str], order: str, file_names: list[str]) -> DataFrame:
    """The records of every file: (file_col, is_data, order, record), with one header for each name."""
    data = df.select(file_col, F.lit(True).alias("is_data"), F.col(order).alias("_order"), csv_record(header).alias("record"))
    names = df.sparkSession.createDataFrame([(n,) for n in file_names], f"`{file_col}` string").union(df.select(file_col)).distinct()
    heads = names.select(file_col, F.lit(False).alias("is_data"), F.lit(None).cast(df.schema[order].dataType).alias("_order"),
                         F.lit(",".join(header)).alias("record"))
    return heads.unionByName(data)


def _stage_csv_files(df: DataFrame, file_col: str, header: list[str], order: str, staging: str,
                     file_names: list[str]) -> dict[str, str]:
    """Write one CSV file per value of ``file_col`` below ``staging``; returns where each name lies."""
    spark = df.sparkSession
    records = csv_records(df, file_col, header, order, file_names)
    sorted_files = records.repartition(file_col).sortWithinPartitions(file_col, "is_data", "_order")
    sorted_files.select(file_col, "record").write.mode("errorifexists").partitionBy(file_col).text(staging)
    jvm, fs, jstaging = _hadoop(spark, staging)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    staged = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(jstaging, f"{file_col}=*/part-*")):
        folder = status.getPath().getParent().getName()
        staged[unescape(folder[len(file_col) + 1:])] = status.getPath().toString()
    return staged


def _move(spark: SparkSession, source: str, target: str) -> None:
    _, fs, jsource = _hadoop(spark, source)
    _, _, jtarget = _hadoop(spark, target)
    fs.mkdirs(jtarget.getParent())
    if not fs.rename(jsource, jtarget):
        raise OSError(f"cannot move {source} to {target}")


def _put_in_place(spark: SparkSession, staged: dict[str, str], out_dir: str) -> None:
    """Move staged files to their names in ``out_dir``, after moving the files written there before out of the way.

    Other files in the folder stay, unless a new file needs their name.
    """
    jvm, fs, jbase = _hadoop(spark, out_dir)
    before = set(_read_small_file(spark, f"{out_dir}/{WRITTEN}").splitlines())
    _write_small_file(spark, f"{out_dir}/{WRITTEN}", "\n".join(sorted(before | set(staged))))
    earlier = f"{out_dir}/_earlier/{uuid.uuid4().hex}"
    for name in sorted(before | set(staged)):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(jbase, name)):
            _move(spark, f"{out_dir}/{name}", f"{earlier}/{name}")
    for name, path in sorted(staged.items()):
        _move(spark, path, f"{out_dir}/{name}")
    _write_small_file(spark, f"{out_dir}/{WRITTEN}", "\n".join(sorted(staged)))


def write_csv_files(df: DataFrame, file_col: str, header: list[str], order: str, out_dir: str,
                    file_names: list[str] | None = None) -> None:
    """Write the rows of ``df`` as one CSV file per value of ``file_col``, named by that value.

    ``df`` holds the text fields named as ``header`` and the column ``order`` that its rows are
    sorted by. Names in ``file_names`` get a file even when they have no rows. The files replace
    those written to ``out_dir`` before.
    """
    base = out_dir.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex}"
    _put_in_place(df.sparkSession, _stage_csv_files(df, file_col, header, order, staging, file_names or []), base)


def write_reports(ledger_text: DataFrame, bank_text: DataFrame, bank_reports: list[str], out_dir: str) -> None:
    """Write the unmatched-ledger report and one report per bank into ``out_dir``, replacing earlier ones.

    ``ledger_text`` and ``bank_text`` come from
    :func:`tallyline.operators.reports.ledger_report_text` and
    :func:`~tallyline.operators.reports.bank_report_text`; every name in
    ``bank_reports`` gets a file, empty but for the header if nothing is
    unmatched.
    """
    from tallyline.operators.reports import BANK_REPORT_FIELDS, LEDGER_REPORT, LEDGER_REPORT_FIELDS

    base = out_dir.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex}"
    staged = _stage_csv_files(ledger_text, "report", [c for c, _ in LEDGER_REPORT_FIELDS], "report_order",
                              f"{staging}/ledger", [LEDGER_REPORT])
    staged |= _stage_csv_files(bank_text, "report", [c for c, _ in BANK_REPORT_FIELDS], "report_order",
                               f"{staging}/banks", bank_reports)
    _put_in_place(ledger_text.sparkSession, staged, base)


def read_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """Read back one written CSV file in order, as text columns named by its header."""
    rows = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").option("inferSchema", "false").csv(path)
    return rows.withColumn("_pos", F.monotonically_increasing_id()).orderBy("_pos").drop("_pos")


def read_system_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every system CSV file in ``folder`` (trxid, amount, type, transactiontime as text)."""
    return read_feed_folder(spark, folder, SYSTEM_FOLDER)[0]


def read_bank_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every bank CSV file in ``folder``, all banks in one scan (uniqueidentifier, amount, date)."""
    return read_feed_folder(spark, folder, BANK_FOLDER)[0]
