"""Landing sources: where a feed's daily files come from.

Loaders ask a landing source for one day's file, for a range of days, or for which
days have a file. Three layouts are supported:

* :class:`FolderLanding` - dated folders ``<root>/<feed folder>/<yyyy-mm-dd>/<file>``,
  read with the feed's declared schema. Only the requested folders are listed.
* :class:`TableLanding` - files already landed into one typed table with a
  ``file_date`` column (one "file" per distinct ``file_date``). Day filters are
  pushed down to the Parquet scan.
* :class:`LinesLanding` - files kept as lines of text in one table. Files with a wrong
  header are refused, and lines that can't be loaded are told apart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from daymark.feeds import HAS_PRICE, PRODUCT_PRICE, PRODUCTS, Feed
from daymark.functions.columns import as_date, date_lit
from daymark.sources.files import folder_date, read_typed
from daymark.sources.raw_lines import HeaderMismatch, check_headers, clean_line, file_date_of, judged_lines


class MissingLandingFile(FileNotFoundError):
    """The landing file for a requested day does not exist."""


def _file_columns(feed: Feed, df: DataFrame) -> list[str]:
    cols = list(feed.columns)
    if feed is PRODUCTS and PRODUCT_PRICE.name in df.columns:
        cols.append(PRODUCT_PRICE.name)
    return cols


def files_in(spark: SparkSession, folders: list[str]) -> list[str]:
    """The files that lie in the folders; their contents are not read."""
    return [r[0] for r in spark.read.format("binaryFile").load(folders).select("path").collect()]


def column_names(spark: SparkSession, files: list[str], file_format: str) -> dict[str, list[str]]:
    """The columns that each file has, from its first line or its footer."""

    def names(file: str) -> list[str]:
        if file_format != "csv":
            return spark.read.format(file_format).load(file).columns
        line = spark.read.text(file).select(clean_line("value")).first()
        return line[0].split(",") if line else []

    with ThreadPoolExecutor(16) as pool:
        return dict(zip(files, pool.map(names, files), strict=True))


def with_file_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("file_date", folder_date(F.col("_metadata.file_path")))


def read_product_files(spark: SparkSession, columns: dict[str, list[str]], file_format: str) -> DataFrame:
    """Product files with ``file_date``, given their column names.

    Prices are read where files have them. When only some do, ``has_price`` tells the rows apart.
    """
    priced = [file for file, names in columns.items() if PRODUCT_PRICE.name in names]
    plain = [file for file in columns if file not in set(priced)]
    with_price = StructType([*PRODUCTS.schema.fields, PRODUCT_PRICE])
    found = [
        with_file_date(read_typed(spark, files, schema, True, file_format))
        for files, schema in ((plain, PRODUCTS.schema), (priced, with_price)) if files]
    if len(found) == 1:
        return found[0]
    known = F.lit(False), F.lit(True)
    without, having = (rows.withColumn(HAS_PRICE, flag) for rows, flag in zip(found, known, strict=True))
    return having.unionByName(without, allowMissingColumns=True)


@dataclass
class TableLanding:
    """A feed whose files sit in one typed table, one file per ``file_date``."""

    spark: SparkSession
    feed: Feed
    path: str

    def frame(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def path_for(self, day) -> str:
        return f"{self.path}[file_date={as_date(day).isoformat()}]"

    def present_days(self, start=None, end=None) -> list[dt.date]:
        df = self.frame()
        if start is not None:
            df = df.where(F.col("file_date") >= date_lit(start))
        if end is not None:
            df = df.where(F.col("file_date") <= date_lit(end))
        return sorted(r[0] for r in df.select("file_date").distinct().collect() if r[0] is not None)

    def bounds(self) -> tuple[dt.date, dt.date]:
        row = self.frame().agg(F.min("file_date"), F.max("file_date")).first()
        return row[0], row[1]

    def day(self, day) -> DataFrame:
        """The rows of the file for ``day``, with ``file_date``; raises when there is none."""
        df = self.frame().where(F.col("file_date") == date_lit(day))
        if not df.select("file_date").limit(1).collect():
            raise MissingLandingFile(f"landing file not found: {self.path_for(day)}")
        return df.select(*_file_columns(self.feed, df), "file_date")

    def days(self, days: Sequence) -> DataFrame:
        """The rows of every file among ``days``, with ``file_date``."""
        df = self.frame()
        ds = sorted({as_date(d) for d in days})
        df = df.where(F.col("file_date").isin([date_lit(d) for d in ds])) if ds else df.where(F.lit(False))
        return df.select(*_file_columns(self.feed, df), "file_date")


@dataclass
class FolderLanding:
    """Dated landing folders read as CSV (or another format) with the declared schema.

    ``day_folder`` names a day's folder; ``"{day}"`` gives ``2024-03-01`` and
    ``"file_date={day}"`` the layout a partitioned Spark write produces.
    """

    spark: SparkSession
    feed: Feed
    root: str
    file_format: str = "csv"
    header: bool = True
    check_header: bool = False
    day_folder: str = "{day}"

    def folder_for(self, day) -> str:
        name = self.day_folder.format(day=as_date(day).isoformat())
        return f"{self.root.rstrip('/')}/{self.feed.folder}/{name}"

    def path_for(self, day) -> str:
        return f"{self.folder_for(day)}/{self.feed.file_name}"

    def _require_headers(self, columns: dict[str, list[str]]) -> None:
        """Fails where a header doesn't name the declared columns; product files may add the price."""
        allowed = [self.feed.columns, [*self.feed.columns, PRODUCT_PRICE.name]][:2 if self.feed is PRODUCTS else 1]
        wrong = sorted(file for file, names in columns.items() if names not in allowed)
        if wrong:
            raise HeaderMismatch("header does not match declared columns: " + ", ".join(wrong))

    def _read(self, folders: list[str]) -> DataFrame:
        by_name = self.header and self.feed is PRODUCTS
        check = self.header and self.check_header and self.file_format == "csv"
        columns = column_names(self.spark, files_in(self.spark, folders), self.file_format) if by_name or check else {}
        if check:
            self._require_headers(columns)
        if by_name and columns:
            return read_product_files(self.spark, columns, self.file_format)
        return with_file_date(read_typed(self.spark, folders, self.feed.schema, self.header, self.file_format))

    def present_days(self, start=None, end=None) -> list[dt.date]:
        """Days in ``[start, end]`` with a landing folder, from one listing of the feed folder.

        Only file paths are listed (the binary-file source skips contents that are not
        selected), so the cost is one metadata pass, not one job per day.
        """
        try:
            paths = self.spark.read.format("binaryFile").load(f"{self.root.rstrip('/')}/{self.feed.folder}/*/")
        except AnalysisException:
            return []
        day = F.to_date(F.regexp_extract(F.col("path"), r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1))
        found = paths.select(day.alias("d")).where(F.col("d").isNotNull())
        if start is not None:
            found = found.where(F.col("d") >= date_lit(start))
        if end is not None:
            found = found.where(F.col("d") <= date_lit(end))
        return sorted(r[0] for r in found.distinct().collect())

    def bounds(self) -> tuple[dt.date, dt.date]:
        days = self.present_days()
        if not days:
            raise MissingLandingFile(f"no landing files under {self.root}/{self.feed.folder}")
        return days[0], days[-1]

    def day(self, day) -> DataFrame:
        try:
            return self._read([self.folder_for(day)])
        except AnalysisException as exc:
            raise MissingLandingFile(f"landing file not found: {self.path_for(day)}") from exc

    def days(self, days: Sequence) -> DataFrame:
        paths = [self.folder_for(d) for d in sorted({as_date(x) for x in days})]
        if not paths:
            return self.spark.createDataFrame([], self.feed.schema).withColumn("file_date", F.lit(None).cast("date"))
        return self._read(paths)


@dataclass
class LinesLanding:
    """A feed whose files are kept as rows of ``file_path``, ``line_no`` and ``line``."""

    spark: SparkSession
    feed: Feed
    lines: DataFrame

    def path_for(self, day) -> str:
        return f"raw/{self.feed.folder}/{as_date(day).isoformat()}/"

    def present_days(self) -> list[dt.date]:
        """Days with a file, accepted or not."""
        mine = self.lines.where(F.col("file_path").startswith(f"raw/{self.feed.folder}/"))
        return sorted(r[0] for r in mine.select(file_date_of()).distinct().collect() if r[0] is not None)

    def headers(self, day) -> list[Row]:
        """The day's files with ``header_ok`` and ``data_lines``, as :func:`check_headers` reports them."""
        return check_headers(self.lines.where(F.col("file_path").startswith(self.path_for(day)))).collect()

    def judged(self, day) -> DataFrame:
        """Typed rows of the day's accepted files, with ``reason`` where one can't be loaded."""
        accepted = [file.file_path for file in self.headers(day) if file.header_ok]
        if not accepted:
            raise MissingLandingFile(f"no landing file with the declared header: {self.path_for(day)}")
        return judged_lines(self.lines.where(F.col("file_path").isin(accepted)), self.feed)

    def day(self, day) -> DataFrame:
        """The rows to load from the day's accepted files, with ``file_date``; raises when there is none."""
        return self.judged(day).where("reason is null").select(*self.feed.columns, "file_date")
