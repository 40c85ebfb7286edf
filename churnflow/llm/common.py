"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.session import work_dir
from churnflow.storage import delete_own_path

# Characters between words: white space, or every ASCII character but a-z and 0-9 once A-Z
# are in lower case.
WHITE_SPACE = "\t\n\x0b\x0c\r "
NOT_ALPHANUMERIC = "".join(c for c in map(chr, range(128)) if not c.isalnum())
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Where each table that ``materialise`` wrote lies, for ``discard``.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run meanwhile delete their shuffle files when they end.  Spark otherwise keeps
    them until the driver collects its garbage, and operators of many steps fill the disks."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back, so later
    steps neither recompute it nor depend on the executors that made it."""
    path = work_dir(df.sparkSession, f"llm/{name}")
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[written] = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialise`` wrote, once nothing reads them any more."""
    for table in tables:
        delete_own_path(table.sparkSession, _FOLDERS.pop(table))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def spaced(text: Column) -> Column:
    """``text`` with each white-space character as a blank; empty for null."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), WHITE_SPACE[:-1], F.coalesce(text, F.lit("")))


def words_of(text: Column) -> Column:
    """The words between white space, in order; none for null."""
    return F.array_remove(F.split(spaced(text), " "), "")


def plain_words_of(text: Column) -> Column:
    """The words of a-z, 0-9 and characters beyond ASCII, with A-Z in lower case; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + NOT_ALPHANUMERIC,
                        string.ascii_lowercase + " " * len(NOT_ALPHANUMERIC))
    return F.array_remove(F.split(plain, " "), "")


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
