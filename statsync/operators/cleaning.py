"""Generic table cleaning: column names, string trimming, presence-checked drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statsync.functions.text import blank_to_null, utrim


def normalise_name(name: str, spaces_to_underscore: bool = False) -> str:
    """A column name trimmed and lower-cased; optionally each space becomes '_'."""
    n = name.strip().lower()
    return n.replace(" ", "_") if spaces_to_underscore else n


def normalise_columns(df: DataFrame, spaces_to_underscore: bool = False) -> DataFrame:
    """Rename every column to its normalised form; two columns that normalise to the
    same name are an error rather than a silent overwrite."""
    names = [normalise_name(c, spaces_to_underscore) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns collide after normalising names: {dupes}")
    return df.toDF(*names)


def trim_strings(df: DataFrame, empty_as_null: bool = False) -> DataFrame:
    """Trim Unicode white space from both ends of every string column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            c = utrim(F.col(f"`{f.name}`"))
            cols.append((blank_to_null(c) if empty_as_null else c).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns that must exist; a missing one is an error (Spark's ``drop``
    ignores unknown names)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are absent: {missing}")
    return df.drop(*columns)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns`` (empty text is kept)."""
    return df.dropna(subset=list(columns))
