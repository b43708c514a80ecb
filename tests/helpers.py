"""Building small source tables by hand for tests."""

from __future__ import annotations

import datetime as dt
import decimal

from boxpulse.schemas import schema_of
from boxpulse.sources import SourceSet

AS_OF = dt.datetime(2027, 1, 10, 12, 0, 0)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``name``'s declared schema; columns missing from a row are NULL."""
    schema = schema_of(name)

    def cell(field, value):
        if value is not None and field.dataType.typeName() == "decimal":
            return decimal.Decimal(str(value))
        return value
    return spark.createDataFrame([tuple(cell(f, r.get(f.name)) for f in schema.fields) for r in rows], schema)


def sources(spark, **tables) -> SourceSet:
    """A source set where the named tables hold the given rows and every other table is empty."""
    from boxpulse.schemas import ALL_TABLES
    return SourceSet.from_frames(spark, {t: table(spark, t, tables.get(t, [])) for t in ALL_TABLES})


def as_dict(df, key_cols, value_col="value") -> dict:
    return {tuple(r[c] for c in key_cols) if len(key_cols) > 1 else r[key_cols[0]]: r[value_col]
            for r in df.collect()}
