"""Schema checks of stored tables, file by file."""

from __future__ import annotations

import os
import tempfile

import pytest

from boxpulse.sources import SchemaMismatch, SourceSet, files
from boxpulse.sources.quality import source_scan


@pytest.fixture
def folder(spark):
    """A folder of invitations with one sound file of two rows, one of them all NULL."""
    path = os.path.join(tempfile.mkdtemp(prefix="invitations-"), "invitations 1")
    spark.sql("SELECT 1L invitation_id, 'made-up@example.com' email, 11 waitlist_id, timestamp_ntz'2027-01-01' created_at"
              " UNION ALL SELECT NULL, NULL, NULL, NULL").coalesce(1).write.mode("append").parquet(path)
    assert count(spark, path) == 2
    return path


def count(spark, folder):
    checked = files.CheckedFiles(spark, f"{os.path.dirname(folder)}/checked")
    return source_scan(SourceSet(spark, {"invitations": folder}), checked, ["invitations"]).first()["rows"]


def test_a_later_file_with_another_type_fails(spark, folder):
    spark.sql("SELECT 2L invitation_id, 'x' email, 11L waitlist_id, timestamp_ntz'2027-01-01' created_at") \
        .write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="invitations"):
        count(spark, folder)


def test_a_later_file_without_a_column_fails(spark, folder):
    spark.sql("SELECT 2L invitation_id, 11 waitlist_id, timestamp_ntz'2027-01-01' created_at") \
        .write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="missing column email"):
        count(spark, folder)


def test_a_column_missing_everywhere_fails(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "fr_history.parquet")
    spark.range(1).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column line_id"):
        SourceSet(spark, {"fr_history": path}).table("fr_history")


def test_only_new_files_are_opened(spark, folder, monkeypatch):
    opened = []
    look = files.rows_by_file
    monkeypatch.setattr(files, "rows_by_file", lambda *args: opened.append(args[2]) or look(*args))
    assert count(spark, folder) == 2 and not opened
    spark.sql("SELECT 3L invitation_id, 'y' email, 11 waitlist_id, timestamp_ntz'2027-01-01' created_at") \
        .coalesce(1).write.mode("append").parquet(folder)
    assert count(spark, folder) == 3
    assert [len(paths) for paths in opened] == [1]
    assert count(spark, folder) == 3 and len(opened) == 1


def test_values_that_mark_absent_columns_may_be_stored(spark, folder):
    """Files whose every row holds such a value, made up for the test."""
    for marks in files.ABSENT:
        spark.sql(f"SELECT {marks['bigint']} invitation_id, {marks['string']} email, {marks['int']} waitlist_id, "
                  f"{marks['timestamp_ntz']} created_at").coalesce(1).write.mode("append").parquet(folder)
    assert count(spark, folder) == 4


def test_a_table_of_one_file_is_checked_again_when_it_is_replaced(spark, tmp_path):
    checked, path = files.CheckedFiles(spark, str(tmp_path / "checked")), tmp_path / "fr_history.parquet"

    def store(rows):
        folder = tmp_path / f"stage-{rows}"
        spark.range(rows).selectExpr("id", "id line_id", "1 action", "timestamp_ntz'2027-01-01' created_at") \
            .coalesce(1).write.parquet(str(folder))
        next(folder.glob("*.parquet")).rename(path)
    for rows in (3, 5):
        store(rows)
        assert [r.rows for r in checked.check("fr_history", str(path)).collect()] == [rows]
