"""Landing real CSV files, with file contents made up for the tests."""

import os

import pytest

from admarts import preset
from admarts.sources import folder, storage

HEADER = ",".join(preset.IMPRESSION_COLUMNS)
LONG = "m" * 70_000


@pytest.fixture()
def inbox(tmp_root):
    files = {
        "a/impressions_1.csv": f'﻿{HEADER}\r\n2021-07-21 00:00:00,u1,1,x,3,4,"i,OS","a ""b""",,h\r\n\r\n,u1\r\n,,,,,,,{LONG},,s,extra\r\n',
        "a/impressions_2.csv": HEADER.replace("uid", "UID") + "\n,u9\n",
        "a/impressions_3.csv": "uid," + HEADER.replace("uid,", "") + "\n,u9\n",
        "b c+[1]/tags_1.csv": "uid,tag,more\nuid,tag,more\n u1 ,fclick\nu2\n \nu2,é",
        "tags_2.csv": "uid,tag",
        "tags_3.csv": "",
        "notes.csv": "uid,tag\nu1,x",
    }
    for name, text in files.items():
        path = f"{tmp_root}/in/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return f"{tmp_root}/in", f"{tmp_root}/out"


REPORT = {
    ("a/impressions_1.csv", "impressions", "ok", 3, 1),
    ("a/impressions_2.csv", "impressions", "missing_columns", 0, 0),
    ("a/impressions_3.csv", "impressions", "wrong_order", 0, 0),
    ("b c+[1]/tags_1.csv", "tags", "ok", 5, 4),
    ("tags_2.csv", "tags", "ok", 0, 0),
}


def report(df):
    return sorted((r.file_name, r.kind, r.reason, r.rows, r.uids) for r in df.collect())


def test_land_folder(spark, inbox):
    source, target = inbox
    assert report(folder.land_folder(spark, source, target)) == sorted(REPORT)
    rows = {(r.uid, r.fc_imp_chk, r.fc_time_chk, r.osName, r.model, r.site_id) for r in folder.stored_records(spark, target, "impressions").collect()}
    assert rows == {("u1", 1, None, "i,OS", 'a "b"', "h"), ("u1", None, None, None, None, None), (None, None, None, None, LONG, "s")}
    tags = sorted((r.uid, r.tag) for r in folder.stored_records(spark, target, "tags").fillna("-").collect())
    assert tags == [(" ", "-"), (" u1 ", "fclick"), ("u2", "-"), ("u2", "é"), ("uid", "tag")]


def test_later_runs_store_new_files_only(spark, inbox):
    source, target = inbox
    folder.land_folder(spark, source, target)
    with open(f"{source}/tags_3.csv", "w") as f:
        f.write("uid,tag\nu7,vlead\n")
    # Stored files are not read again, whatever they hold now.
    with open(f"{source}/tags_2.csv", "a") as f:
        f.write("\nu8,vlead\n")
    mended = REPORT | {("tags_3.csv", "tags", "ok", 1, 1)}
    for _ in range(2):
        assert report(folder.land_folder(spark, source, target)) == sorted(mended)
        assert folder.stored_records(spark, target, "tags").count() == 6
    assert folder.last_batch(spark, target) == 2


def test_a_stopped_run_leaves_nothing_and_is_made_up_for(spark, inbox, monkeypatch):
    source, target = inbox

    def stop_before_list(df, path, **kwargs):
        if "/files/" in path:
            raise RuntimeError("stopped")
        return storage.save_table(df, path, **kwargs)

    monkeypatch.setattr(folder, "save_table", stop_before_list)
    with pytest.raises(RuntimeError):
        folder.land_folder(spark, source, target)
    assert folder.stored_records(spark, target, "impressions").count() == 0
    monkeypatch.undo()
    assert report(folder.land_folder(spark, source, target)) == sorted(REPORT)
    assert folder.stored_records(spark, target, "impressions").count() == 3


def test_headers_of_files_read_in_pieces(spark, inbox, tmp_root):
    source, target = f"{tmp_root}/big", f"{tmp_root}/big-out"
    os.makedirs(source)
    for n in (1, 2):
        with open(f"{source}/tags_{n}.csv", "w") as f:
            f.write("uid,tag\n" + "".join(f"u{i % 100},vlead\n" for i in range(20_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    try:
        assert report(folder.land_folder(spark, source, target)) == [(f"tags_{n}.csv", "tags", "ok", 20_000, 100) for n in (1, 2)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
