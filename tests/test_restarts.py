"""Loads that stop midway and run again, and episodes that span days; all rows are made up."""

import random
from datetime import datetime, timedelta

import pytest

from tableprep.plans import book_release, grade_folder
from tableprep.plans.links import overload_episodes
from tableprep.sources.readers import read_named_table
from tests.conftest import tables


def stop_before(monkeypatch, module, part):
    """Makes the module's write to a folder with this in its path fail."""
    write = module.write_parquet

    def stopping(df, path, **options):
        if part in path:
            raise KeyboardInterrupt
        write(df, path, **options)

    monkeypatch.setattr(module, "write_parquet", stopping)


def test_grade_folder_load_can_stop_and_run_again(spark, scratch, monkeypatch):
    folder, target = f"{scratch}/drop", f"{scratch}/table"
    spark.createDataFrame([("Ada Made-Up", "7 8"), (" Bo ", None)], grade_folder.SHEET).write.json(f"{folder}/a")
    with monkeypatch.context() as patch:
        stop_before(patch, grade_folder, "/log/")
        with pytest.raises(KeyboardInterrupt):
            grade_folder.load_grade_folder(spark, folder, target)
    assert grade_folder.loaded_sheets(spark, target).count() == 0
    grade_folder.load_grade_folder(spark, folder, target)
    spark.createDataFrame([(None, None)], grade_folder.SHEET).write.parquet(f"{folder}/b")
    grade_folder.load_grade_folder(spark, folder, target)
    assert grade_folder.load_grade_folder(spark, folder, target) == 0
    rows = {tuple(r) for r in grade_folder.loaded_sheets(spark, target).collect()}
    assert rows == {("Ada Made-Up", "7 8", "json"), (" Bo ", None, "json"), (None, None, "parquet")}


def test_stopped_release_leaves_the_one_before(spark, scratch, monkeypatch):
    raw = read_named_table(spark, tables("odd"), "book_catalog")
    first = book_release.publish_catalog(spark, raw.limit(50), scratch)
    before = book_release.published(spark, scratch, "books").count()
    with monkeypatch.context() as patch:
        stop_before(patch, book_release, "/subjects")
        with pytest.raises(KeyboardInterrupt):
            book_release.publish_catalog(spark, raw, scratch)
    assert book_release.published(spark, scratch, "books").count() == before
    assert book_release.publish_catalog(spark, raw, scratch) != first
    books, subjects = (book_release.published(spark, scratch, t) for t in ("books", "subjects"))
    assert books.count() > before
    assert {r[0] for r in subjects.select("subject_id").collect()} == {r[0] for r in books.select("subject_id").collect()}


def test_overload_episodes_span_days(spark):
    """Against a plain loop over each source's moments, hours to days apart."""
    chance = random.Random(5)
    pings, want = [], []
    for source in "abcdef":
        time, moments = datetime(2024, 1, 1), []
        for _ in range(60):
            time += timedelta(hours=chance.choice([1, 5, 30]))
            moments.append((time, chance.choice([20, 100, 101, 150, 180, 200])))
        pings += [(source, "z", ping - less, 0, time) for time, ping in moments for less in (0, 10)]
        episode = None
        for time, ping in moments:
            if ping > 100 and episode is None:
                episode = [source, time, time, None, 1, ping]
                want.append(episode)
            elif ping > 100:
                episode[2], episode[4], episode[5] = time, episode[4] + 1, max(episode[5], ping)
            elif episode is not None:
                episode[3], episode = time, None
    chance.shuffle(pings)
    df = spark.createDataFrame(pings, "source string, destination string, ping int, errors int, probe_time timestamp_ntz")
    assert sorted(map(tuple, overload_episodes(df).collect()), key=str) == sorted(map(tuple, want), key=str)
