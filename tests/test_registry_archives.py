"""Registry archives against a plain reading of their members, and the history that they continue."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile

import pytest

from aerolake.operators import registry as ops
from aerolake.plans import registry as plans
from aerolake.sources import registry_archives, releases


def member(archive: zipfile.ZipFile, name: str, key: str) -> dict[str, dict]:
    if name not in archive.namelist():
        return {}
    lines = csv.DictReader(io.StringIO(archive.read(name).decode("utf-8-sig")))
    rows = [{title: (value or "").strip() or None for title, value in line.items()} for line in lines]
    return {row[key]: row for row in rows if row[key]}


def expected(archives: list) -> list[tuple]:
    found = []
    for path, content in archives:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            if archive.testzip() or "MASTER.txt" not in archive.namelist():
                continue
        except zipfile.BadZipFile:
            continue
        aircraft, engines = member(archive, "AIRCRAFT.txt", "code"), member(archive, "ENGINE.txt", "code")
        for row in member(archive, "MASTER.txt", "registration_number").values():
            model, engine = aircraft.get(row["aircraft_code"]), engines.get(row["engine_code"])
            certified = row["classification"] or row["operations"]
            found.append((
                dt.date.fromisoformat(path[-14:-4]), row["registration_number"], row["transponder_code_hex"],
                row["transponder_code"], row["unique_regulatory_id"], row["serial_number"], row["aircraft_type"],
                row["engine_type"], tuple(row[c] for c in registry_archives.REGISTRANT),
                model and tuple(model[c] for c in registry_archives.AIRCRAFT_COLUMNS),
                engine and tuple(engine[c] for c in registry_archives.ENGINE_COLUMNS),
                (row["classification"], list(row["operations"] or "")) if certified else None))
    return sorted(found, key=repr)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_snapshots_of_the_archives(spark, folder, request):
    root = request.getfixturevalue(folder)
    archives = spark.read.parquet(f"{root}/registry_archives.parquet").select("path", "content").collect()
    found = plans.registry_snapshot_zips(spark, root)
    assert found.columns == plans.read_snapshots(spark, root).columns
    assert sorted((tuple(tuple(v) if hasattr(v, "asDict") else v for v in row) for row in found.collect()),
                  key=repr) == expected(archives)


def packed(**members: str) -> bytearray:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(f"{name}.txt", "﻿" + text.replace("\n", "\r\n"))
    return bytearray(file.getvalue())


def test_archives_without_rows_are_listed_and_others_read(spark, tmp_path):
    # Made up for this test: one good archive among ones that are damaged, incomplete or undated.
    good = packed(MASTER='serial_number,registration_number,operations\n 01 , N1 ,1 N\n02,N1,\n"a ""b"", c",N2\n,,\n',
                  AIRCRAFT="code,manufacturer\n1,ACME\n")
    damaged = bytearray(packed(MASTER="registration_number\n" + "".join(f"N{i}\n" for i in range(5000))))
    damaged[300:400] = bytes(100)
    files = {"r_2026-03-01.zip": good, "r_2026-03-02.zip": good[:-30], "r_2026-03-03.zip": damaged,
             "r_2026-03-04.zip": packed(AIRCRAFT="code\n1\n"), "r_2026-02-31.zip": good, "latest.zip": good}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    archives = registry_archives.read_archives(spark, str(tmp_path))
    rows = registry_archives.registry_snapshots(archives).collect()
    assert sorted((r.download_date, r.registration_number, r.serial_number, r.aircraft, r.certification) for r in rows) == [
        (dt.date(2026, 3, 1), "N1", "02", None, None), (dt.date(2026, 3, 1), "N2", 'a "b", c', None, None)]
    assert {r.path.rsplit("/", 1)[1]: r.reason for r in registry_archives.archive_rejects(archives).collect()} == {
        "r_2026-03-02.zip": "damaged", "r_2026-03-03.zip": "damaged", "r_2026-03-04.zip": "no_master",
        "r_2026-02-31.zip": "undated", "latest.zip": "undated"}


def test_archive_release_continues_the_history_once(spark, small, tmp_path):
    history = plans.read_history(spark, small)
    written = plans.publish_archive_release(spark, small, str(tmp_path / "release"))
    merged = plans.registry_archive_release(spark, small)
    back = releases.read_text_csv(spark, written["history"], merged.columns)
    assert back.exceptAll(merged).isEmpty() and merged.exceptAll(back).isEmpty()
    assert merged.count() > history.count() and history.exceptAll(merged).isEmpty()
    fresh = ops.with_fingerprint(merged.exceptAll(history)).select("fingerprint")
    assert fresh.distinct().count() == fresh.count()
    # Each version has the date of its earliest row, and a second run finds nothing new.
    archives = spark.read.parquet(f"{small}/registry_archives.parquet").select("path", "content")
    rows = ops.align(ops.flatten(registry_archives.registry_snapshots(archives)), history.columns)
    assert ops.merge_history(merged, rows).count() == merged.count()
    first = {r.fingerprint: r.first for r in ops.with_fingerprint(rows).groupBy("fingerprint").agg(
        {"download_date": "min"}).withColumnRenamed("min(download_date)", "first").collect()}
    assert all(first[r.fingerprint] == r.download_date for r in ops.with_fingerprint(merged.exceptAll(history)).collect())
    assert written["date_regressions"] > 0      # the earlier history has some
    assert spark.read.parquet(written["rejects"]).count() > 0


def test_date_order_is_checked_within_and_between_files(spark, tmp_path):
    files = [["2026-01-01", "2026-01-05", "2026-01-02"], ["2026-01-01", "2026-01-01"], ["2026-01-03"], ["2026-01-02"]]
    for number, dates in enumerate(files):
        (tmp_path / f"part-{number}.csv").write_text("download_date\n" + "\n".join(dates) + "\n")
    found = ops.date_regressions(releases.read_csv_parts(spark, str(tmp_path), ["download_date"]))
    assert sorted(map(tuple, found.collect())) == [
        (2, "2026-01-05", "2026-01-02"), (3, "2026-01-02", "2026-01-01"), (6, "2026-01-03", "2026-01-02")]
