"""Large archives and tables with uneven keys are read by many tasks, without losing or repeating anything."""

import uuid
import zipfile

from pyspark.sql import functions as F

from reelhouse.sources import archives

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_one_archive_is_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "SPAN_BYTES", 4_000)
    content = {f"Photos/ü {i:03}.jpg{'.json' if i % 3 else ''}": f'{{"title": "é{i}"}}' * (i % 40) for i in range(400)}
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.mkdir("Photos")
        for i, (name, text) in enumerate(content.items()):
            z.writestr(name, text, (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2)[i % 7 % 3])
    with zipfile.ZipFile(tmp_path / "empty.zip", "w"):
        pass
    rows = archives.expand_archives(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    assert {r.member_path: r.body for r in rows} == {n: t if n.endswith(".json") else None for n, t in content.items()}
    assert len(rows) == 400 and all(r.archive == "a.zip" and r.size_bytes == len(content[r.member_path].encode()) for r in rows)
    assert len({r.task for r in rows}) > 3
