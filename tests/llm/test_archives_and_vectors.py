"""Archives return what was written, identically on every run; vector groups equal brute force."""

import hashlib
import os

import numpy as np
import pyarrow as pa

from spendscope.llm import vector_groups, warc


def test_round_trip(spark, tmp_path):
    long = "<p>" + "x" * 200
    rows = [(3, "http://a/1", long), (1, "http://a/ü\r\n", long), (1, None, long), (2, "u", None), (5, "u", "short"), (6, "u", "short"), (None, "u", long), (7, "u", long + "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = []
    for name in ("a", "b"):
        folder = f"file://{tmp_path}/{name}"
        warc.write_archives(pages, folder, shard_bytes=1500, file_bytes=700)
        files.append({f: hashlib.sha256((tmp_path / name / f).read_bytes()).hexdigest() for f in os.listdir(tmp_path / name) if f.endswith(".gz")})
    assert files[0] == files[1] and len(files[0]) > 1
    back = warc.read_archives(spark, folder).collect()
    got = sorted((r.id or 99, r.record_type, r.refers_to or 0, r.payload_bytes) for r in back)
    n = len(long)
    assert got == [(1, "response", 0, n), (1, "revisit", 1, n), (2, "response", 0, 0), (3, "revisit", 1, n), (5, "response", 0, 5),
                   (6, "response", 0, 5), (7, "response", 0, n + 2), (99, "revisit", 1, n)]
    assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in back if r.record_type == "response")


def test_archives_are_read_by_many_tasks(spark, tmp_path):
    pages = spark.range(400).selectExpr("id page_id", "'u' url", "repeat(sha2(string(id), 256), 20) html")
    files = warc.write_archives(pages, f"file://{tmp_path}/many", shard_bytes=100_000, file_bytes=20_000)
    names = [r.name for r in files.collect()]
    assert len({n.split("-")[1] for n in names}) > 2 and any(n.endswith("-0001.warc.gz") for n in names)
    back = warc.read_archives(spark, f"file://{tmp_path}/many", with_payload=False)
    assert back.count() == 400 and back.selectExpr("spark_partition_id() p").distinct().count() > len(names) // 2


def test_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"file://{tmp_path}/none")
    assert warc.read_archives(spark, f"file://{tmp_path}/none").count() == 0


def test_vector_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "CELL_ROWS", 40)
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 8))
    x = np.concatenate([base, base[:40] + rng.normal(size=(40, 8)) * 0.12, base[:40] + rng.normal(size=(40, 8)) * 0.12, base[:10], base[:10] * 3])
    rows = [(i, v.tolist(), int(i % 60 % 3)) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None, 1.0] * 4, 1), (904, base[0].tolist(), None), (905, [], 1)]
    got = {r.vec_id: r for r in vector_groups.similar_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.where(near, group[None, :], len(x)).min(1)
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, group[i], group[i] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)


def test_visitors_of_a_cell_are_compared_with_its_own_vectors_only():
    # Made-up vectors: two visitors are equal to one another, and one own vector is near a third visitor.
    units = [np.array(v, np.float64).tobytes() for v in ([1, 0], [0, 1], [0, 1], [1, 0])]
    table = pa.table({"vec": [5, 6, 7, 3], "n": [1, 1, 1, 4], "unit": units, "home": [True, False, False, False]})
    assert sorted(vector_groups._compare(table, 0.98).to_pylist(), key=str) == [{"a": 5, "b": 3, "links": 4}]
