"""Landing only changed files; the small CSV lake is made up for the test."""

import os

import pytest

from tidyzone.plans import landing


def write(path, text, age):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (1_600_000_000 + age, 1_600_000_000 + age))


def table(spark, root, name):
    return sorted(tuple(r) for r in spark.read.parquet(f"{root}/{name}").select("a", "b").collect())


def run(spark, root):
    found = landing.land_new_files(spark, f"{root}/lake", f"{root}/raw", f"{root}/state")
    return {r["table_name"]: (r["files_read"], r["row_count"]) for r in found.collect()}


def test_new_replaced_and_removed_files(spark, tmp_path):
    lake, raw = tmp_path / "lake", tmp_path / "raw"
    write(lake / "x/venta.1.csv", "a;b\n1;2\n", 1)
    write(lake / "odd [name] {1}/venta.2.csv", "b;a\n4;3\n4;3\n", 1)
    write(lake / "cliente.csv", "a,b\n5,6\n", 1)
    assert run(spark, tmp_path) == {"venta": (2, 3), "cliente": (1, 1)}
    assert run(spark, tmp_path) == {"venta": (0, 3), "cliente": (0, 1)}
    write(lake / "venta.3.csv", "a|b\n7|8\n", 2)
    write(lake / "cliente.csv", "a,b\n5,7\n", 2)  # same size, written later
    assert run(spark, tmp_path) == {"venta": (1, 4), "cliente": (1, 1)}
    assert table(spark, raw, "venta") == [("1", "2"), ("3", "4"), ("3", "4"), ("7", "8")]
    assert table(spark, raw, "cliente") == [("5", "7")]
    (lake / "x/venta.1.csv").unlink()
    (lake / "cliente.csv").unlink()
    assert run(spark, tmp_path) == {"venta": (0, 3), "cliente": (0, 0)}
    assert table(spark, raw, "venta") == [("3", "4"), ("3", "4"), ("7", "8")]
    assert run(spark, tmp_path) == {"venta": (0, 3), "cliente": (0, 0)}


@pytest.mark.parametrize("step", [1, 2, 3])
def test_a_stopped_run_can_be_repeated(spark, tmp_path, monkeypatch, step):
    write(tmp_path / "lake/venta.1.csv", "a;b\n1;2\n", 1)
    run(spark, tmp_path)
    write(tmp_path / "lake/venta.2.csv", "a;b\n3;4\n", 1)
    append, calls = landing._append, []

    def stops(*arguments):
        calls.append(arguments)
        if len(calls) == step:
            raise KeyboardInterrupt
        append(*arguments)

    monkeypatch.setattr(landing, "_append", stops)
    with pytest.raises(KeyboardInterrupt):
        run(spark, tmp_path)
    monkeypatch.setattr(landing, "_append", append)
    assert run(spark, tmp_path) == {"venta": (1, 2)}
    assert table(spark, tmp_path / "raw", "venta") == [("1", "2"), ("3", "4")]
