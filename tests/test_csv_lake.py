"""Small CSV lakes, made up for these tests."""

import pytest

from tidyzone.sources import csv_lake


def write(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_folder_names_with_spaces_and_signs(spark, tmp_path):
    write(tmp_path, "con espacio+100%/cliente.csv", "a;b\n1;2\n")
    assert csv_lake.read_csv_tables(spark, str(tmp_path))["cliente"].collect() == [("1", "2")]


def test_reordered_headers_keep_their_columns(spark, tmp_path):
    write(tmp_path, "venta.1.csv", "a;b\n1;2\n")
    write(tmp_path, "venta.2.csv", "b;a\n4;3\n")
    table = csv_lake.read_csv_tables(spark, str(tmp_path))["venta"]
    assert sorted(table.select("a", "b").collect()) == [("1", "2"), ("3", "4")]


def test_empty_file_is_listed_and_named_when_read(spark, tmp_path):
    write(tmp_path, "venta.csv", "a;b\n1;2\n")
    write(tmp_path, "vacia.csv", "")
    listed = {r["table_name"] for r in csv_lake.discover_files(spark, str(tmp_path)).collect()}
    assert listed == {"venta", "vacia"}
    with pytest.raises(ValueError, match="vacia.csv"):
        csv_lake.read_csv_tables(spark, str(tmp_path))
