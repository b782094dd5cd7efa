"""CSV and JSON-array readers keep values and source order exactly (made-up rows, files written by the test)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from crumbline.sources.json_arrays import read_json_arrays
from crumbline.sources.menu_csv import read_menu_csv


def _q(v):
    return "" if v is None else '"' + v.replace('"', '""') + '"'


MENU = [
    ("1", "Pão de Queijo un.", "500"),
    ("2", ' a;b "q"\tc ', ""),
    (None, "linha1\nlinha2", None),
    ("4", "", "100"),
    ("5", "Último", "7"),
]


def test_menu_csv_round_trip_over_files(spark):
    folder = tempfile.mkdtemp(prefix="menu-csv-")
    chunks = [MENU[:2], MENU[2:4], MENU[4:]]
    for i, chunk in enumerate(chunks):
        with open(os.path.join(folder, f"part-{i:03d}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write("ITEM_ID;ITEM_NOME;ITEM_PRECO_CENTS\n")
            for row in chunk:
                f.write(";".join(_q(v) for v in row) + "\n")
    got = [(r.src_pos, r.item_id, r.item_nome, r.item_preco_cents) for r in read_menu_csv(spark, folder).orderBy("src_pos").collect()]
    assert got == [(i + 1, *row) for i, row in enumerate(MENU)]


RECORDS = [
    {"id": 1, "nome": "Beatriz", "deletado": "false", "dt_delete": None},
    {"id": None, "nome": " tab\t\"quoted\" ", "deletado": "1", "dt_delete": "2023-08-30T17:45:00.000Z"},
    {"id": 3, "nome": "Conceição \\ barra", "deletado": None, "dt_delete": ""},
]


def test_json_array_round_trip_over_documents(spark):
    folder = tempfile.mkdtemp(prefix="json-docs-")
    for i, chunk in enumerate([RECORDS[:2], RECORDS[2:]]):
        with open(os.path.join(folder, f"doc-{i:03d}.json"), "w", encoding="utf-8") as f:
            json.dump(chunk, f, ensure_ascii=False, indent=2)
    got = [r.asDict() for r in read_json_arrays(spark, folder).orderBy("src_pos").collect()]
    assert got == [{"src_pos": i + 1, **rec} for i, rec in enumerate(RECORDS)]


def test_json_document_that_is_not_an_array_fails(spark):
    folder = tempfile.mkdtemp(prefix="json-bad-")
    with open(os.path.join(folder, "doc.json"), "w", encoding="utf-8") as f:
        json.dump({"id": 1, "nome": "x"}, f)
    with pytest.raises(Exception):
        read_json_arrays(spark, folder).collect()


@pytest.mark.parametrize("text", ['[{"id": 1}] [{"id": 2}]', '[{"id": 1}], [{"id": 2}]', '[{"id": 1}] junk', '[{"id": 1}]] junk', '[{"id": 1}]} junk', '[{"id": 1}], "x": []', "null", ""])
def test_json_document_with_more_or_less_than_one_array_fails(spark, tmp_path, text):
    (tmp_path / "doc.json").write_text(text)
    with pytest.raises(Exception):
        read_json_arrays(spark, str(tmp_path)).collect()


def test_menu_files_with_another_header_order_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text('ITEM_ID;ITEM_NOME;ITEM_PRECO_CENTS\n"1";"Bolo";"100"\n')
    (tmp_path / "b.csv").write_text('ITEM_NOME;ITEM_ID;ITEM_PRECO_CENTS\n"Torta";"2";"200"\n')
    with pytest.raises(Exception):
        read_menu_csv(spark, str(tmp_path)).collect()


def test_files_are_ordered_by_number():
    from crumbline.operators.ids import file_number

    assert sorted(["part-100000-a.parquet", "part-99999-b.parquet"], key=file_number) == ["part-99999-b.parquet", "part-100000-a.parquet"]


def test_land_payloads_from_file_urls(spark):
    from crumbline.sources.http_landing import land_payloads

    folder = tempfile.mkdtemp(prefix="payloads-")
    urls = []
    for i, body in enumerate(["<html>um</html>", "[{\"id\": 1}]", "çãé"]):
        path = os.path.join(folder, f"doc{i}.txt")
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
        urls.append((i, "file://" + path))
    df = spark.createDataFrame(urls, "doc long, url string")
    landed = land_payloads(spark, df, os.path.join(folder, "landed"), keys=["doc"])
    got = {r.doc: r.body for r in landed.collect()}
    assert got == {0: "<html>um</html>", 1: "[{\"id\": 1}]", 2: "çãé"}


def test_missing_payload_fails_the_landing(spark):
    from crumbline.sources.http_landing import land_payloads

    folder = tempfile.mkdtemp(prefix="payloads-")
    df = spark.createDataFrame([(0, "file://" + os.path.join(folder, "absent.txt"))], "doc long, url string")
    with pytest.raises(Exception):
        land_payloads(spark, df, os.path.join(folder, "landed"), keys=["doc"])
