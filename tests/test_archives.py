"""Archive routing and landing rules, and a round trip through real ZIP files."""

import csv
import datetime
import io
import os
import zipfile

import pytest

from h2olake.operators.feeds import LINK_COLUMNS, RESULT_COLUMNS, SAMPLE_COLUMNS
from h2olake.plans import refresh


def members(spark, rows):
    return spark.createDataFrame(
        [(y, p, 1, datetime.datetime(2020, 1, 1)) for y, p in rows],
        "archive_year string, member_path string, size_bytes long, modified_at timestamp",
    )


# Made-up feed files, with quotes, commas, line breaks, spaces and empty fields.
FEED_FILES = {
    "com_udi_2020.txt": (LINK_COLUMNS, [["33001", " Évreux ", "-", "33000001", "N", "2020-01-01"]]),
    "plv_2020.txt": (SAMPLE_COLUMNS, [["33", 'said "ok", then\nleft'] + ["x"] * 14, ["34", ""] + ["y"] * 14]),
    "resultats_2020.txt": (RESULT_COLUMNS, [["33"] + ["1,5"] * 16] * 2),
}


def write_archive(folder, year, files):
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(os.path.join(folder, f"dis_{year}.zip"), "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in files.items():
            if not isinstance(body, str):
                text = io.StringIO()
                csv.writer(text, lineterminator="\n").writerows([body[0], *body[1]])
                body = text.getvalue()
            z.writestr(name, body)
    return str(year), os.path.join(folder, f"dis_{year}.zip")


def input_folder(spark, folder, archives_written):
    path = f"{folder}/archive_manifest.parquet"
    spark.createDataFrame([*archives_written, ("2018", None)], "year string, url string").write.mode("overwrite").parquet(path)
    return str(folder)


def test_archives_become_bronze_tables(spark, tmp_path):
    files = {f"d/{name}": body for name, body in FEED_FILES.items()} | {"LisezMoi.txt": "notes", "notice.pdf": "%PDF"}
    written = [write_archive(tmp_path, 2020, files), write_archive(tmp_path, 2021, {"plv_2020.txt": "ignored: 2020 came first"})]
    data = input_folder(spark, tmp_path, written)
    got = {tuple(r) for r in refresh.archives_to_bronze_job(spark, data).collect()}
    assert got == {
        ("bronze_com", "com_udi_2020.txt", 1, 6, 33), ("bronze_plv", "plv_2020.txt", 2, 31, 52), ("bronze_result", "resultats_2020.txt", 2, 34, 100)}
    samples = {r.cddept: r.cdreseau for r in spark.table("bronze.bronze_plv").collect()}
    assert samples == {"33": 'said "ok", then\nleft', "34": None}

    before = {name: spark.table(f"bronze.{name}").inputFiles() for name in refresh.BRONZE_TABLES.values()}
    assert {tuple(r) for r in refresh.archives_to_bronze_job(spark, data).collect()} == got
    assert {name: spark.table(f"bronze.{name}").inputFiles() for name in before} == before

    more = write_archive(tmp_path, 2022, {"plv_2022.txt": (SAMPLE_COLUMNS, [["35"] * 16])})
    added = {tuple(r) for r in refresh.archives_to_bronze_job(spark, input_folder(spark, tmp_path, [*written, more])).collect()} - got
    assert added == {("bronze_plv", "plv_2022.txt", 1, 16, 32)}


@pytest.mark.parametrize("header", [SAMPLE_COLUMNS[:-1], [*SAMPLE_COLUMNS[1::-1], *SAMPLE_COLUMNS[2:]], [*SAMPLE_COLUMNS, "more"]])
def test_archive_file_with_another_header_is_rejected_by_name(spark, tmp_path, header):
    files = {**FEED_FILES, "plv_bad.txt": (header, [["33"] * len(header)])}
    with pytest.raises(Exception, match="plv_bad.txt"):
        refresh.archives_to_bronze_job(spark, input_folder(spark, tmp_path, [write_archive(tmp_path, 2020, files)]))
