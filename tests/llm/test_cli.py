"""End-to-end test of the corpus CLI commands, from HTML pages to token files."""

from __future__ import annotations

from pitwall.llm.cli import main
from pitwall.llm.token_files import read_token_files
from tests.llm.corpus import write_corpus
from tests.support import assert_rows_equal


def test_archive_extract_licenses_and_tokenize_end_to_end(spark, tmp_path):
    text = "Released under the MIT License."
    page = (7, f"<nav>Menu</nav><article><p>{text}</article>", "http://example.org/")
    data_dir = write_corpus(tmp_path, pages=[page], documents=[(7, text)])
    main(["archive", f"{data_dir}/pages.parquet", f"{data_dir}/warc"])
    main(["extract", f"{data_dir}/warc", f"{data_dir}/texts"])
    main(["licenses", data_dir, f"{data_dir}/licenses"])
    main(
        [
            "tokenize",
            f"{data_dir}/documents.parquet",
            f"{data_dir}/tokens",
            "--end-id",
            "50256",
        ]
    )

    assert_rows_equal(
        spark.read.parquet(f"{data_dir}/texts"), [(7, page[2], text, len(text))]
    )
    assert_rows_equal(
        spark.read.parquet(f"{data_dir}/licenses").select("labels"), [("mit",)]
    )
    token_bytes = read_token_files(spark, f"{data_dir}/tokens").first().ids
    assert int.from_bytes(token_bytes[-4:], "little") == 50_256
