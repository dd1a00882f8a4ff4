"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
# Added to every table to catch name collisions with the columns the operators create.
CLASHING_COLUMNS = (
    "row prediction lang_pred score size taken times offset weight fingerprint component_id digest "
    "seed words position contaminated spans candidates measures kept n_words labels base scan "
    "start tie n_chars content payload original count"
).split()

_SYLLABLES = {
    "north": "sk ja vik orm hel dur str and by ik".split(),
    "south": "la mo rí ta ño que si ba ue de".split(),
    "east": "ко ло ми за ре ту ня бы ск ов".split(),
}
LANGUAGES = tuple(_SYLLABLES)


def generate_text(seed: int, num_words: int = 60, language: str = "north") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = Random(seed)
    syllables = _SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "12 + 34 = 46",
    "nul\x00byte and\x1cseparators\x85here\xa0too ",
    "ÉCOLE İstanbul Straße 😀 漢字かな",
    "a" * 20_000,
    "same line\n" * 50,
    generate_text(1, 200_000),
]
# Includes a null ID, a duplicate row and an ID shared by two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(2)),
    (-(2**63), generate_text(3)),
    (100, generate_text(4)),
    (100, generate_text(4)),
    (101, generate_text(5)),
    (101, generate_text(6)),
]


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of leading column values; other schema columns are null."""
    schema = SCHEMAS[table_name]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in CLASHING_COLUMNS:
        table = table.append_column(
            column, pa.array(["other"] * len(rows), pa.string())
        )
    return table


def make_df(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame with :func:`make_arrow_table`, coalesced to two partitions."""
    return spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(2)


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all three tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: Path | str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))
