"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.llm.corpus import MAX_DOC_ID

Rows = list[tuple[int | None, str | None]]

# Column names the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "row key rank size content block node group bucket number host page label spans bits kept "
    "score length offset sequence_id digest _lane count"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü zé".split()


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, blank and very long texts, ties, duplicates and a reused ID."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\v\f\r"),
        (None, prose(1)),
        (None, prose(2)),
        (None, None),
        (1004, prose(1)),
        (1005, prose(3)),
        (1005, prose(3)),
        (1005, prose(4)),
        (1006, prose(3)),
        (-7, "One"),
        (2**62, "one"),
        (1007, "日本語　のテキスト 😀 \x00 İstanbul ǅ"),
        (1008, prose(5, 40_000)),
        (1009, "a" * 70_000),
        (1010, "7" * 70_000),
        (1011, "na " * 5_000),
    ]


def make_docs_df(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text`, a null `source` and the `CLASHING_COLUMNS`."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extras = {"source": lit(None).cast("string")} | dict.fromkeys(
        CLASHING_COLUMNS, lit("own")
    )
    return spark.createDataFrame(table).repartition(partitions).withColumns(extras)


def assign_doc_ids(texts: Iterable[str | None]) -> Rows:
    return list(enumerate(texts))


def rank(doc_id: int | None) -> int:
    return MAX_DOC_ID if doc_id is None else doc_id


def split_words(text: str | None) -> list[bytes]:
    """Split the text into words, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()


def collect_row_counts(df: DataFrame, columns: Sequence[str]) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def query_documents(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        return connection.sql(sql).to_arrow_table()


def read_document_rows(folder: str) -> Rows:
    table = query_documents(folder, "SELECT doc_id, text FROM documents")
    return list(zip(*table.to_pydict().values()))
