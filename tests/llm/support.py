"""Small test corpora and reference implementations of the jobs. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staytrace.definitions import definition

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "north": "th er on an re he in ed nd ha at es".split(),
    "south": "ció os as la que do ñe ez ra co ue mi".split(),
}
# Output and intermediate column names used by the jobs, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "kept score lang_pred keep_id group_size text_sha256 row row_key record code key bucket parts count size set "
    "node line lines numbers ids n_tokens start length offset group piece shard slot rank language level a.b"
).split()


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "north"
) -> DataFrame:
    return create_dataframe(
        spark,
        [(doc_id, text, lang, "site") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def prose(seed: int, words: int = 120, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(4)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank, short, huge and non-ASCII texts, and duplicate rows and IDs."""
    return [
        *((doc_id, prose(doc_id), "north", "site") for doc_id in range(10)),
        (10, None, "north", "site"),
        (11, "", "north", None),
        (12, " \t\r\n\v\f", None, "site"),
        (13, "one", "north", "site"),
        (14, prose(14, 40_000), "north", "site"),
        (15, "w" * 100_000, "north", "site"),
        (16, "日本語のテキスト 🙂 É \x00 \x1c end\r\n\r\nend", "other", "site"),
        (17, prose(17), None, None),
        (18, prose(20, 20_000), "north", "site"),
        (0, prose(0), "north", "site"),
        (1, prose(18), "north", "site"),
        (None, prose(19), "north", "site"),
        (None, prose(2), "north", "site"),
        (None, None, None, None),
        (-(2**63), "12 34", "north", "site"),
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component by checking all pairs."""
    labels = list(range(num_nodes))
    for a, b in combinations(range(num_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def run_reference_sql(query_name: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        return connection.sql(definition(query_name)).to_arrow_table()
