"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.llm.corpus import CORPUS_TABLES
from tests.builders import make_df

# Null, empty, whitespace-only, multi-byte, control characters, and long with and without spaces.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "École ÉCOLE école 中文 中文 😀😀 é   nb sp   x 　 \u0085 y",
    "nul\x00byte\x00\x00 \x1c \x1f it's we'll I'M 12345 a.b,c\n\nd  e   \n f ",
    "x" * 30_000,
    "long text, " * 20_000,
]

# Fragments that exercise boundary cases in split patterns and normalisers.
_EDGE_CASE_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　́.,!'sSΣé中😀1a"]
_EDGE_CASE_FRAGMENTS += ["  ", ".\n", "'ll", "<|endoftext|>"]
TEXT_STRATEGY = st.one_of(
    st.none(),
    st.text(),
    st.text(st.just(" ") | st.characters(max_codepoint=0x600)),
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join),
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row version spans bytes fingerprint component_id node _rank rank keep identity group size "
    "copies weight target draw part known words position conversation id cell block"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mo ken lu sa do vi pel or"
) -> str:
    """Generate lines of random words built from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + (".\n" if n % 12 == 11 else " ") for n, word in enumerate(words)
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) pairs, adding conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_corpus(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables to ``output_dir`` as Parquet; omitted tables are written empty."""
    for name, ddl in CORPUS_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
